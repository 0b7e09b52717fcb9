"""Chart operators on small hand-made readings: grains, origins, caps, filters."""

import datetime as dt
import statistics

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fanlens.operators import metrics, timeseries

UTC = dt.timezone.utc
SCHEMA = "__time timestamp, id string, v double, agent string"


def at(h, m=0, s=0, day=3):
    return dt.datetime(2025, 3, day, h, m, s, tzinfo=UTC)


def naive(t):
    return t.replace(tzinfo=None)


def test_newest_first_cap_keeps_order_and_handles_few_rows(spark):
    rows = [(at(6, i), "a", float(i), "x") for i in range(30)] + [(None, "b", 1.0, "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    order = [F.col("__time").desc(), F.col("id").asc_nulls_last()]
    few = metrics.raw_rows(df, order, 100, newest_first="__time").collect()
    assert len(few) == 31 and few[-1]["__time"] is None and few[0]["rank"] == 1
    capped = metrics.raw_rows(df, order, 5, newest_first="__time").collect()
    assert [r["v"] for r in capped] == [29.0, 28.0, 27.0, 26.0, 25.0]
    assert [r["rank"] for r in capped] == [1, 2, 3, 4, 5]
    plain = metrics.raw_rows(df, order, 5).collect()
    assert [tuple(r) for r in plain] == [tuple(r) for r in capped]


def test_buckets_before_origin_and_calendar_months(spark):
    df = spark.createDataFrame(
        [(at(6, 0, 6), "a", 1.0, "x"), (at(6, 0, 7), "a", 2.0, "x"), (at(6, 1, 6), "a", float("nan"), "x")], SCHEMA
    )
    out = metrics.bucket_metrics(df, "1 minute", ("agent",), ("count", "max__v"), origin="2025-03-03 06:00:07")
    got = sorted((naive(r["bucket"]), r["count"], r["max__v"]) for r in out.collect())
    assert got == [(naive(at(5, 59, 7)), 1, 1.0), (naive(at(6, 0, 7)), 2, 2.0)]
    months = metrics.bucket_metrics(df, "month", (), ("count",)).collect()
    assert [(naive(r["bucket"]), r["count"]) for r in months] == [(dt.datetime(2025, 3, 1), 3)]


def test_filters_treat_null_and_nan_as_failing(spark):
    df = spark.createDataFrame(
        [(at(6), "a", float("nan"), "x"), (at(6), None, 3000.0, "x"), (at(6), "b", 2500.0, None), (at(6), "b", 2500.0, "x")],
        SCHEMA,
    )
    out = metrics.filter_dimensions(df, [("agent", "in", ["x"]), ("id", "!=", "zzz")], [("v", ">=", 2000)])
    assert [(r["id"], r["v"]) for r in out.collect()] == [("b", 2500.0)]
    assert metrics.filter_dimensions(df, [("agent", "not in", ["y"])]).count() == 3


def test_column_metrics_default_count_and_nan(spark):
    df = spark.createDataFrame([(at(6), "a", float("nan"), "x"), (at(6), "a", 2.0, "x")], SCHEMA)
    assert [tuple(r) for r in metrics.column_metrics(df, ("agent",)).collect()] == [("x", 2)]
    row = metrics.column_metrics(df, ("agent",), [("avg", "v"), ("count", "v")]).first()
    assert row["avg__v"] == 2.0 and row["count__v"] == 1


def test_top_rows_ties_and_nulls_last(spark):
    df = spark.createDataFrame([("b", 5), (None, 5), ("a", 5), ("c", 9)], "id string, count bigint")
    out = metrics.top_rows(df, "count", ("id",), 3).collect()
    assert [(r["rank"], r["id"]) for r in out] == [(1, "c"), (2, "a"), (3, "b")]


def test_gaps_across_chunk_edges(spark):
    times = [at(6, 59, 50), at(6, 59, 50), at(7, 0, 30), at(7, 5, 0), at(9, 0, 0)]
    df = spark.createDataFrame([(t, "a", 1.0, None) for t in times], SCHEMA)
    gaps = sorted((naive(r["gap_start"]), r["gap_s"]) for r in metrics.delivery_gaps(df).collect())
    assert gaps == [(naive(at(7, 0, 30)), 270), (naive(at(7, 5, 0)), 6900)]


def test_resample_fills(spark):
    series = spark.createDataFrame(
        [("a", at(6, 0), 1.0), ("a", at(6, 3), 4.0), ("b", at(6, 0), 7.0)], "id string, bucket timestamp, value double"
    )
    out = sorted(
        (r["id"], naive(r["bucket"]).minute, r["value"], r["zero_filled"], r["forward_filled"], r["backward_filled"])
        for r in timeseries.resample(series, "1 minute").collect()
    )
    assert out == [
        ("a", 0, 1.0, 1.0, 1.0, 1.0),
        ("a", 1, None, 0.0, 1.0, 4.0),
        ("a", 2, None, 0.0, 1.0, 4.0),
        ("a", 3, 4.0, 4.0, 4.0, 4.0),
        ("b", 0, 7.0, 7.0, 7.0, 7.0),
    ]


def test_period_compare_zero_divisor(spark):
    series = spark.createDataFrame(
        [("a", at(6, 0), 0.0), ("a", at(6, 1), 5.0), ("a", at(6, 2), 10.0)], "id string, bucket timestamp, value double"
    )
    out = sorted(timeseries.period_compare(series).collect(), key=lambda r: r["bucket"])
    assert out[0]["prev_value"] is None and out[1]["growth"] is None and out[1]["difference"] == 5.0
    assert out[2]["growth"] == 1.0 and out[2]["factor"] == 2.0


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["hot", "hot", "hot", "b", None]), st.one_of(st.none(), st.integers(-5, 5))),
        min_size=1,
        max_size=60,
    ),
)
def test_exact_median_matches_python(spark, rows):
    df = spark.createDataFrame([(k, None if x is None else float(x)) for k, x in rows], "k string, x double")
    got = {r["k"]: r["median"] for r in metrics.exact_median(df, ("k",), "x").collect()}
    want = {}
    for k in {k for k, _ in rows}:
        xs = [x for kk, x in rows if kk == k and x is not None]
        if xs:
            want[k] = float(statistics.median(xs))
    assert got == want


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 20_000), st.sampled_from(["a", "b", None])), min_size=1, max_size=50),
    st.sampled_from(["10 minutes", "1 hour", "7 seconds"]),
)
def test_gaps_match_brute_force(spark, points, chunk):
    t0 = at(6)
    df = spark.createDataFrame([(t0 + dt.timedelta(seconds=s), k, 1.0, "x") for s, k in points], SCHEMA)
    got = sorted(
        (r["id"] or "", naive(r["gap_start"]), r["gap_s"])
        for r in metrics.delivery_gaps(df, ("id", "agent"), 60, chunk).collect()
    )
    want = []
    for key in {k for _, k in points}:
        times = sorted({s for s, k in points if k == key})
        for a, b in zip(times, times[1:]):
            if b - a > 60:
                want.append((key or "", naive(t0 + dt.timedelta(seconds=a)), b - a))
    assert got == sorted(want)


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from([1, 1, 1, 2, None]), st.integers(0, 50)), min_size=1, max_size=80),
    st.integers(1, 6),
    st.integers(1, 8),
)
def test_latest_per_key_matches_brute_force(spark, rows, n, buckets):
    from fanlens.operators import usage

    data = [(i, u, "a", at(6, 0, 0) + dt.timedelta(seconds=s)) for i, (u, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "id bigint, user_id bigint, action string, dttm timestamp")
    got = sorted((r["user_id"], r["rn"], r["id"]) for r in usage.latest_per_key(df, "user_id", n, salt_buckets=buckets).collect())
    want = []
    for u in {u for _, u, _, _ in data if u is not None}:
        mine = sorted([d for d in data if d[1] == u], key=lambda d: (d[3], d[0]), reverse=True)[:n]
        want += [(u, k + 1, d[0]) for k, d in enumerate(mine)]
    assert got == sorted(want)


def test_column_values_cap_is_exact(spark):
    tags = [f"Fan{i}RPM" for i in range(200)] + ["fan7rpm", "Fan7RPM ", None, "Fan1RPM"]
    df = spark.createDataFrame([(t,) for t in tags], "id string")
    want = sorted({t for t in tags if t is not None})
    for limit in (1, 7, 150, 500):
        got = [r["id"] for r in metrics.column_values(df, "id", limit).collect()]
        assert got == want[:limit]
