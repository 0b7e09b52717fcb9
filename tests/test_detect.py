"""Detector edge cases on hand-made readings, and properties of the rule."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fanlens.operators import detect

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 3, 6, 0, 0, tzinfo=UTC)
SCHEMA = "__time timestamp, id string, v double, agent string"


def readings(spark, points, tag="Fan1RPM", agent="agent-1"):
    rows = [(T0 + dt.timedelta(seconds=s), tag, v, agent) for s, v in points]
    return spark.createDataFrame(rows, SCHEMA)


def secs(t):
    """Seconds since T0 of a collected (naive, UTC) timestamp."""
    return (t.replace(tzinfo=UTC) - T0).total_seconds()


def alerts(df, **kw):
    out = detect.tumbling_alerts(df, "30 seconds", 10.0, **kw).collect()
    return [(secs(r["__time"]), r["minv"], r["maxv"]) for r in out]


@pytest.mark.parametrize(
    "points,expected",
    [
        ([(0, 100.0), (5, 110.5)], [(5, 100.0, 110.5)]),
        ([(0, 100.0), (5, 110.0)], []),
        ([(0, 100.0)], []),
        ([(0, 100.0), (5, 120.0), (9, 105.0)], [(9, 100.0, 120.0)]),
        ([(0, -6.0), (5, 6.0)], [(5, -6.0, 6.0)]),
        ([(0, 100.0), (5, 120.0), (9, None)], [(9, 100.0, 120.0)]),
        ([(0, None), (5, None)], []),
        ([(29, 100.0), (30, 150.0)], []),
        ([(0, 6.1), (5, 16.1)], [(5, 6.1, 16.1)]),
        ([(0, 100.0), (5, float("nan")), (9, 105.0)], []),
    ],
)
def test_tumbling_cases(spark, points, expected):
    assert alerts(readings(spark, points)) == expected


def test_sliding_catches_boundary_jump(spark):
    df = readings(spark, [(29, 100.0), (30, 150.0)])
    starts = sorted(
        secs(r["window_start"])
        for r in detect.sliding_alerts(df, "15 seconds", "5 seconds", 10.0).collect()
    )
    assert starts == [20.0, 25.0]


def test_keys_and_null_groups(spark):
    steady = readings(spark, [(0, 100.0), (5, 101.0)], agent="agent-1").unionByName(
        readings(spark, [(0, 200.0), (5, 201.0)], agent="agent-2")
    )
    assert detect.range_alerts(steady).count() == 0
    mixed = readings(spark, [(0, 100.0)], agent=None).unionByName(readings(spark, [(1, 150.0)], agent=None))
    out = detect.range_alerts(mixed).collect()
    assert len(out) == 1 and out[0]["agent"] is None
    spaced = readings(spark, [(0, 100.0)], tag="Fan1RPM").unionByName(readings(spark, [(1, 150.0)], tag="Fan1RPM "))
    assert detect.range_alerts(spaced).count() == 0


def test_variance_rule(spark):
    df = readings(spark, [(0, 1.0), (1, 5.0), (2, 9.0)])
    out = detect.sliding_variance_alerts(df, "15 seconds", "5 seconds", 10.0).collect()
    assert {r["n"] for r in out} == {3} and all(abs(r["variance"] - 16.0) < 1e-12 for r in out)
    single = readings(spark, [(0, 1.0)])
    assert detect.sliding_variance_alerts(single).count() == 0


def test_per_tag_threshold_column(spark):
    df = readings(spark, [(0, 100.0), (1, 115.0)], tag="Fan1RPM").unionByName(
        readings(spark, [(0, 100.0), (1, 115.0)], tag="Fan1XAccel")
    )
    limit = F.when(F.col("id").endswith("RPM"), F.lit(20.0)).otherwise(F.lit(10.0))
    out = detect.range_alerts(df, threshold=limit).collect()
    assert [r["id"] for r in out] == ["Fan1XAccel"]


point = st.tuples(
    st.integers(min_value=0, max_value=120),
    st.one_of(st.none(), st.floats(min_value=-50, max_value=50, allow_nan=False)),
    st.sampled_from(["a", "b", None]),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(point, min_size=1, max_size=30), st.floats(min_value=0, max_value=40))
def test_rule_ignores_order_and_copies_and_is_monotone(spark, pts, threshold):
    rows = [(T0 + dt.timedelta(seconds=s), "x", v, a) for s, v, a in pts]
    df = spark.createDataFrame(rows, SCHEMA)
    shuffled = spark.createDataFrame(list(reversed(rows)) + rows, SCHEMA)

    def keyset(frame, th):
        return sorted(
            (str(r["window_start"]), str(r["__time"]), r["agent"] or "", r["minv"], r["maxv"])
            for r in detect.tumbling_alerts(frame, "30 seconds", th).collect()
        )

    base = keyset(df, threshold)
    assert base == keyset(shuffled, threshold)
    higher = keyset(df, threshold + 5)
    assert set(higher) <= set(base)
