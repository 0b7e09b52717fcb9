"""Dataset metrics, filters and chart aggregations.

A dataset is a DataFrame plus named metrics. The readings dataset has ``count``,
``max__v``, ``sum__v`` and ``min__v``; the alert dataset ``count`` and min, max
and sum of ``minv`` and ``maxv``. Metrics over ``v`` read NaN as missing.

All aggregations here are hash aggregates with a partial step before the
shuffle, so a hot tag or agent adds one partial row per input partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fanlens.functions.columns import duration_micros, finite, time_bucket, ts_literal

MetricFn = Callable[[], Column]

# 0001-01-01 00:00:00 UTC in microseconds: earlier than any stored time.
EARLIEST_MICROS = -62_135_596_800_000_000

READING_METRICS: dict[str, MetricFn] = {
    "count": lambda: F.count(F.lit(1)),
    "max__v": lambda: F.max(finite("v")),
    "sum__v": lambda: F.sum(finite("v")),
    "min__v": lambda: F.min(finite("v")),
}

ALERT_METRICS: dict[str, MetricFn] = {
    "count": lambda: F.count(F.lit(1)),
    "min__minv": lambda: F.min("minv"),
    "max__minv": lambda: F.max("minv"),
    "sum__minv": lambda: F.sum("minv"),
    "min__maxv": lambda: F.min("maxv"),
    "max__maxv": lambda: F.max("maxv"),
    "sum__maxv": lambda: F.sum("maxv"),
}

_AGGS: dict[str, Callable[[Column], Column]] = {
    "sum": F.sum,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
    "count": F.count,
}


def named_metrics(registry: Mapping[str, MetricFn], names: Iterable[str]) -> list[Column]:
    """The registry's metric columns, each named after its metric."""
    return [registry[n]().alias(n) for n in names]


def metrics_by(
    df: DataFrame,
    by: Sequence[str],
    metrics: Sequence[str],
    registry: Mapping[str, MetricFn] = READING_METRICS,
) -> DataFrame:
    """Group by the dimensions and compute the named metrics."""
    return df.groupBy(*by).agg(*named_metrics(registry, metrics))


def reading_metrics(df: DataFrame, by: Sequence[str] = ("id",)) -> DataFrame:
    """``count``, ``max__v``, ``sum__v``, ``min__v`` per group of readings."""
    return metrics_by(df, by, ["count", "max__v", "sum__v", "min__v"], READING_METRICS)


def alert_metrics(alerts: DataFrame, by: Sequence[str] = ("id",)) -> DataFrame:
    """The alert dataset's seven metrics per group of alerts."""
    return metrics_by(alerts, by, list(ALERT_METRICS), ALERT_METRICS)


def bucket_metrics(
    df: DataFrame,
    grain: int | str | dt.timedelta = "1 minute",
    by: Sequence[str] = (),
    metrics: Sequence[str] = ("count", "max__v", "min__v", "sum__v"),
    origin: str | dt.datetime | None = None,
    registry: Mapping[str, MetricFn] = READING_METRICS,
    time_col: str = "__time",
) -> DataFrame:
    """Metrics per time bucket and dimensions, at any grain and alignment.

    Fixed grains are aligned on ``origin`` (default the Unix epoch); month,
    quarter and year follow the UTC calendar.
    """
    bucket = time_bucket(time_col, grain, origin).alias("bucket")
    out = df.groupBy(*by, bucket).agg(*named_metrics(registry, metrics))
    return out.select(*by, "bucket", *metrics)


def column_metrics(
    df: DataFrame,
    by: Sequence[str] = (),
    aggs: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Ad-hoc metrics ``{agg}__{column}`` (sum, avg, min, max, count) per group.

    Floating columns read NaN as missing; with no request the single metric is
    ``count``, the number of rows.
    """
    if not aggs:
        return df.groupBy(*by).agg(F.count(F.lit(1)).alias("count"))
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cols = []
    for agg, column in aggs:
        c = F.col(column)
        if isinstance(types.get(column), (T.DoubleType, T.FloatType)):
            c = finite(c)
        cols.append(_AGGS[agg](c).alias(f"{agg}__{column}"))
    return df.groupBy(*by).agg(*cols)


def distinct_count(df: DataFrame, by: Sequence[str] = ("agent",), column: str = "id") -> DataFrame:
    """Exact number of distinct non-null values of ``column`` per group."""
    return df.groupBy(*by).agg(F.count_distinct(column).alias(f"count_distinct__{column}"))


def approx_distinct_count(
    df: DataFrame, by: Sequence[str] = ("id",), column: str = "v", rsd: float = 0.02
) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null, non-NaN values per group.

    The sketch has a fixed size per group, so it stays cheap on any table.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    c = finite(column) if isinstance(types.get(column), (T.DoubleType, T.FloatType)) else F.col(column)
    return df.groupBy(*by).agg(F.approx_count_distinct(c, rsd).alias(f"approx_distinct__{column}"))


def column_values(df: DataFrame, column: str = "id", limit: int = 10_000) -> DataFrame:
    """Distinct non-null values of a column, ascending by code point, capped.

    The distinct is a partial aggregate; the cap is a top-k per hash bucket
    followed by a final top-k over at most 64 * ``limit`` values.
    """
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    # A plain top-k gathers every partition's first ``limit`` values in one
    # task. Keeping the first ``limit`` per hash bucket first bounds that final
    # step to ``buckets * limit`` values, however many partitions there are.
    buckets = 64
    first = Window.partitionBy(F.pmod(F.xxhash64(column), F.lit(buckets))).orderBy(F.col(column).asc())
    kept = values.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= limit).drop("_rn")
    return kept.orderBy(F.col(column).asc()).limit(limit)


def time_range(
    df: DataFrame,
    since: str | dt.datetime | int,
    until: str | dt.datetime | int,
    time_col: str = "__time",
    date_col: str | None = None,
) -> DataFrame:
    """Rows with ``since <= time < until``.

    On a date-partitioned table (``date_col``, by default ``event_date`` when
    present) the partitions outside the range are pruned as well.
    """
    cond = (F.col(time_col) >= ts_literal(since)) & (F.col(time_col) < ts_literal(until))
    if date_col is None and "event_date" in df.columns:
        date_col = "event_date"
    if date_col:
        cond = cond & F.col(date_col).between(F.to_date(ts_literal(since)), F.to_date(ts_literal(until)))
    return df.where(cond)


_OPS: dict[str, Callable[[Column, object], Column]] = {
    "==": lambda c, v: c == F.lit(v),
    "!=": lambda c, v: c != F.lit(v),
    "<": lambda c, v: c < F.lit(v),
    "<=": lambda c, v: c <= F.lit(v),
    ">": lambda c, v: c > F.lit(v),
    ">=": lambda c, v: c >= F.lit(v),
    "in": lambda c, v: c.isin(list(v)),
    "not in": lambda c, v: ~c.isin(list(v)),
}


def _as_test(f) -> tuple[str, str, object]:
    if isinstance(f, Mapping):
        return f["col"], f["op"], f["val"]
    return tuple(f)


def column_tests(df: DataFrame, tests: Iterable) -> Column:
    """AND of ``(column, op, value)`` tests; a test on null (or NaN) is never true."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cond = None
    for test in tests:
        name, op, value = _as_test(test)
        if op not in _OPS:
            raise ValueError(f"unknown filter operator {op!r}")
        c = F.col(name)
        # Plain comparisons are null-rejecting, so they reach the Parquet scan.
        one = _OPS[op](c, value)
        if isinstance(types.get(name), (T.DoubleType, T.FloatType)):
            one = one & ~F.isnan(c)
        cond = one if cond is None else cond & one
    return cond if cond is not None else F.lit(True)


def filter_dimensions(df: DataFrame, filters: Iterable, extra: Iterable = ()) -> DataFrame:
    """Apply a chart's dimension filters and the dashboard-wide ones together."""
    return df.where(column_tests(df, list(filters) + list(extra)))


def filter_metrics(df: DataFrame, having: Iterable) -> DataFrame:
    """Filter aggregated rows on their metric values (a chart's having filters)."""
    return df.where(column_tests(df, having))


def top_rows(
    df: DataFrame,
    metric: str,
    ties: Sequence[str] = (),
    limit: int = 50_000,
    desc: bool = True,
) -> DataFrame:
    """Sort on a metric (ties on the given columns, ascending, nulls last),
    keep the first ``limit`` rows and number them from 1 as ``rank``.

    The sort and cap run as a top-k, so at most ``limit`` rows reach the final
    numbering step whatever the table's size.
    """
    first = F.col(metric).desc_nulls_last() if desc else F.col(metric).asc_nulls_last()
    order = [first] + [F.col(c).asc_nulls_last() for c in ties]
    return with_rank(df.orderBy(*order).limit(limit), order)


def with_rank(limited: DataFrame, order: list[Column]) -> DataFrame:
    """Number rows of an already capped result by ``order`` (bounded size)."""
    ranked = limited.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *[c for c in limited.columns])


def top_series(
    df: DataFrame,
    k: int = 10,
    grain: str | int = "1 minute",
    series: str = "id",
) -> DataFrame:
    """All buckets of the k series with the most rows (ties by name ascending).

    The chosen series form a table of at most k rows, which is broadcast into a
    semi join that filters the readings before they are bucketed.
    """
    counts = df.where(F.col(series).isNotNull()).groupBy(series).agg(F.count(F.lit(1)).alias("_n"))
    chosen = counts.orderBy(F.col("_n").desc(), F.col(series).asc()).limit(k).select(series)
    kept = df.join(F.broadcast(chosen), series, "left_semi")
    v = finite("v")
    return kept.groupBy(series, time_bucket("__time", grain).alias("bucket")).agg(
        F.count(F.lit(1)).alias("count"), F.max(v).alias("max__v"), F.min(v).alias("min__v")
    )


def newest_first_cutoff(
    df: DataFrame, limit: int, time_col: str = "__time", grain: str | int = "1 hour"
) -> Column:
    """Scalar subquery: the start of the oldest time bucket still needed to
    hold the ``limit`` newest rows (the earliest time when the table has fewer
    rows, so that everything is kept).

    Found from a histogram of rows per bucket (one row per bucket) with a
    running count from the newest bucket down, so it costs one aggregate over
    the time column.
    """
    hist = df.where(F.col(time_col).isNotNull()).groupBy(time_bucket(time_col, grain).alias("_b")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    newer = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = hist.withColumn("_seen", F.sum("_n").over(newer))
    needed = running.where(F.col("_seen") - F.col("_n") < F.lit(limit))
    cutoff = needed.agg(F.min("_b").alias("_cut"), F.max("_seen").alias("_reach"))
    earliest = F.timestamp_micros(F.lit(EARLIEST_MICROS))
    return cutoff.select(
        F.coalesce(F.when(F.col("_reach") >= F.lit(limit), F.col("_cut")), earliest).alias("_cutoff")
    ).scalar()


def raw_rows(
    df: DataFrame,
    order: Sequence[Column],
    limit: int = 10_000,
    newest_first: str | None = None,
) -> DataFrame:
    """The first ``limit`` unaggregated rows in the given order, with rank.

    A plain top-k gathers every partition's first ``limit`` rows in one task.
    When the order starts with a time column descending, name it in
    ``newest_first``: rows older than the bucket cutoff that already holds
    ``limit`` newer rows are dropped before the top-k, so the final task sees
    about one bucket of rows however large the table is.
    """
    if newest_first is not None:
        cutoff = newest_first_cutoff(df, limit, newest_first)
        earliest = F.timestamp_micros(F.lit(EARLIEST_MICROS))
        df = df.where(F.coalesce(F.col(newest_first), earliest) >= cutoff)
    return with_rank(df.orderBy(*order).limit(limit), list(order))


def envelope(
    df: DataFrame,
    grain: str | int = "5 seconds",
    series: Sequence[str] = ("id",),
) -> DataFrame:
    """Highest and lowest finite reading per series and epoch-aligned bucket."""
    v = finite("v")
    return df.groupBy(*series, time_bucket("__time", grain).alias("bucket")).agg(
        F.max(v).alias("max__v"), F.min(v).alias("min__v")
    )


def contribution(df: DataFrame, grain: str | int = "1 minute", series: str = "id") -> DataFrame:
    """Each series' share of the rows in each bucket.

    Counts are aggregated first, so the per-bucket total is a window over one
    row per series in the bucket.
    """
    counts = df.groupBy(series, time_bucket("__time", grain).alias("bucket")).agg(
        F.count(F.lit(1)).alias("count")
    )
    total = F.sum("count").over(Window.partitionBy("bucket"))
    return counts.withColumn("share", F.col("count") / total)


# Sensor tags of a fan: the fan's name, then its speed or X or Y vibration, and
# the wide-record column each measure goes to.
FAN_TAG_PATTERN = r"^(Fan[0-9]+)(RPM|XAccel|YAccel)$"
FAN_MEASURES = {"RPM": "rpm", "XAccel": "x_accel", "YAccel": "y_accel"}


def pivot_sensors(df: DataFrame, pattern: str = FAN_TAG_PATTERN, measures: Mapping[str, str] = FAN_MEASURES) -> DataFrame:
    """Wide records: one row per machine and time with one column per measure.

    Tags not of the form machine + measure are ignored. The measure list is
    fixed, so each wide column is a conditional maximum and the whole pivot is
    a single aggregation (one shuffle on machine and time).
    """
    tagged = df.where(F.col("id").rlike(pattern)).select(
        F.regexp_extract("id", pattern, 1).alias("fan"),
        F.regexp_extract("id", pattern, 2).alias("_measure"),
        "__time",
        finite("v").alias("v"),
    )
    wide = [F.max(F.when(F.col("_measure") == m, F.col("v"))).alias(name) for m, name in measures.items()]
    return tagged.groupBy("fan", "__time").agg(*wide)


def agent_overlap(df: DataFrame) -> DataFrame:
    """Per tag: polls (distinct time and value) reaching the store through one,
    two, or three or more agents, and the rows behind them."""
    polls = (
        df.where(F.col("v").isNotNull())
        .groupBy("id", "__time", "v")
        .agg(F.size(F.collect_set("agent")).alias("_agents"), F.count(F.lit(1)).alias("_rows"))
    )
    return polls.groupBy("id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.sum((F.col("_agents") == 1).cast("long")).alias("one_agent"),
        F.sum((F.col("_agents") == 2).cast("long")).alias("two_agents"),
        F.sum((F.col("_agents") >= 3).cast("long")).alias("three_plus"),
        F.sum("_rows").alias("rows"),
    )


def alert_summary(
    alerts: DataFrame,
    since: str | dt.datetime | int,
    until: str | dt.datetime | int,
    limit: int = 50_000,
) -> DataFrame:
    """The saved alert table chart: per tag, alert count, highest ``maxv`` and
    lowest ``minv`` of alerts with ``since <= __time < until``, most alerts
    first (ties by tag, nulls last), at most ``limit`` rows."""
    kept = time_range(alerts, since, until)
    summary = kept.groupBy("id").agg(
        F.count(F.lit(1)).alias("count"),
        F.max("maxv").alias("max__maxv"),
        F.min("minv").alias("min__minv"),
    )
    return summary.orderBy(F.col("count").desc(), F.col("id").asc_nulls_last()).limit(limit)


def delivery_gaps(
    df: DataFrame,
    keys: Sequence[str] = ("id", "agent"),
    min_gap: str | int | dt.timedelta = 60,
    chunk: str | int | dt.timedelta = "1 hour",
) -> DataFrame:
    """Silences longer than ``min_gap`` between consecutive delivery times of
    each key group (``min_gap`` must not be negative).

    A hot key is split into time chunks: consecutive times inside a chunk are
    paired by a window over (keys, chunk), and the gap from one chunk's last
    time to the next non-empty chunk's first time by a window over the small
    table of chunk bounds. Repeated times pair with a gap of 0, which never
    exceeds the limit, so no distinct pass is needed.
    """
    limit_us = duration_micros(min_gap)
    chunked = df.select(*keys, "__time", time_bucket("__time", chunk).alias("_chunk"))
    inside = Window.partitionBy(*keys, "_chunk").orderBy("__time")
    pairs = chunked.select(
        *keys, F.lag("__time").over(inside).alias("gap_start"), F.col("__time").alias("gap_end")
    )
    bounds = chunked.groupBy(*keys, "_chunk").agg(
        F.min("__time").alias("_first"), F.max("__time").alias("_last")
    )
    across = Window.partitionBy(*keys).orderBy("_chunk")
    edges = bounds.select(
        *keys, F.lag("_last").over(across).alias("gap_start"), F.col("_first").alias("gap_end")
    )
    both = pairs.unionByName(edges).where(F.col("gap_start").isNotNull())
    diff = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return both.where(diff > F.lit(limit_us)).select(
        *keys, "gap_start", "gap_end", F.floor(diff / F.lit(1_000_000)).cast("long").alias("gap_s")
    )


def tag_quality(df: DataFrame, by: Sequence[str] = ("agent",), long_tag: int = 250) -> DataFrame:
    """Per collecting agent: how many readings carry a damaged tag or value.

    Counts rows with a null tag, a tag with surrounding spaces, an all
    lower-case tag, non-ASCII characters, a tag of ``long_tag`` characters or
    more, a null value and a NaN value, so feed problems show up per agent.
    """
    tag = F.col("id")

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        n(tag.isNull()).alias("null_id"),
        n(tag != F.trim(tag)).alias("padded_id"),
        n((tag == F.lower(tag)) & (tag != F.upper(tag))).alias("lower_case_id"),
        n(tag.rlike("[^ -~]")).alias("non_ascii_id"),
        n(F.char_length(tag) >= long_tag).alias("long_id"),
        n(F.col("v").isNull()).alias("null_v"),
        n(F.isnan("v")).alias("nan_v"),
    )


def last_seen(df: DataFrame, keys: Sequence[str] = ("id", "agent"), time_col: str = "__time") -> DataFrame:
    """Per key group: rows, first and last delivery, and how long the group has
    been silent at the newest time in the whole table (``silent_s``).

    The newest time is a scalar subquery over the time column, so the report
    is one aggregate plus one tiny aggregate.
    """
    newest = df.agg(F.max(time_col).alias("_newest")).scalar()
    groups = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(time_col).alias("first_seen"),
        F.max(time_col).alias("last_seen"),
    )
    silent = (F.unix_micros(newest) - F.unix_micros("last_seen")) / F.lit(1_000_000.0)
    return groups.withColumn("silent_s", silent)


#: Share of a group's rows on either side of its middle that are ranked, and the error bound of the sketch.
_NEAR_MIDDLE, _SKETCH_ACCURACY = 0.01, 1000


def exact_median(df: DataFrame, keys: Sequence[str], value: str | Column, name: str = "median") -> DataFrame:
    """Exact median of the non-null values per group (the mean of the two
    middle values when their number is even), without holding any group in
    one task.

    A quantile sketch gives each group two values that surely enclose its
    middle. Rows below them are only counted; the few between them are ranked,
    as one row per distinct value.
    """
    v = F.col(value) if isinstance(value, str) else value
    counts = (
        df.select(*keys, v.alias("_x")).where(F.col("_x").isNotNull()).groupBy(*keys, "_x").agg(F.count("*").alias("_c"))
    )
    ends = F.percentile_approx("_x", [0.5 - _NEAR_MIDDLE, 0.5 + _NEAR_MIDDLE], _SKETCH_ACCURACY)
    bounds = (
        df.select(*keys, v.alias("_x"))
        .where(F.col("_x").isNotNull())
        .groupBy(*keys)
        .agg(ends.alias("_ends"), F.count("*").alias("_n"))
        .select(*[F.col(k).alias(f"_b_{k}") for k in keys], "_ends", "_n")
    )
    # Null group keys are groups too, so the keys match null-safely.
    same = [counts[k].eqNullSafe(bounds[f"_b_{k}"]) for k in keys]
    low, high = F.col("_ends")[0], F.col("_ends")[1]
    # All rows below the range count as one value, which comes first.
    ranged = (
        counts.join(bounds, same)
        .where(F.col("_x") <= high)
        .groupBy(*keys, "_n", F.when(F.col("_x") >= low, F.col("_x")).alias("_x"))
        .agg(F.sum("_c").alias("_c"))
    )
    upto = F.sum("_c").over(Window.partitionBy(*keys).orderBy(F.col("_x").asc_nulls_first()))
    placed = ranged.withColumn("_upto", upto)

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("_upto") >= rank, F.col("_x")))

    middle = (at(F.floor((F.col("_n") + 1) / 2)) + at(F.floor(F.col("_n") / 2) + 1)) / 2
    return placed.groupBy(*keys).agg(middle.alias(name))
