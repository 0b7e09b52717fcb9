"""Time-series transforms of a line chart's series.

A series is one row per series key and bucket. Every window here is
partitioned by the series key and runs on bucketed data, so one window
partition holds at most one row per bucket of one series (the time span divided
by the grain), never the raw readings of a hot tag.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fanlens.functions.columns import duration_micros, finite, time_bucket


def max_series(
    df: DataFrame,
    grain: str | int = "1 minute",
    series: str = "id",
    value_col: str = "v",
) -> DataFrame:
    """Series of the largest finite reading per series and epoch-aligned bucket,
    over all agents; buckets without a finite reading are left out."""
    v = finite(value_col)
    agg = df.groupBy(series, time_bucket("__time", grain).alias("bucket")).agg(F.max(v).alias("value"))
    return agg.where(F.col("value").isNotNull())


def rolling(
    series: DataFrame,
    by: Sequence[str] = ("id",),
    metric: str = "value",
    periods: int = 5,
    time_col: str = "bucket",
) -> DataFrame:
    """Trailing mean, sum and sample deviation over the row and up to
    ``periods - 1`` rows before it, plus a running sum over the whole series."""
    ordered = Window.partitionBy(*by).orderBy(time_col)
    trailing = ordered.rowsBetween(-(periods - 1), Window.currentRow)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    m = F.col(metric)
    return series.select(
        *by,
        time_col,
        metric,
        F.avg(m).over(trailing).alias("rolling_mean"),
        F.sum(m).over(trailing).alias("rolling_sum"),
        F.stddev_samp(m).over(trailing).alias("rolling_std"),
        F.sum(m).over(running).alias("running_sum"),
    )


def period_compare(
    series: DataFrame,
    by: Sequence[str] = ("id",),
    metric: str = "value",
    periods: int = 1,
    time_col: str = "bucket",
) -> DataFrame:
    """Each row against the row ``periods`` earlier in its series: growth
    ``x / prev - 1``, factor ``x / prev`` (null when prev is null or 0) and
    difference ``x - prev``."""
    prev = F.lag(metric, periods).over(Window.partitionBy(*by).orderBy(time_col))
    out = series.select(*by, time_col, metric, prev.alias("prev_value"))
    factor = F.try_divide(F.col(metric), F.col("prev_value"))
    return out.select(
        *by,
        time_col,
        metric,
        "prev_value",
        (factor - F.lit(1.0)).alias("growth"),
        factor.alias("factor"),
        (F.col(metric) - F.col("prev_value")).alias("difference"),
    )


def time_compare(
    series: DataFrame,
    shift: str | int | dt.timedelta = "1 hour",
    by: Sequence[str] = ("id",),
    metric: str = "value",
    time_col: str = "bucket",
) -> DataFrame:
    """Each row beside the same series ``shift`` earlier (null across gaps).

    A left equi-join of the series with itself on the key and the shifted
    bucket; null keys match null keys.
    """
    step = duration_micros(shift)
    left = series.select(*by, time_col, metric)
    right = series.select(
        *[F.col(k).alias(f"_r_{k}") for k in by],
        F.timestamp_micros(F.unix_micros(time_col) + F.lit(step)).alias("_r_t"),
        F.col(metric).alias("shifted_value"),
    )
    cond = [left[k].eqNullSafe(right[f"_r_{k}"]) for k in by] + [left[time_col] == right["_r_t"]]
    joined = left.join(right, cond, "left")
    return joined.select(
        *[left[k] for k in by],
        left[time_col],
        left[metric],
        F.col("shifted_value"),
        (left[metric] - F.col("shifted_value")).alias("difference"),
    )


def resample(
    series: DataFrame,
    rule: str | int | dt.timedelta = "1 minute",
    by: Sequence[str] = ("id",),
    metric: str = "value",
    time_col: str = "bucket",
) -> DataFrame:
    """Put each series on a regular grid from its first to its last bucket.

    Each stored row expands to itself and the empty grid points up to the next
    stored row (``sequence`` + ``explode``), so no global calendar is joined.
    Columns: the value (null on empty points), zero-filled, forward-filled and
    backward-filled.
    """
    step = duration_micros(rule)
    ordered = Window.partitionBy(*by).orderBy(time_col)
    us = F.unix_micros(time_col)
    with_next = series.select(
        *by,
        us.alias("_us"),
        F.col(metric).alias("_value"),
        F.unix_micros(F.lead(time_col).over(ordered)).alias("_next_us"),
        F.lead(metric).over(ordered).alias("_next_value"),
    )
    last_point = F.coalesce(F.col("_next_us") - F.lit(step), F.col("_us"))
    grid = with_next.select(
        *by,
        "_us",
        "_value",
        "_next_value",
        F.explode(F.sequence(F.col("_us"), last_point, F.lit(step))).alias("_point"),
    )
    own = F.col("_point") == F.col("_us")
    value = F.when(own, F.col("_value"))
    return grid.select(
        *by,
        F.timestamp_micros("_point").alias(time_col),
        value.alias(metric),
        F.coalesce(value, F.lit(0.0)).alias("zero_filled"),
        F.col("_value").alias("forward_filled"),
        F.when(own, F.col("_value")).otherwise(F.col("_next_value")).alias("backward_filled"),
    )
