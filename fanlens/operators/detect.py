"""Swing detection: the range rule and its windowed forms.

The rule: within a group of readings (per tag and agent, optionally per
event-time window), raise an alert when ``max(v) - min(v)`` is strictly above a
threshold. The alert carries the group's latest time and the value range.

NaN readings count as missing, so one NaN cannot raise an alert; a null value
still sets the group's latest time. Every function here is a grouped aggregate
(partial aggregation before the shuffle, final after it), so a hot tag costs one
partial row per input partition and window, never one task for all its rows.
The same code runs on batch tables and on streams.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanlens.functions.columns import duration_micros, duration_text, finite

DEFAULT_KEYS = ("id", "agent")


def limit_of(threshold: float | Column) -> Column:
    return threshold if isinstance(threshold, Column) else F.lit(float(threshold))


def _range_aggs(time_col: str, value_col: str) -> list[Column]:
    v = finite(value_col)
    return [
        F.max(time_col).alias("__time"),
        F.min(v).alias("minv"),
        F.max(v).alias("maxv"),
    ]


def range_alerts(
    df: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    threshold: float | Column = 10.0,
    time_col: str = "__time",
    value_col: str = "v",
) -> DataFrame:
    """Per key group over the whole input: latest time, min and max value, kept
    when ``maxv - minv > threshold`` (doubles, strictly greater).

    ``threshold`` may be a Column over the key columns for per-tag limits.
    """
    grouped = df.groupBy(*keys).agg(*_range_aggs(time_col, value_col))
    return grouped.filter(F.col("maxv") - F.col("minv") > limit_of(threshold)).select(
        "__time", *keys, "minv", "maxv"
    )


def windowed_ranges(
    df: DataFrame,
    size: str | int = "30 seconds",
    slide: str | int | None = None,
    keys: Sequence[str] = DEFAULT_KEYS,
    time_col: str = "__time",
    value_col: str = "v",
) -> DataFrame:
    """Latest time, min and max value per (event-time window, keys).

    Windows are epoch aligned: ``[start, start + size)`` with start a multiple
    of ``slide`` (default: tumbling, slide = size).
    """
    return window_panes(pane_ranges(df, size, slide, keys, time_col, value_col), size, slide, keys)


def pane_ranges(
    df: DataFrame,
    size: str | int = "30 seconds",
    slide: str | int | None = None,
    keys: Sequence[str] = DEFAULT_KEYS,
    time_col: str = "__time",
    value_col: str = "v",
) -> DataFrame:
    """Latest time, min and max value per (pane, keys).

    A pane is the longest slice of time of which all windows are made; a
    tumbling window is one pane. Each reading lies in one pane, so overlapping
    windows don't multiply the readings. Panes of separate inputs can be put together later.
    """
    pane = math.gcd(duration_micros(size), duration_micros(size if slide is None else slide))
    window = F.window(time_col, f"{pane} microseconds")
    grouped = df.groupBy(window.alias("_w"), *keys).agg(*_range_aggs(time_col, value_col))
    return grouped.select(F.col("_w.start").alias("pane_start"), "__time", *keys, "minv", "maxv")


def window_panes(
    panes: DataFrame,
    size: str | int = "30 seconds",
    slide: str | int | None = None,
    keys: Sequence[str] = DEFAULT_KEYS,
    *more: Column,
) -> DataFrame:
    """Put panes together into windows: latest time, min and max value, and ``more`` aggregates.

    Panes from one input that are whole windows already stay as they are.
    Others are dealt by window before they are put together, so that no task
    holds the windows of all panes it has made.
    """
    if slide is None and not more:
        return panes.withColumnRenamed("pane_start", "window_start")
    window = F.window("pane_start", duration_text(size), duration_text(size if slide is None else slide))
    grouped = panes.withColumn("_w", window).repartition("_w", *keys).groupBy("_w", *keys).agg(
        F.max("__time").alias("__time"), F.min("minv").alias("minv"), F.max("maxv").alias("maxv"), *more
    )
    names = [c for c in grouped.columns if c not in ("_w", "__time", *keys, "minv", "maxv")]
    return grouped.select(F.col("_w.start").alias("window_start"), "__time", *keys, "minv", "maxv", *names)


def tumbling_alerts(
    df: DataFrame,
    size: str | int = "30 seconds",
    threshold: float | Column = 10.0,
    keys: Sequence[str] = DEFAULT_KEYS,
    time_col: str = "__time",
    value_col: str = "v",
) -> DataFrame:
    """The range rule per epoch-aligned tumbling window, tag and agent.

    A jump that crosses a window boundary is not seen, exactly as a detector
    that works batch by batch would miss it; ``sliding_alerts`` catches it.
    """
    ranges = windowed_ranges(df, size, None, keys, time_col, value_col)
    return ranges.filter(F.col("maxv") - F.col("minv") > limit_of(threshold))


def sliding_alerts(
    df: DataFrame,
    size: str | int = "15 seconds",
    slide: str | int = "5 seconds",
    threshold: float | Column = 10.0,
    keys: Sequence[str] = DEFAULT_KEYS,
    time_col: str = "__time",
    value_col: str = "v",
) -> DataFrame:
    """The range rule over sliding windows. Each reading is aggregated once, into
    its pane of time; only the panes are spread over the windows that hold them."""
    ranges = windowed_ranges(df, size, slide, keys, time_col, value_col)
    return ranges.filter(F.col("maxv") - F.col("minv") > limit_of(threshold))


def sliding_variance_alerts(
    df: DataFrame,
    size: str | int = "15 seconds",
    slide: str | int = "5 seconds",
    threshold: float | Column = 10.0,
    keys: Sequence[str] = DEFAULT_KEYS,
    time_col: str = "__time",
    value_col: str = "v",
) -> DataFrame:
    """Alert when the sample variance (divisor n - 1) of the finite readings in a
    sliding window exceeds the threshold; needs at least two readings."""
    v = finite(value_col)
    window = F.window(time_col, duration_text(size), duration_text(slide))
    grouped = df.groupBy(window.alias("_w"), *keys).agg(
        F.max(time_col).alias("__time"),
        F.count(v).alias("n"),
        F.var_samp(v).alias("variance"),
    )
    return grouped.filter((F.col("n") >= 2) & (F.col("variance") > limit_of(threshold))).select(
        F.col("_w.start").alias("window_start"), "__time", *keys, "n", "variance"
    )


def alert_rate_by_tag_hour(
    df: DataFrame,
    size: str | int = "30 seconds",
    threshold: float | Column = 10.0,
    keys: Sequence[str] = DEFAULT_KEYS,
) -> DataFrame:
    """Per tag and hour: windows with at least one finite reading, how many of
    them alert under the tumbling rule, and the rate."""
    v = finite("v")
    groups = df.groupBy(F.window("__time", duration_text(size)).alias("_w"), *keys).agg(
        F.count(v).alias("_n"), F.min(v).alias("minv"), F.max(v).alias("maxv")
    )
    groups = groups.filter(F.col("_n") > 0).select(
        F.date_trunc("hour", F.col("_w.start")).alias("hour"),
        keys[0],
        (F.col("maxv") - F.col("minv") > limit_of(threshold)).cast("long").alias("_alert"),
    )
    out = groups.groupBy(keys[0], "hour").agg(
        F.count(F.lit(1)).alias("windows"), F.sum("_alert").alias("alerts")
    )
    return out.select(
        keys[0],
        "hour",
        "windows",
        "alerts",
        (F.col("alerts") / F.col("windows")).alias("alert_rate"),
    )


def alert_episodes(
    alerts: DataFrame,
    size: str | int = "30 seconds",
    keys: Sequence[str] = DEFAULT_KEYS,
) -> DataFrame:
    """Merge alerts of consecutive windows of one tag and agent into episodes.

    Windows k, k+1, ... of a key with alerts form one episode: numbering the
    key's alert windows in order, ``window index - row number`` is constant
    along a run, so one row window and one aggregate find the runs. The window
    is over alerts (at most one per key and window), never over readings.
    """
    step = duration_micros(size)
    ordered = Window.partitionBy(*keys).orderBy("window_start")
    index = F.floor(F.unix_micros("window_start") / F.lit(step))
    runs = alerts.withColumn("_run", index - F.row_number().over(ordered))
    episodes = runs.groupBy(*keys, "_run").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_start").alias("_last_start"),
        F.count(F.lit(1)).alias("windows"),
        F.min("minv").alias("minv"),
        F.max("maxv").alias("maxv"),
        F.max("__time").alias("last_time"),
    )
    return episodes.select(
        *keys,
        "episode_start",
        F.timestamp_micros(F.unix_micros("_last_start") + F.lit(step)).alias("episode_end"),
        "windows",
        "minv",
        "maxv",
        "last_time",
    )
