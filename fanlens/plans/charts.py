"""Chart, metric and report jobs over the stored readings.

Each job takes the session and the folder holding the tables and returns a lazy
DataFrame. The parameters are those of the saved charts and reports; the
operators they call take any others. The SQL constants say in plain
SQL what each job returns; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.functions.columns import duration_micros, timestamp_micros_of, ts_literal
from fanlens.operators import detect, metrics, timeseries
from fanlens.sources.tables import readings

# Default end of the saved charts' "last hour" and their look-back.
CHART_UNTIL = "2025-03-03 12:00:00"
CHART_LOOKBACK = "60 minutes"

_FINITE = "WITH r AS (SELECT __time, id, agent, v, CASE WHEN isnan(v) THEN NULL ELSE v END AS fv FROM readings)"
_EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"


def lookback_start(until: str, lookback: str) -> int:
    """Microseconds of ``until - lookback``."""
    return timestamp_micros_of(until) - duration_micros(lookback)


# Named metrics of the readings dataset per tag.
READING_METRICS_SQL = f"""{_FINITE}
SELECT id, count(*) AS count, max(fv) AS max__v, sum(fv) AS sum__v, min(fv) AS min__v
FROM r GROUP BY id
"""


def reading_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag: rows, and max, sum and min of the finite readings."""
    return metrics.reading_metrics(readings(spark, tables_dir), ("id",))


# Per tag and 5-second bucket over the last hour: highest and lowest reading.
READING_ENVELOPE_SQL = f"""{_FINITE}
SELECT id, time_bucket(INTERVAL '5 seconds', __time, {_EPOCH}) AS bucket, max(fv) AS max__v, min(fv) AS min__v
FROM r
WHERE __time >= TIMESTAMPTZ '2025-03-03 11:00:00+00' AND __time < TIMESTAMPTZ '2025-03-03 12:00:00+00'
GROUP BY 1, 2
"""


def reading_envelope(
    df: DataFrame, until: str = CHART_UNTIL, lookback: str = CHART_LOOKBACK, grain: str = "5 seconds"
) -> DataFrame:
    """The saved line chart: per tag and bucket, highest and lowest reading
    over ``[until - lookback, until)`` across agents."""
    kept = metrics.time_range(df, lookback_start(until, lookback), until)
    return metrics.envelope(kept, grain, ("id",))


def reading_envelope_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved line chart: 5-second highs and lows per tag over the last hour."""
    return reading_envelope(readings(spark, tables_dir))


# Metrics per agent and 1-minute bucket aligned on 06:00:07.
BUCKET_METRICS_SQL = f"""{_FINITE}
SELECT agent, time_bucket(INTERVAL '1 minute', __time, TIMESTAMPTZ '2025-03-03 06:00:07+00') AS bucket,
       count(*) AS count, max(fv) AS max__v, min(fv) AS min__v, sum(fv) AS sum__v
FROM r GROUP BY 1, 2
"""


def bucket_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics per agent and one-minute bucket aligned on 2025-03-03 06:00:07."""
    return metrics.bucket_metrics(
        readings(spark, tables_dir),
        "1 minute",
        ("agent",),
        ("count", "max__v", "min__v", "sum__v"),
        origin="2025-03-03 06:00:07",
    )


# Ad-hoc metrics of v per agent.
COLUMN_METRICS_SQL = f"""{_FINITE}
SELECT agent, sum(fv) AS sum__v, avg(fv) AS avg__v, min(fv) AS min__v, max(fv) AS max__v, count(fv) AS count__v
FROM r GROUP BY agent
"""


def column_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum, average, min, max and count of the finite readings per agent."""
    return metrics.column_metrics(
        readings(spark, tables_dir),
        ("agent",),
        [("sum", "v"), ("avg", "v"), ("min", "v"), ("max", "v"), ("count", "v")],
    )


# Exact distinct tags per agent.
DISTINCT_COUNT_SQL = "SELECT agent, count(DISTINCT id) AS count_distinct__id FROM readings GROUP BY agent"


def distinct_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct tags per agent."""
    return metrics.distinct_count(readings(spark, tables_dir), ("agent",), "id")


def approx_distinct_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct finite values per tag (2% target error)."""
    return metrics.approx_distinct_count(readings(spark, tables_dir), ("id",), "v", 0.02)


# Exact distinct finite values per tag; the estimate must stay near it.
EXACT_DISTINCT_V_SQL = f"""{_FINITE}
SELECT id, count(DISTINCT fv) AS distinct__v FROM r GROUP BY id
"""


# Filter list of the tag dimension.
COLUMN_VALUES_SQL = "SELECT DISTINCT id FROM readings WHERE id IS NOT NULL ORDER BY id LIMIT 10000"


def column_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tag filter list: distinct tags in code-point order, at most 10,000."""
    return metrics.column_values(readings(spark, tables_dir), "id", 10_000)


# Readings within [09:00, 10:00).
TIME_RANGE_READINGS_SQL = """
SELECT __time, id, v, agent FROM readings
WHERE __time >= TIMESTAMPTZ '2025-03-03 09:00:00+00' AND __time < TIMESTAMPTZ '2025-03-03 10:00:00+00'
"""


def time_range_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings from 09:00 (inclusive) to 10:00 (exclusive) on 2025-03-03."""
    return metrics.time_range(readings(spark, tables_dir), "2025-03-03 09:00:00", "2025-03-03 10:00:00")


# Chart filters and the dashboard filter as one conjunction.
FILTER_DIMENSIONS_SQL = """
SELECT __time, id, v, agent FROM readings
WHERE agent IN ('agent-1', 'agent-2') AND id <> 'Fan1RPM' AND v >= 2000 AND NOT isnan(v)
"""


def filter_dimensions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of agents 1 and 2, other than Fan1RPM, with a reading of at least 2,000."""
    return metrics.filter_dimensions(
        readings(spark, tables_dir),
        [("agent", "in", ["agent-1", "agent-2"]), ("id", "!=", "Fan1RPM")],
        [("v", ">=", 2000)],
    )


# Having filters on per tag and agent metrics.
FILTER_METRICS_SQL = f"""{_FINITE}
SELECT * FROM (
  SELECT id, agent, count(*) AS count, max(fv) AS max__v, sum(fv) AS sum__v, min(fv) AS min__v
  FROM r GROUP BY id, agent)
WHERE count > 500 AND min__v < 150
"""


def filter_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag and agent groups with more than 500 rows and a lowest reading under 150."""
    grouped = metrics.reading_metrics(readings(spark, tables_dir), ("id", "agent"))
    return metrics.filter_metrics(grouped, [("count", ">", 500), ("min__v", "<", 150)])


_TUMBLING_CTE = f"""WITH a AS (
  SELECT time_bucket(INTERVAL '30 seconds', __time, {_EPOCH}) AS window_start,
         max(__time) AS __time, id, agent,
         min(CASE WHEN isnan(v) THEN NULL ELSE v END) AS minv,
         max(CASE WHEN isnan(v) THEN NULL ELSE v END) AS maxv
  FROM readings GROUP BY 1, id, agent
  HAVING max(CASE WHEN isnan(v) THEN NULL ELSE v END) - min(CASE WHEN isnan(v) THEN NULL ELSE v END) > 10)"""

# The alert dataset's metrics per tag.
ALERT_METRICS_SQL = f"""{_TUMBLING_CTE}
SELECT id, count(*) AS count, min(minv) AS min__minv, max(minv) AS max__minv, sum(minv) AS sum__minv,
       min(maxv) AS min__maxv, max(maxv) AS max__maxv, sum(maxv) AS sum__maxv
FROM a GROUP BY id
"""


def _alerts(spark: SparkSession, tables_dir: str, df: DataFrame | None = None) -> DataFrame:
    return detect.tumbling_alerts(df if df is not None else readings(spark, tables_dir), "30 seconds", 10.0)


def alert_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert dataset's seven metrics per tag."""
    return metrics.alert_metrics(_alerts(spark, tables_dir), ("id",))


# The saved alert table chart over the last hour.
ALERT_SUMMARY_SQL = f"""{_TUMBLING_CTE}
SELECT id, count(*) AS count, max(maxv) AS max__maxv, min(minv) AS min__minv
FROM a
WHERE __time >= TIMESTAMPTZ '2025-03-03 11:00:00+00' AND __time < TIMESTAMPTZ '2025-03-03 12:00:00+00'
GROUP BY id ORDER BY count DESC, id ASC NULLS LAST LIMIT 50000
"""


def whole_windows(df: DataFrame, since_us: int, until_us: int, size: str) -> DataFrame:
    """Readings of the epoch-aligned windows that overlap ``[since, until)``, each window complete."""
    step = duration_micros(size)
    first = since_us - since_us % step
    last = (until_us - 1) - (until_us - 1) % step + step
    return df.where((F.col("__time") >= ts_literal(first)) & (F.col("__time") < ts_literal(last)))


def alert_summary(
    df: DataFrame,
    until: str = CHART_UNTIL,
    lookback: str = CHART_LOOKBACK,
    size: str = "30 seconds",
    threshold: float = 10.0,
    limit: int = 50_000,
) -> DataFrame:
    """Alerts of the tumbling rule in the chart's time range, summarised per tag.

    Only the windows that can hold an alert time in ``[since, until)`` are
    read: the readings are cut to whole windows around the range before the
    detector runs, which leaves those windows complete and lets the time
    filter reach the scan.
    """
    since_us = lookback_start(until, lookback)
    until_us = timestamp_micros_of(until)
    alerts = detect.tumbling_alerts(whole_windows(df, since_us, until_us, size), size, threshold)
    return metrics.alert_summary(alerts, since_us, until_us, limit)


def alert_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved alert table chart over the last hour, most alerts first."""
    return alert_summary(readings(spark, tables_dir))


# Per tag and agent metrics, ranked on count.
TOP_ROWS_SQL = f"""{_FINITE}
SELECT row_number() OVER (ORDER BY count DESC, id ASC NULLS LAST, agent ASC NULLS LAST)::INTEGER AS rank, *
FROM (SELECT id, agent, count(*) AS count, max(fv) AS max__v, sum(fv) AS sum__v, min(fv) AS min__v
      FROM r GROUP BY id, agent)
ORDER BY rank LIMIT 50000
"""


def top_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag and agent metrics ranked by row count, at most 50,000 rows."""
    grouped = metrics.reading_metrics(readings(spark, tables_dir), ("id", "agent"))
    return metrics.top_rows(grouped, "count", ("id", "agent"), 50_000, desc=True)


# Buckets of the ten tags with the most rows.
TOP_SERIES_SQL = f"""{_FINITE},
top AS (SELECT id FROM readings WHERE id IS NOT NULL GROUP BY id ORDER BY count(*) DESC, id LIMIT 10)
SELECT id, time_bucket(INTERVAL '1 minute', __time, {_EPOCH}) AS bucket, count(*) AS count,
       max(fv) AS max__v, min(fv) AS min__v
FROM r WHERE id IN (SELECT id FROM top) GROUP BY 1, 2
"""


def top_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute buckets of the ten tags with the most readings."""
    return metrics.top_series(readings(spark, tables_dir), 10, "1 minute")


# Newest readings first, capped at 10,000 rows.
RAW_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY __time DESC, id ASC NULLS LAST, agent ASC NULLS LAST, v ASC NULLS LAST)::INTEGER AS rank,
       __time, id, v, agent
FROM readings ORDER BY rank LIMIT 10000
"""


def raw_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest 10,000 readings with their rank."""
    order = [
        F.col("__time").desc(),
        F.col("id").asc_nulls_last(),
        F.col("agent").asc_nulls_last(),
        F.col("v").asc_nulls_last(),
    ]
    return metrics.raw_rows(readings(spark, tables_dir), order, 10_000, newest_first="__time")


# Each tag's share of the rows in each minute.
SERIES_CONTRIBUTION_SQL = f"""
SELECT id, time_bucket(INTERVAL '1 minute', __time, {_EPOCH}) AS bucket, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY time_bucket(INTERVAL '1 minute', __time, {_EPOCH})) AS share
FROM readings GROUP BY 1, 2
"""


def series_contribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tag's share of the readings in each minute."""
    return metrics.contribution(readings(spark, tables_dir), "1 minute", "id")


# Wide fan records: speed and X and Y vibration per fan and second.
WIDE_FAN_RECORDS_SQL = f"""{_FINITE}
SELECT regexp_extract(id, '^(Fan[0-9]+)(RPM|XAccel|YAccel)$', 1) AS fan, __time,
       max(CASE WHEN regexp_extract(id, '^(Fan[0-9]+)(RPM|XAccel|YAccel)$', 2) = 'RPM' THEN fv END) AS rpm,
       max(CASE WHEN regexp_extract(id, '^(Fan[0-9]+)(RPM|XAccel|YAccel)$', 2) = 'XAccel' THEN fv END) AS x_accel,
       max(CASE WHEN regexp_extract(id, '^(Fan[0-9]+)(RPM|XAccel|YAccel)$', 2) = 'YAccel' THEN fv END) AS y_accel
FROM r WHERE regexp_matches(id, '^(Fan[0-9]+)(RPM|XAccel|YAccel)$')
GROUP BY 1, 2
"""


def wide_fan_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per fan and second with speed and X and Y vibration."""
    return metrics.pivot_sensors(readings(spark, tables_dir))


# Polls per tag by the number of agents that delivered them.
AGENT_OVERLAP_REPORT_SQL = """
WITH p AS (
  SELECT id, __time, v, count(DISTINCT agent) AS agents, count(*) AS n
  FROM readings WHERE v IS NOT NULL GROUP BY id, __time, v)
SELECT id, count(*) AS polls,
       sum(CASE WHEN agents = 1 THEN 1 ELSE 0 END)::BIGINT AS one_agent,
       sum(CASE WHEN agents = 2 THEN 1 ELSE 0 END)::BIGINT AS two_agents,
       sum(CASE WHEN agents >= 3 THEN 1 ELSE 0 END)::BIGINT AS three_plus,
       sum(n)::BIGINT AS rows
FROM p GROUP BY id
"""


def agent_overlap_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag, polls delivered by one, two, or three or more agents."""
    return metrics.agent_overlap(readings(spark, tables_dir))


# Distinct readings.
DISTINCT_READINGS_SQL = "SELECT DISTINCT __time, id, v, agent FROM readings"


def distinct_readings(df: DataFrame, keys: tuple[str, ...] = ("__time", "id", "v", "agent")) -> DataFrame:
    """One row per distinct key combination (nulls equal nulls, NaN equals NaN).

    Copies meet in one task only per distinct reading, which is tiny even for
    the hottest tag. Few readings have copies, so rows are dealt by their keys
    before they are compared: a task then holds one small part of the keys, not
    all those of a large file.
    """
    return df.repartition(*keys).dropDuplicates(list(keys))


def distinct_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct reading (time, tag, value, agent)."""
    return distinct_readings(readings(spark, tables_dir))


# Silences longer than a minute per tag and agent.
SENSOR_GAP_REPORT_SQL = """
WITH t AS (SELECT DISTINCT id, agent, __time FROM readings),
p AS (SELECT id, agent, lag(__time) OVER (PARTITION BY id, agent ORDER BY __time) AS gap_start, __time AS gap_end FROM t)
SELECT id, agent, gap_start, gap_end, (epoch(gap_end) - epoch(gap_start))::BIGINT AS gap_s
FROM p WHERE gap_start IS NOT NULL AND epoch(gap_end) - epoch(gap_start) > 60
"""


def sensor_gap_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences longer than a minute per tag and agent."""
    return metrics.delivery_gaps(readings(spark, tables_dir), ("id", "agent"), 60, "1 hour")


_SERIES_CTE = f"""WITH s AS (
  SELECT id, time_bucket(INTERVAL '1 minute', __time, {_EPOCH}) AS bucket,
         max(CASE WHEN isnan(v) THEN NULL ELSE v END) AS value
  FROM readings GROUP BY 1, 2
  HAVING max(CASE WHEN isnan(v) THEN NULL ELSE v END) IS NOT NULL)"""

# Trailing five-bucket statistics and running sum of each tag's minute series.
ROLLING_METRIC_SQL = f"""{_SERIES_CTE}
SELECT id, bucket, value,
  avg(value) OVER w5 AS rolling_mean, sum(value) OVER w5 AS rolling_sum, stddev_samp(value) OVER w5 AS rolling_std,
  sum(value) OVER (PARTITION BY id ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sum
FROM s WINDOW w5 AS (PARTITION BY id ORDER BY bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


def minute_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tag's series of the largest finite reading per minute."""
    return timeseries.max_series(readings(spark, tables_dir), "1 minute", "id")


def rolling_metric_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing five-minute statistics and running sum of each tag's series."""
    return timeseries.rolling(minute_series(spark, tables_dir), ("id",), "value", 5)


# Each bucket against the previous row of its series.
PERIOD_COMPARE_SQL = f"""{_SERIES_CTE},
l AS (SELECT id, bucket, value, lag(value) OVER (PARTITION BY id ORDER BY bucket) AS prev_value FROM s)
SELECT id, bucket, value, prev_value,
  CASE WHEN prev_value IS NULL OR prev_value = 0 THEN NULL ELSE value / prev_value - 1 END AS growth,
  CASE WHEN prev_value IS NULL OR prev_value = 0 THEN NULL ELSE value / prev_value END AS factor,
  value - prev_value AS difference
FROM l
"""


def period_compare_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each minute of a tag's series against the previous one."""
    return timeseries.period_compare(minute_series(spark, tables_dir), ("id",), "value", 1)


# Each bucket beside the same tag one hour earlier.
TIME_COMPARE_SQL = f"""{_SERIES_CTE}
SELECT a.id, a.bucket, a.value, b.value AS shifted_value, a.value - b.value AS difference
FROM s a LEFT JOIN s b ON a.id IS NOT DISTINCT FROM b.id AND b.bucket = a.bucket - INTERVAL '1 hour'
"""


def time_compare_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each minute of a tag's series beside the same minute an hour earlier."""
    return timeseries.time_compare(minute_series(spark, tables_dir), "1 hour", ("id",), "value")


# Each tag's minute series on a regular grid with four fills.
RESAMPLE_SERIES_SQL = f"""{_SERIES_CTE},
g AS (
  SELECT id, unnest(generate_series(min(bucket), max(bucket), INTERVAL '1 minute')) AS bucket
  FROM s GROUP BY id),
j AS (SELECT g.id, g.bucket, s.value FROM g LEFT JOIN s ON g.id IS NOT DISTINCT FROM s.id AND g.bucket = s.bucket)
SELECT id, bucket, value, coalesce(value, 0) AS zero_filled,
  last_value(value IGNORE NULLS) OVER (PARTITION BY id ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS forward_filled,
  first_value(value IGNORE NULLS) OVER (PARTITION BY id ORDER BY bucket ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS backward_filled
FROM j
"""


def resample_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tag's series on a one-minute grid with four ways of filling gaps."""
    return timeseries.resample(minute_series(spark, tables_dir), "1 minute", ("id",), "value")


# Damaged tags and values per collecting agent.
TAG_QUALITY_REPORT_SQL = """
SELECT agent, count(*) AS rows,
  count(*) FILTER (WHERE id IS NULL) AS null_id,
  count(*) FILTER (WHERE id <> trim(id)) AS padded_id,
  count(*) FILTER (WHERE id = lower(id) AND id <> upper(id)) AS lower_case_id,
  count(*) FILTER (WHERE regexp_matches(id, '[^ -~]')) AS non_ascii_id,
  count(*) FILTER (WHERE length(id) >= 250) AS long_id,
  count(*) FILTER (WHERE v IS NULL) AS null_v,
  count(*) FILTER (WHERE isnan(v)) AS nan_v
FROM readings GROUP BY agent
"""


def tag_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent: readings with damaged tags or values, to spot feed trouble."""
    return metrics.tag_quality(readings(spark, tables_dir), ("agent",))


# First and last delivery per tag and agent, and silence at the newest time.
SENSOR_LAST_SEEN_SQL = """
SELECT id, agent, count(*) AS rows, min(__time) AS first_seen, max(__time) AS last_seen,
       (epoch_us((SELECT max(__time) FROM readings)) - epoch_us(max(__time))) / 1e6 AS silent_s
FROM readings GROUP BY id, agent
"""


def sensor_last_seen_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag and agent: deliveries, first and last time, and current silence."""
    return metrics.last_seen(readings(spark, tables_dir), ("id", "agent"))
