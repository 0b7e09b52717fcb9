"""Detector jobs over the stored readings table.

Each job takes the session and the folder holding the tables, and returns a
lazy DataFrame. The SQL constants state what each job returns in
plain SQL over the same tables; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fanlens.operators import detect
from fanlens.sources.tables import readings

# Range rule per tag and agent over the whole table.
RANGE_ALERTS_SQL = """
SELECT max(__time) AS __time, id, agent,
       min(CASE WHEN isnan(v) THEN NULL ELSE v END) AS minv,
       max(CASE WHEN isnan(v) THEN NULL ELSE v END) AS maxv
FROM readings
GROUP BY id, agent
HAVING max(CASE WHEN isnan(v) THEN NULL ELSE v END)
     - min(CASE WHEN isnan(v) THEN NULL ELSE v END) > 10
"""

# Range rule per 30-second epoch-aligned window, tag and agent.
TUMBLING_ALERTS_SQL = """
SELECT time_bucket(INTERVAL '30 seconds', __time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       max(__time) AS __time, id, agent,
       min(CASE WHEN isnan(v) THEN NULL ELSE v END) AS minv,
       max(CASE WHEN isnan(v) THEN NULL ELSE v END) AS maxv
FROM readings
GROUP BY 1, id, agent
HAVING max(CASE WHEN isnan(v) THEN NULL ELSE v END)
     - min(CASE WHEN isnan(v) THEN NULL ELSE v END) > 10
"""

# Range rule over 15-second windows sliding by 5 seconds.
SLIDING_ALERTS_SQL = """
WITH w AS (
  SELECT time_bucket(INTERVAL '5 seconds', __time, TIMESTAMPTZ '1970-01-01 00:00:00+00')
           - INTERVAL '5 seconds' * k AS window_start,
         __time, id, agent, CASE WHEN isnan(v) THEN NULL ELSE v END AS v
  FROM readings, range(3) AS r(k)
)
SELECT window_start, max(__time) AS __time, id, agent, min(v) AS minv, max(v) AS maxv
FROM w
GROUP BY window_start, id, agent
HAVING max(v) - min(v) > 10
"""

# Sample variance above 10 over 15-second windows sliding by 5 seconds.
SLIDING_VARIANCE_ALERTS_SQL = """
WITH w AS (
  SELECT time_bucket(INTERVAL '5 seconds', __time, TIMESTAMPTZ '1970-01-01 00:00:00+00')
           - INTERVAL '5 seconds' * k AS window_start,
         __time, id, agent, CASE WHEN isnan(v) THEN NULL ELSE v END AS v
  FROM readings, range(3) AS r(k)
)
SELECT window_start, max(__time) AS __time, id, agent, count(v) AS n, var_samp(v) AS variance
FROM w
GROUP BY window_start, id, agent
HAVING count(v) >= 2 AND var_samp(v) > 10
"""

# Windows with finite readings per tag and hour, and how many alert.
ALERT_RATE_BY_TAG_HOUR_SQL = """
WITH g AS (
  SELECT time_bucket(INTERVAL '30 seconds', __time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS ws, id, agent,
         min(CASE WHEN isnan(v) THEN NULL ELSE v END) AS minv,
         max(CASE WHEN isnan(v) THEN NULL ELSE v END) AS maxv,
         count(CASE WHEN isnan(v) THEN NULL ELSE v END) AS n
  FROM readings GROUP BY 1, id, agent
)
SELECT id, date_trunc('hour', ws) AS hour, count(*) AS windows,
       sum(CASE WHEN maxv - minv > 10 THEN 1 ELSE 0 END)::BIGINT AS alerts,
       sum(CASE WHEN maxv - minv > 10 THEN 1 ELSE 0 END) / count(*) AS alert_rate
FROM g WHERE n > 0
GROUP BY id, date_trunc('hour', ws)
"""


def range_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range rule per tag and agent over the whole readings table."""
    return detect.range_alerts(readings(spark, tables_dir))


def tumbling_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range rule per 30-second window, tag and agent (threshold 10)."""
    return detect.tumbling_alerts(readings(spark, tables_dir), "30 seconds", 10.0)


def sliding_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range rule per 15-second window sliding by 5 seconds (threshold 10)."""
    return detect.sliding_alerts(readings(spark, tables_dir), "15 seconds", "5 seconds", 10.0)


def sliding_variance_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample variance above 10 in 15-second windows sliding by 5 seconds."""
    return detect.sliding_variance_alerts(readings(spark, tables_dir), "15 seconds", "5 seconds", 10.0)


def alert_rate_by_tag_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag and hour: 30-second windows with readings and how many alert."""
    return detect.alert_rate_by_tag_hour(readings(spark, tables_dir), "30 seconds", 10.0)


# Runs of consecutive alerting 30-second windows per tag and agent.
ALERT_EPISODES_SQL = """
WITH a AS (
  SELECT time_bucket(INTERVAL '30 seconds', __time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
         max(__time) AS __time, id, agent,
         min(CASE WHEN isnan(v) THEN NULL ELSE v END) AS minv,
         max(CASE WHEN isnan(v) THEN NULL ELSE v END) AS maxv
  FROM readings GROUP BY 1, id, agent
  HAVING max(CASE WHEN isnan(v) THEN NULL ELSE v END) - min(CASE WHEN isnan(v) THEN NULL ELSE v END) > 10),
r AS (
  SELECT *, floor(epoch_us(window_start) / 30000000)
            - row_number() OVER (PARTITION BY id, agent ORDER BY window_start) AS run
  FROM a)
SELECT id, agent, min(window_start) AS episode_start, max(window_start) + INTERVAL '30 seconds' AS episode_end,
       count(*) AS windows, min(minv) AS minv, max(maxv) AS maxv, max(__time) AS last_time
FROM r GROUP BY id, agent, run
"""


def alert_episodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert episodes: consecutive alerting 30-second windows of a tag and agent."""
    alerts = detect.tumbling_alerts(readings(spark, tables_dir), "30 seconds", 10.0)
    return detect.alert_episodes(alerts, "30 seconds")
