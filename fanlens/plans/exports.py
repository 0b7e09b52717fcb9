"""Result exports, saved tables, SQL access and virtual datasets.

Exports write to a fresh folder under the cluster's shared folder and return
what a reader of the files gets back, so a round trip can be checked.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fanlens.operators import detect, metrics, usage
from fanlens.plans import charts
from fanlens.schemas import ALERT
from fanlens.session import new_run_dir
from fanlens.sources.files import create_table_as, export_csv, export_json, read_csv_export
from fanlens.sources.tables import readings

METRICS_CSV_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("max__v", T.DoubleType()),
        T.StructField("sum__v", T.DoubleType()),
        T.StructField("min__v", T.DoubleType()),
    ]
)

ENVELOPE_JSON_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("bucket", T.LongType()),
        T.StructField("max__v", T.DoubleType()),
        T.StructField("min__v", T.DoubleType()),
    ]
)


def result_csv_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-tag reading metrics exported as CSV with a header, read back."""
    out = f"{new_run_dir(spark, 'csv-export')}/reading_metrics"
    export_csv(metrics.reading_metrics(readings(spark, tables_dir), ("id",)), out)
    return read_csv_export(spark, out, METRICS_CSV_SCHEMA)


def result_json_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line chart's envelope exported as JSON lines with epoch-ms times."""
    out = f"{new_run_dir(spark, 'json-export')}/reading_envelope"
    export_json(charts.reading_envelope(readings(spark, tables_dir)), out, "epoch_ms")
    return spark.read.schema(ENVELOPE_JSON_SCHEMA).json(out)


def result_table_save_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range alerts saved as a new named table with a forced schema."""
    run = new_run_dir(spark, "saved-table")
    name = "range_alerts_" + os.path.basename(run).replace("-", "_")
    alert_schema = T.StructType([ALERT[c] for c in ("__time", "id", "agent", "minv", "maxv")])
    return create_table_as(detect.range_alerts(readings(spark, tables_dir)), name, f"{run}/table", alert_schema)


# ---------------------------------------------------------------- SQL access


def register_views(
    readings_df: DataFrame, alerts_df: DataFrame, names: tuple[str, str] = ("iot", "alerts")
) -> None:
    """Make readings and alerts queryable by SQL under fixed view names."""
    readings_df.createOrReplaceTempView(names[0])
    alerts_df.createOrReplaceTempView(names[1])


def register_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register ``iot`` and ``alerts`` and count their rows by SQL."""
    df = readings(spark, tables_dir)
    register_views(df, detect.tumbling_alerts(df, "30 seconds", 10.0))
    return spark.sql(
        "SELECT 'iot' AS name, count(*) AS rows FROM iot UNION ALL SELECT 'alerts', count(*) FROM alerts"
    )


def run_sql(
    spark: SparkSession, sql: str, params: Mapping[str, object] | None = None, limit: int | None = None
) -> DataFrame:
    """Run ad-hoc SQL with bound named parameters (``:name``; values are bound,
    never pasted into the text) and an optional row cap."""
    df = spark.sql(sql, args=dict(params or {}))
    return df.limit(limit) if limit is not None else df


# Per tag and agent: readings above a bound since a time, from the SQL editor.
EDITOR_QUERY = """
SELECT id, agent, count(*) AS rows, max(v) AS max_v, min(v) AS min_v
FROM iot
WHERE __time >= :since AND v > :low AND NOT isnan(v)
GROUP BY id, agent
"""


def run_sql_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad-hoc SQL over the registered views with bound parameters: per tag and agent, readings above 100 since 09:00."""
    df = readings(spark, tables_dir)
    register_views(df, detect.tumbling_alerts(df, "30 seconds", 10.0))
    since = dt.datetime(2025, 3, 3, 9, 0, tzinfo=dt.timezone.utc)
    return run_sql(spark, EDITOR_QUERY, {"since": since, "low": 100.0})


def virtual_dataset(
    spark: SparkSession,
    name: str,
    sql: str,
    by: Sequence[str],
    metric_names: Sequence[str],
    registry: Mapping = metrics.READING_METRICS,
) -> DataFrame:
    """A saved SQL query used as a dataset: registered as a view under its
    name, then grouped by its dimensions with its named metrics."""
    spark.sql(sql).createOrReplaceTempView(name)
    return metrics.metrics_by(spark.table(name), by, metric_names, registry)


# The saved query: readings of speed tags only.
RPM_READINGS_SQL = "SELECT * FROM readings WHERE id LIKE '%RPM'"

VIRTUAL_DATASET_SQL = """
SELECT agent, count(*) AS count, max(CASE WHEN isnan(v) THEN NULL ELSE v END) AS max__v
FROM readings WHERE id LIKE '%RPM' GROUP BY agent
"""


def virtual_dataset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The speed-tag readings as a saved SQL dataset, with rows and highest reading per agent."""
    readings(spark, tables_dir).createOrReplaceTempView("readings")
    return virtual_dataset(spark, "rpm_readings", RPM_READINGS_SQL, ("agent",), ("count", "max__v"))


# ---------------------------------------------------------------- annotations


def alert_annotations(alerts: DataFrame) -> DataFrame:
    """Alerts as an annotation layer per tag, to overlay on the line chart."""
    return alerts.select(
        F.concat(F.lit("alerts:"), F.coalesce("id", F.lit("(no tag)"))).alias("layer"),
        F.col("window_start").alias("start_dttm"),
        F.col("__time").alias("end_dttm"),
        F.format_string("%s swung %.2f", F.coalesce("agent", F.lit("(no agent)")), F.col("maxv") - F.col("minv")).alias(
            "short_descr"
        ),
        F.to_json(F.struct("minv", "maxv", "agent")).alias("json_metadata"),
    )


def annotation_layer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Fan1RPM alert layer within the saved line chart's last hour."""
    until = charts.CHART_UNTIL
    since_us = charts.lookback_start(until, charts.CHART_LOOKBACK)
    tag = readings(spark, tables_dir).where(F.col("id") == "Fan1RPM")
    around = charts.whole_windows(tag, since_us, charts.timestamp_micros_of(until), "30 seconds")
    alerts = detect.tumbling_alerts(around, "30 seconds", 10.0)
    return usage.annotations(alert_annotations(alerts), "alerts:Fan1RPM", since_us, until)



# CSV round trip of the per-tag reading metrics.
RESULT_CSV_EXPORT_SQL = """
SELECT id, count(*) AS count, max(fv) AS max__v, sum(fv) AS sum__v, min(fv) AS min__v
FROM (SELECT id, CASE WHEN isnan(v) THEN NULL ELSE v END AS fv FROM readings) GROUP BY id
"""

# JSON round trip of the line chart's envelope, bucket in epoch milliseconds.
RESULT_JSON_EXPORT_SQL = """
SELECT id, epoch_ms(time_bucket(INTERVAL '5 seconds', __time, TIMESTAMPTZ '1970-01-01 00:00:00+00')) AS bucket,
       max(fv) AS max__v, min(fv) AS min__v
FROM (SELECT __time, id, CASE WHEN isnan(v) THEN NULL ELSE v END AS fv FROM readings)
WHERE __time >= TIMESTAMPTZ '2025-03-03 11:00:00+00' AND __time < TIMESTAMPTZ '2025-03-03 12:00:00+00'
GROUP BY 1, 2
"""

# Range alerts as saved in the new table.
RESULT_TABLE_SAVE_SQL = """
SELECT max(__time) AS __time, id, agent, min(fv) AS minv, max(fv) AS maxv
FROM (SELECT __time, id, agent, CASE WHEN isnan(v) THEN NULL ELSE v END AS fv FROM readings)
GROUP BY id, agent HAVING max(fv) - min(fv) > 10
"""

# Row counts of the two registered views.
REGISTER_VIEWS_SQL = """
SELECT 'iot' AS name, count(*) AS rows FROM readings
UNION ALL
SELECT 'alerts', count(*) FROM (
  SELECT 1 FROM readings
  GROUP BY time_bucket(INTERVAL '30 seconds', __time, TIMESTAMPTZ '1970-01-01 00:00:00+00'), id, agent
  HAVING max(CASE WHEN isnan(v) THEN NULL ELSE v END) - min(CASE WHEN isnan(v) THEN NULL ELSE v END) > 10)
"""
