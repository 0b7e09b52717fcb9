"""Streaming jobs over the raw readings topic and the edge log lines.

Each job reads a stored table as a stream (the file source stands in for the
broker; every new file is new input), runs the checkpointed queries to the
end of the available input, and returns the sink's table read back. Work
folders are fresh per run, under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fanlens.operators import ingest
from fanlens.operators.archive import rebuild_readings
from fanlens.schemas import (
    DISTINCT_READINGS_DDL,
    EDGE_LINE,
    EDGE_READINGS_DDL,
    MESSAGE,
    MICROBATCH_ALERTS_DDL,
)
from fanlens.session import new_run_dir
from fanlens.sources.files import read_batches, stream_table
from fanlens.sources.tables import table_path, use_utc
from fanlens.streaming import queries as q
from fanlens.streaming.monitor import run_monitor

ALERT_TOPIC = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


def stored_table_stream(
    spark: SparkSession, tables_dir: str, name: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    """A stored table's files as a stream.

    A path with a pattern may name a folder or a single file, in any file
    system; the one-letter class matches that letter alone.
    """
    use_utc(spark)
    path = table_path(tables_dir, name)
    return stream_table(spark, f"{path[:-1]}[{path[-1]}]", schema, max_files=max_files)


def _accepted_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = stored_table_stream(spark, tables_dir, "messages", MESSAGE)
    return ingest.accepted_messages(ingest.classify_messages(raw))


def reading_topic_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw topic from the earliest offset to the date-partitioned readings
    table, rejects to the quarantine; returns the readings table."""
    run = new_run_dir(spark, "reading-ingest")
    raw = stored_table_stream(spark, tables_dir, "messages", MESSAGE)
    q.run_to_end(q.start_reading_ingest(raw, f"{run}/readings", f"{run}/quarantine", f"{run}/cp"))
    return q.read_readings_table(spark, f"{run}/readings")


def _run_detector(
    spark: SparkSession,
    tables_dir: str,
    run: str,
    size: str = "30 seconds",
    slide: str | None = None,
    publish: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    """Run the detector over the stored topic; returns its current alerts."""
    readings = _accepted_stream(spark, tables_dir)
    q.run_to_end(q.start_alert_feed(readings, f"{run}/detector", f"{run}/cp-detector", size, slide, 10.0, publish))
    return q.read_alert_table(spark, f"{run}/detector")


def tumbling_alert_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detector on the live topic: 30-second windows, threshold 10. New and
    changed alerts are published on the alerts topic while the stream runs."""
    run = new_run_dir(spark, "tumbling-alerts")
    return _run_detector(spark, tables_dir, run, publish=q.topic_publisher(f"{run}/alerts-topic"))


def sliding_alert_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15-second range rule sliding by 5 seconds on the live topic."""
    return _run_detector(spark, tables_dir, new_run_dir(spark, "sliding-alerts"), "15 seconds", "5 seconds")


def distinct_reading_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live readings without repeated copies of a reading."""
    run = new_run_dir(spark, "distinct-readings")
    q.run_to_end(q.start_distinct_readings(_accepted_stream(spark, tables_dir), f"{run}/out", f"{run}/cp"))
    return read_batches(spark, f"{run}/out", DISTINCT_READINGS_DDL).select("__time", "id", "v", "agent")


def reading_envelope_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line chart's 5-second highs and lows kept current from the topic."""
    run = new_run_dir(spark, "envelope")
    q.run_to_end(q.start_envelope(_accepted_stream(spark, tables_dir), f"{run}/log", f"{run}/cp"))
    return q.read_envelope(spark, f"{run}/log")


def reading_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw topic landed as a date-partitioned ORC archive, read back
    through an external table over the folder."""
    run = new_run_dir(spark, "archive")
    raw = stored_table_stream(spark, tables_dir, "messages", MESSAGE)
    q.run_to_end(q.start_archive(raw, f"{run}/archive", f"{run}/cp"))
    name = "fan_archive_" + os.path.basename(run).replace("-", "_")
    return q.register_archive_table(spark, name, f"{run}/archive")


def edge_line_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge log lines followed as a stream: good lines become stamped
    readings of agent-1 and reading messages; the rest is quarantined."""
    run = new_run_dir(spark, "edge-ingest")
    lines = stored_table_stream(spark, tables_dir, "edge_lines", EDGE_LINE)
    q.run_to_end(
        q.start_edge_ingest(
            lines, f"{run}/readings", f"{run}/readings-topic", f"{run}/quarantine", f"{run}/cp", "agent-1"
        )
    )
    return read_batches(spark, f"{run}/readings", EDGE_READINGS_DDL).select(
        "log_file", "line_no", "__time", "id", "v", "agent"
    )


def alert_table_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detector alerts published on the alerts topic, then loaded from the
    topic into the typed alert table by field name."""
    run = new_run_dir(spark, "alert-table")
    _run_detector(spark, tables_dir, run, publish=q.topic_publisher(f"{run}/alerts-topic"))
    messages = spark.readStream.schema(ALERT_TOPIC).parquet(f"{run}/alerts-topic")
    q.run_to_end(q.start_alert_ingest(messages, f"{run}/alert-table", f"{run}/alert-quarantine", f"{run}/cp-alerts"))
    return q.read_alert_messages_table(spark, f"{run}/alert-table")


def alert_outbox_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One notification per detector alert, with its current values."""
    run = new_run_dir(spark, "outbox")
    _run_detector(spark, tables_dir, run)
    q.run_to_end(q.start_outbox(q.stream_alerts(spark, f"{run}/detector"), f"{run}/outbox", f"{run}/cp-outbox"))
    return q.read_outbox(spark, f"{run}/outbox")


def microbatch_alert_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faithful detector: the range rule on whatever each trigger brought in;
    with the stored topic every file is one batch. Rows keep their batch id.

    A file is read by few tasks, so its messages are dealt to all cores before
    they are parsed, which takes most of the time."""
    run = new_run_dir(spark, "microbatch-alerts")
    raw = stored_table_stream(spark, tables_dir, "messages", MESSAGE, max_files=1)
    raw = raw.repartition(spark.sparkContext.defaultParallelism, "partition", "offset")
    accepted = ingest.accepted_messages(ingest.classify_messages(raw))
    q.run_to_end(q.start_microbatch_alerts(accepted, f"{run}/out", f"{run}/cp", 10.0, trigger={"availableNow": True}))
    out = spark.read.schema(MICROBATCH_ALERTS_DDL).parquet(f"{run}/out")
    return out.select("batch_id", "__time", "id", "agent", "minv", "maxv")


def alert_console_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print each batch's new and changed alerts to the console; returns all current alerts."""
    return _run_detector(spark, tables_dir, new_run_dir(spark, "preview"), publish=q.console_publisher())


def telemetry_monitor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole monitoring flow from one raw stream, one checkpoint per sink:
    archive, readings table and quarantine, detector, alerts topic, alert
    table and notification outbox. Returns the current alerts."""
    run = new_run_dir(spark, "monitor")
    run_monitor(stored_table_stream(spark, tables_dir, "messages", MESSAGE), run)
    return q.read_alert_table(spark, f"{run}/detector")


def closed_window_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert messages that hold once all readings are in, one per
    30-second window, tag and agent."""
    alerts = _run_detector(spark, tables_dir, new_run_dir(spark, "closed-alerts"))
    return ingest.encode_alerts(alerts, "0", keep=q.ALERT_KEYS)


def readings_rebuild_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings table made anew from the ORC archive of the raw topic, for
    when the broker no longer holds the messages."""
    run = new_run_dir(spark, "rebuild")
    raw = stored_table_stream(spark, tables_dir, "messages", MESSAGE)
    q.run_to_end(q.start_archive(raw, f"{run}/archive", f"{run}/cp"))
    return rebuild_readings(q.read_archive(spark, f"{run}/archive"), f"{run}/readings")
