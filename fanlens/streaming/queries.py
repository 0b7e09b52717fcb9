"""Structured Streaming queries of the monitoring flow.

One raw readings stream feeds several checkpointed queries, one per sink:
the ORC archive, the typed readings table with its quarantine, the detector,
the de-duplicated readings and the chart envelope. Alerts are published on
the alerts topic, loaded into the alert table and turned into notifications.

Sinks write through ``foreachBatch`` into ``batch_id=<n>`` folders that a
re-run of the same batch overwrites, so a restart from the checkpoint neither
loses nor repeats rows.

No query keeps stream state. Aggregates are stored per batch and put together
when they are read, and what a batch must know of earlier ones it reads from
the stored hours that its own readings fall in. So no reading is too late, and
memory doesn't grow with the time that a stream has run.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fanlens import schemas
from fanlens.functions.columns import duration_micros, finite, time_bucket
from fanlens.operators import detect, ingest
from fanlens.sources.files import BATCH_COL, read_batches, write_batch, write_own_batches

DEFAULT_TRIGGER = {"availableNow": True}


def _start(
    df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A batch-folder table with its batch ids; empty if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _hour(ts: str) -> Column:
    """Hours since the epoch, by which tables that later batches look into are partitioned."""
    return F.floor(F.unix_seconds(ts) / F.lit(3600)).cast("int")


def _hours_of(rows: DataFrame, around: int = 0) -> list[int]:
    """The hours that some rows fall in, and so many before and after. One number per hour reaches the driver."""
    hours = [row.hour for row in rows.select("hour").distinct().collect()]
    return sorted({hour + i for hour in hours for i in range(-around, around + 1)})


# ---------------------------------------------------------------- ingest


def start_reading_ingest(
    raw: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Raw readings topic to the typed readings table (partitioned by event
    date) and the quarantine of messages that do not decode."""
    classified = ingest.classify_messages(raw)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        accepted = ingest.accepted_messages(batch).withColumn("event_date", F.to_date("__time"))
        write_batch(accepted, table_path, batch_id, ("event_date",))
        write_batch(ingest.rejected_messages(batch), quarantine_path, batch_id)
        batch.unpersist()

    return _start(classified, sink, checkpoint, trigger)


def start_snapshot_ingest(
    snapshots: DataFrame,
    table_path: str,
    checkpoint: str,
    agent: str = "agent-1",
    first: int | None = 6,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Gateway snapshot files to readings (device time, prefix removed, the
    collecting agent) appended to a table partitioned by event date. The whole
    path is narrow: scan, explode and write in one stage per file."""
    readings = ingest.flatten_snapshots(snapshots, agent, first).withColumn("event_date", F.to_date("__time"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_path, batch_id, ("event_date",))

    return _start(readings, sink, checkpoint, trigger)


def read_readings_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed readings table written by the topic ingest."""
    return read_batches(spark, table_path, schemas.READINGS_TABLE_DDL).select(
        "topic", "partition", "offset", "__time", "id", "v", "agent"
    )


def start_archive(
    raw: DataFrame,
    archive_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    accepted: DataFrame | None = None,
) -> StreamingQuery:
    """Land the raw topic as ORC partitioned by event date, time kept as text.

    A topic that the readings ingest has already decoded is landed from its
    tables: ``accepted`` is then the stream of the readings table and ``raw``
    that of the quarantine. Rows keep the ingest's batch ids, so a batch that
    the ingest runs again replaces its rows here too.
    """
    rows = ingest.archive_rows(raw) if accepted is None else ingest.archive_rows_of_decoded(accepted, raw, (BATCH_COL,))

    def sink(batch: DataFrame, batch_id: int) -> None:
        if accepted is None:
            write_batch(batch, archive_path, batch_id, ("event_date",), fmt="orc")
        else:
            write_own_batches(batch, archive_path, ("event_date",), fmt="orc")

    return _start(rows, sink, checkpoint, trigger)


def register_archive_table(spark: SparkSession, name: str, archive_path: str) -> DataFrame:
    """Create (or refresh) the external table over the archive folder and
    register every partition, then return its rows."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} "
        "(`__time` STRING, id STRING, v DOUBLE, agent STRING, event_date DATE, batch_id INT) "
        f"USING orc PARTITIONED BY (event_date, batch_id) LOCATION '{archive_path}'"
    )
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name).select("__time", "id", "v", "agent", "event_date")


def read_archive(spark: SparkSession, archive_path: str, table: str | None = None) -> DataFrame:
    """The ORC archive's rows: through a named external table when ``table``
    is given (created or refreshed, all partitions registered), else straight
    from the folder. Filters on ``event_date`` prune partitions either way."""
    if table is not None:
        return register_archive_table(spark, table, archive_path)
    rows = spark.read.schema(
        "`__time` STRING, id STRING, v DOUBLE, agent STRING, event_date DATE, batch_id INT"
    ).orc(archive_path)
    return rows.select("__time", "id", "v", "agent", "event_date")


def start_edge_ingest(
    lines: DataFrame,
    readings_path: str,
    topic_path: str,
    quarantine_path: str,
    checkpoint: str,
    agent: str = "agent-1",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Edge log lines to readings: keep good lines, stamp the arrival time
    (the batch's own time, the same again when a batch is re-run) and the
    agent, publish them as reading messages and quarantine the rest."""
    classified = ingest.classify_edge_lines(lines)
    stamped = ingest.stamp_time(classified).withColumn("agent", F.lit(agent))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good = batch.where(F.col("reason").isNull()).select("log_file", "line_no", "__time", "id", "v", "agent")
        write_batch(good, readings_path, batch_id)
        write_batch(ingest.encode_readings(good), topic_path, batch_id)
        rejects = batch.where(F.col("reason").isNotNull()).select("log_file", "line_no", "line", "reason")
        write_batch(rejects, quarantine_path, batch_id)
        batch.unpersist()

    return _start(stamped, sink, checkpoint, trigger)


# ---------------------------------------------------------------- detectors


ALERT_KEYS = ("window_start", "id", "agent")


def start_alert_feed(
    readings: DataFrame,
    folder: str,
    checkpoint: str,
    size: str | int = "30 seconds",
    slide: str | int | None = None,
    threshold: float | Column = 10.0,
    publish: Callable[[DataFrame, int], None] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """The detector: after each batch, log and publish every alert that is new or has changed.

    Readings count however late they come. Each batch stores the ranges of its
    own readings under ``folder/panes``. Windows are put together from all
    batches up to this one, and those whose range differs from the range
    without this batch go to ``folder/alerts`` and to ``publish(alerts,
    batch_id)``. A re-run of a batch finds the same alerts again, so a
    publisher that replaces a batch's messages sends none twice.
    """
    around = 0 if slide is None else math.ceil(duration_micros(size) / duration_micros("1 hour"))
    spark = readings.sparkSession
    spark.createDataFrame([], schemas.ALERT_LOG_DDL).write.mode("append").partitionBy("window_date", BATCH_COL).parquet(
        f"{folder}/alerts"
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        panes = detect.pane_ranges(batch, size, slide).withColumn("hour", _hour("pane_start"))
        write_batch(panes, f"{folder}/panes", batch_id, ("hour",))
        stored = _stored(spark, f"{folder}/panes", schemas.PANES_DDL)
        hours = _hours_of(stored.where(F.col(BATCH_COL) == batch_id), around)
        known = stored.where(F.col("hour").isin(hours) & (F.col(BATCH_COL) <= batch_id))
        earlier = [F.when(F.col(BATCH_COL) < batch_id, F.col(c)) for c in ("__time", "minv", "maxv")]
        before = F.struct(F.max(earlier[0]), F.min(earlier[1]), F.max(earlier[2])).alias("_before")
        ranges = detect.window_panes(known, size, slide, detect.DEFAULT_KEYS, before)
        same = F.struct("__time", "minv", "maxv").eqNullSafe(F.col("_before"))
        alerts = ranges.where((F.col("maxv") - F.col("minv") > detect.limit_of(threshold)) & ~same).drop("_before")
        write_batch(alerts.withColumn("window_date", F.to_date("window_start")), f"{folder}/alerts", batch_id, ("window_date",))
        if publish:
            log = _stored(spark, f"{folder}/alerts", schemas.ALERT_LOG_DDL)
            publish(log.where(F.col(BATCH_COL) == batch_id).drop("window_date", BATCH_COL), batch_id)

    return _start(readings, sink, checkpoint, trigger)


def topic_publisher(topic_path: str, key: str | Column = "0") -> Callable[[DataFrame, int], None]:
    """Publishes alerts as messages on a topic kept in files; a re-run batch replaces its messages."""

    def publish(alerts: DataFrame, batch_id: int) -> None:
        write_batch(ingest.encode_alerts(alerts, key), topic_path, batch_id)

    return publish


def console_publisher(rows: int = 20) -> Callable[[DataFrame, int], None]:
    """Prints each batch's new and changed alerts for an operator."""

    def publish(alerts: DataFrame, batch_id: int) -> None:
        print(f"Alerts of batch {batch_id}")
        alerts.show(rows, truncate=False)

    return publish


def stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts that a detector logs in ``folder``, as a stream of new and changed ones."""
    return spark.readStream.schema(schemas.ALERT_LOG_DDL).parquet(f"{folder}/alerts").drop("window_date", BATCH_COL)


def _widest(alerts: DataFrame) -> DataFrame:
    """One row per alert. A window's range and latest time only grow, so the widest is the newest."""
    return alerts.groupBy(*ALERT_KEYS).agg(
        F.max("__time").alias("__time"), F.min("minv").alias("minv"), F.max("maxv").alias("maxv")
    )


def read_alert_table(
    spark: SparkSession,
    folder: str,
    since: str | dt.date | None = None,
    until: str | dt.date | None = None,
) -> DataFrame:
    """Current alerts of the detector that works in ``folder``.

    The log is partitioned by window date; ``since`` and ``until`` (dates,
    both inclusive) read only those partitions.
    """
    log = _stored(spark, f"{folder}/alerts", schemas.ALERT_LOG_DDL)
    if since is not None:
        log = log.where(F.col("window_date") >= F.lit(since).cast("date"))
    if until is not None:
        log = log.where(F.col("window_date") <= F.lit(until).cast("date"))
    return _widest(log).select("window_start", "__time", "id", "agent", "minv", "maxv")


def start_microbatch_alerts(
    readings: DataFrame,
    out_path: str,
    checkpoint: str,
    threshold: float = 10.0,
    every: str = "30 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Faithful detector: every ``every`` of processing time, the range rule on
    whatever arrived in that batch, per tag and agent (no state kept)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(detect.range_alerts(batch, ("id", "agent"), threshold), out_path, batch_id)

    return _start(readings, sink, checkpoint, trigger or {"processingTime": every})


# ---------------------------------------------------------------- readings views


def start_distinct_readings(
    readings: DataFrame,
    out_path: str,
    checkpoint: str,
    keys: Sequence[str] = ("__time", "id", "v", "agent"),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the first copy of each reading, however late the others come.

    A batch is compared with the stored readings of its own hours only.
    """
    cols = list(keys)

    def sink(batch: DataFrame, batch_id: int) -> None:
        stored = _stored(batch.sparkSession, out_path, schemas.DISTINCT_READINGS_DDL)
        fresh = batch.select(*cols).dropDuplicates().withColumn("hour", _hour("__time"))
        earlier = stored.where(F.col("hour").isin(_hours_of(fresh)) & (F.col(BATCH_COL) < batch_id)).alias("earlier")
        same = [F.col(f"fresh.{c}").eqNullSafe(F.col(f"earlier.{c}")) for c in cols]
        write_batch(fresh.alias("fresh").join(earlier, same, "left_anti"), out_path, batch_id, ("hour",))

    return _start(readings, sink, checkpoint, trigger)


def start_envelope(
    readings: DataFrame,
    log_path: str,
    checkpoint: str,
    grain: str = "5 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per tag and bucket, the highest and lowest reading of each batch."""
    v = finite("v")

    def sink(batch: DataFrame, batch_id: int) -> None:
        named = batch.where(F.col("id").isNotNull())
        ends = named.groupBy("id", time_bucket("__time", grain).alias("bucket")).agg(
            F.max(v).alias("max__v"), F.min(v).alias("min__v")
        )
        write_batch(ends, log_path, batch_id)

    return _start(readings, sink, checkpoint, trigger)


def read_envelope(spark: SparkSession, log_path: str) -> DataFrame:
    """The live chart envelope: highs and lows per tag and bucket over all batches so far."""
    log = _stored(spark, log_path, schemas.ENVELOPE_LOG_DDL)
    return log.groupBy("id", "bucket").agg(F.max("max__v").alias("max__v"), F.min("min__v").alias("min__v"))


# ---------------------------------------------------------------- alerts out


def start_alert_ingest(
    messages: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Alert messages to the typed alert table, binding JSON fields by name;
    values that are not alert objects go to the quarantine."""
    parsed = ingest.decode_alert_messages(messages)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good = batch.where(F.col("reason").isNull()).select("__time", "id", "minv", "maxv", "agent")
        write_batch(good.withColumn("event_date", F.to_date("__time")), table_path, batch_id, ("event_date",))
        write_batch(batch.where(F.col("reason").isNotNull()).select("value", "reason"), quarantine_path, batch_id)
        batch.unpersist()

    return _start(parsed, sink, checkpoint, trigger)


def read_alert_messages_table(spark: SparkSession, table_path: str, size: str | int = "30 seconds") -> DataFrame:
    """The typed alert table written by the alert ingest, one row per window of ``size``, tag and agent.

    A window that widened was published several times. Its range only grows,
    so the widest range and latest time are those of its newest message.
    """
    stored = read_batches(spark, table_path, schemas.ALERT_TABLE_DDL)
    merged = stored.groupBy(time_bucket("__time", size).alias("_window"), "id", "agent").agg(
        F.max("__time").alias("__time"), F.min("minv").alias("minv"), F.max("maxv").alias("maxv")
    )
    return merged.select("__time", "id", "minv", "maxv", "agent")


# Mailbox that receives alert notifications unless another is given.
DEFAULT_RECIPIENT = "fan-engineers@example.invalid"


def outbox_rows(alerts: DataFrame, recipient: str = DEFAULT_RECIPIENT) -> DataFrame:
    """One notification per alert; the message id is a hash of the alert's
    window, tag and agent, so it is stable across runs and unique per alert."""
    key = F.to_json(
        F.struct(F.unix_micros("window_start").alias("w"), "id", "agent"), {"ignoreNullFields": "false"}
    )
    tag = F.coalesce(F.col("id"), F.lit("(no tag)"))
    agent = F.coalesce(F.col("agent"), F.lit("(no agent)"))
    when = F.date_format("window_start", "yyyy-MM-dd HH:mm:ss")
    return alerts.select(
        F.sha2(key, 256).alias("message_id"),
        "window_start",
        "id",
        "agent",
        "__time",
        "minv",
        "maxv",
        F.lit(recipient).alias("recipient"),
        F.format_string("Fan alert: %s via %s", tag, agent).alias("subject"),
        F.format_string(
            "Sensor %s, collected by %s, swung from %s to %s in the window starting %s UTC "
            "(last reading %s UTC). Please check the fan.",
            tag,
            agent,
            F.col("minv").cast("string"),
            F.col("maxv").cast("string"),
            when,
            F.date_format("__time", "yyyy-MM-dd HH:mm:ss"),
        ).alias("body"),
    )


def start_outbox(
    alerts: DataFrame,
    outbox_path: str,
    checkpoint: str,
    recipient: str = DEFAULT_RECIPIENT,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write a notification for every new or changed alert of a stream of alerts."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        messages = outbox_rows(_widest(batch), recipient).withColumn("window_date", F.to_date("window_start"))
        write_batch(messages, outbox_path, batch_id, ("window_date",))

    return _start(alerts, sink, checkpoint, trigger)


def read_outbox(spark: SparkSession, outbox_path: str) -> DataFrame:
    """The newest notification of every alert, one row per message id."""
    stored = _stored(spark, outbox_path, schemas.OUTBOX_DDL)
    others = [c for c in stored.columns if c not in ("message_id", "window_date", BATCH_COL)]
    newest = stored.groupBy("message_id").agg(F.max_by(F.struct(*others), BATCH_COL).alias("_newest"))
    return newest.select("message_id", "_newest.*")
