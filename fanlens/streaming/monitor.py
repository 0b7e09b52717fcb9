"""The whole monitoring flow in one run folder, from which it can be resumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens import schemas
from fanlens.streaming import queries as q

_ALERT_MESSAGE_DDL = "key STRING, value STRING, batch_id INT"


def run_monitor(raw: DataFrame, run: str, trigger: dict | None = None) -> None:
    """Take all that the raw readings stream holds through every sink, then stop.

    ``run`` gets the ORC ``archive``, the ``readings`` table and its
    ``quarantine``, the ``detector``'s log, the ``alerts-topic``, the
    ``alert-table`` and the ``outbox``, each with a checkpoint of its own. A
    later call with the same folder goes on where each sink stopped, even in
    the middle of a run. Messages are parsed once, for the readings table and
    its quarantine; the archive and the detector read those.
    """
    spark = raw.sparkSession
    q.run_to_end(q.start_reading_ingest(raw, f"{run}/readings", f"{run}/quarantine", f"{run}/cp-readings", trigger))
    readings = spark.readStream.schema(schemas.READINGS_TABLE_DDL).parquet(f"{run}/readings")
    rejects = spark.readStream.schema(schemas.QUARANTINE_DDL).parquet(f"{run}/quarantine")
    q.run_to_end(q.start_archive(rejects, f"{run}/archive", f"{run}/cp-archive", trigger, accepted=readings))
    publish = q.topic_publisher(f"{run}/alerts-topic")
    q.run_to_end(q.start_alert_feed(readings, f"{run}/detector", f"{run}/cp-detector", publish=publish, trigger=trigger))
    messages = spark.readStream.schema(_ALERT_MESSAGE_DDL).parquet(f"{run}/alerts-topic")
    alerts = q.stream_alerts(spark, f"{run}/detector")
    sent = [
        q.start_alert_ingest(messages, f"{run}/alert-table", f"{run}/alert-quarantine", f"{run}/cp-alerts", trigger),
        q.start_outbox(alerts, f"{run}/outbox", f"{run}/cp-outbox", trigger=trigger),
    ]
    for query in sent:
        q.run_to_end(query)


def sink_counts(spark: SparkSession, run: str) -> DataFrame:
    """Per tag and agent, the rows that each sink of a monitor's run folder holds."""
    sinks = {
        "archived": q.read_archive(spark, f"{run}/archive"),
        "stored": q.read_readings_table(spark, f"{run}/readings"),
        "alerts": q.read_alert_table(spark, f"{run}/detector"),
        "notified": q.read_outbox(spark, f"{run}/outbox"),
    }
    counted = None
    for name, rows in sinks.items():
        n = rows.groupBy("id", "agent").agg(F.count("*").alias("n")).select("id", "agent", F.lit(name).alias("sink"), "n")
        counted = n if counted is None else counted.unionByName(n)
    sums = [F.sum(F.when(F.col("sink") == name, F.col("n")).otherwise(0)).alias(name) for name in sinks]
    return counted.groupBy("id", "agent").agg(*sums)
