"""Upkeep of the raw topic's ORC archive: fewer, larger files, and the way back to typed readings.

A stream lands a few small files per batch and date. Both functions here read
them once and write few large ones per date. Spark splits a busy date over
several files by its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanlens.functions.columns import parse_wire_time


def compact_archive(archive: DataFrame, path: str) -> DataFrame:
    """Write the archive's rows as a new version at ``path``, with few files per date; returns its rows.

    The old version stays untouched, so readers can go on until the external
    table is pointed at the new one.
    """
    archive.hint("rebalance", "event_date").write.mode("errorifexists").partitionBy("event_date").orc(path)
    return archive.sparkSession.read.schema(archive.schema).orc(path).select(*archive.columns)


def rebuild_readings(archive: DataFrame, table_path: str) -> DataFrame:
    """Replace the archive's dates in a readings table that is partitioned by event date.

    Only complete readings are taken: a time of the wire form, an id, a finite
    value and an agent. A date whose archive rows are all incomplete ends up
    without readings, and dates that the archive lacks stay as they are. Text and
    repeated rows are kept. Returns the rows of the archive's dates.
    """
    spark = archive.sparkSession
    v = F.col("v")
    complete = (F.col("id") != "") & v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")) & F.col("agent").isNotNull()
    dated = archive.select(parse_wire_time("__time").alias("__time"), "id", "v", "agent", "event_date").where(
        F.col("event_date").isNotNull()
    )
    rows = dated.where(complete & F.col("__time").isNotNull())
    rows.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "event_date"
    ).parquet(table_path)
    dates = dated.select("event_date").distinct()
    for row in dates.join(rows.select("event_date").distinct(), "event_date", "left_anti").collect():
        nothing = spark.createDataFrame([], rows.drop("event_date").schema)
        nothing.write.mode("overwrite").parquet(f"{table_path}/event_date={row.event_date}")
    table = spark.read.schema(rows.schema).parquet(table_path)
    return table.join(F.broadcast(dates), "event_date", "left_semi").select("__time", "id", "v", "agent")
