"""Topic transports for the readings and alerts topics.

The operators only see the broker's columns ``key, value, topic, partition,
offset, timestamp``. Kafka is the production transport (it needs the
``spark-sql-kafka`` package on the cluster); a folder of Parquet files with the
same columns serves for replays and tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fanlens.schemas import MESSAGE
from fanlens.sources.files import stream_table


def kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a topic. The detector starts at the latest offset; tables
    that must hold every message start at ``earliest``. ``max_offsets_per_trigger``
    bounds a micro-batch (back-pressure)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*[f.name for f in MESSAGE.fields])


def file_topic_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """A folder of Parquet files with the broker's columns, as a stream."""
    return stream_table(spark, folder, MESSAGE, max_files=max_files)


def kafka_publish(messages: DataFrame, servers: str, topic: str) -> None:
    """Write ``key, value`` rows of a batch to a topic (at least once)."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def kafka_publish_stream(messages: DataFrame, servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Continuously write ``key, value`` rows of a stream to a topic."""
    return (
        messages.select("key", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
