"""File sources and sinks: snapshot files, log files, CSV and JSON exports,
saved tables, external SQL databases, and idempotent batch-folder appends.

Streams here use Spark's file sources. A topic transport other than files
(Kafka) is a ``readStream.format("kafka")`` away; the operators only see the
``(key, value, topic, partition, offset, timestamp)`` columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fanlens.schemas import SNAPSHOT

BATCH_COL = "batch_id"


# ---------------------------------------------------------------- reading


def read_snapshots(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Gateway snapshot files (one JSON object per file) whose names match
    ``glob``, with a fixed schema; ``file_name`` is the source file's name."""
    df = spark.read.schema(SNAPSHOT).option("pathGlobFilter", glob).option("multiLine", "true").json(path)
    return df.select(F.col("_metadata.file_name").alias("file_name"), "readResults")


def stream_snapshots(spark: SparkSession, path: str, glob: str = "*", max_files: int | None = None) -> DataFrame:
    """Follow a folder of gateway snapshot files (fixed schema); each new file
    is new input and ``file_name`` is its name."""
    reader = spark.readStream.schema(SNAPSHOT).option("pathGlobFilter", glob).option("multiLine", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    df = reader.json(path)
    return df.select(F.col("_metadata.file_name").alias("file_name"), "readResults")


def _split_lines(df: DataFrame) -> DataFrame:
    lines = F.split(F.col("value"), "\n", -1)
    trimmed = F.when(F.element_at(lines, -1) == "", F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)
    exploded = df.select(
        F.col("_metadata.file_name").alias("log_file"), F.posexplode(trimmed).alias("_pos", "line")
    )
    return exploded.select("log_file", (F.col("_pos") + 1).cast("long").alias("line_no"), "line")


def read_log_lines(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Lines of rolled log files: ``log_file, line_no`` (from 1) and ``line``.

    Each file is read whole and split, which gives exact line numbers; log
    files must therefore be rolled at a bounded size, as they are for tailing.
    """
    df = spark.read.option("pathGlobFilter", glob).text(path, wholetext=True)
    return _split_lines(df)


def stream_log_lines(spark: SparkSession, path: str, glob: str = "*", max_files: int | None = None) -> DataFrame:
    """Follow a folder of rolled log files from the beginning; the checkpoint of
    the consuming query remembers which files were read."""
    reader = spark.readStream.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return _split_lines(reader.text(path, wholetext=True))


def stream_table(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    glob: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """A folder of Parquet files as a stream (each new file is new input)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def read_batches(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a table written by ``write_batch``, without its batch folders.

    With a ``schema`` (partition columns included), a table that has no rows
    or no folder yet reads as empty instead of failing.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        df = spark.createDataFrame([], schema)
    return df.drop(BATCH_COL) if BATCH_COL in df.columns else df


# ---------------------------------------------------------------- writing


def write_batch(
    df: DataFrame,
    path: str,
    batch_id: int,
    partition_by: tuple[str, ...] = (),
    fmt: str = "parquet",
) -> None:
    """Append one micro-batch so that re-running the batch replaces, rather
    than repeats, its rows: the batch's files live under ``batch_id=<n>``
    (below any other partition columns) and are overwritten on a re-run."""
    out = df.withColumn(BATCH_COL, F.lit(int(batch_id)))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COL)
        .format(fmt)
        .save(path)
    )


def write_own_batches(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> None:
    """Like ``write_batch``, for rows that name the batch they come from in ``batch_id``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by, BATCH_COL).format(fmt).save(path)


def export_csv(df: DataFrame, path: str, **options: str) -> None:
    """Write a result as CSV files with a header and no index column; null is
    an empty field. Extra writer options pass through."""
    opts = {
        "header": "true",
        "nullValue": "",
        "emptyValue": '""',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    opts.update(options)
    df.write.mode("overwrite").options(**opts).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back files written by ``export_csv`` with their header and types."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .csv(path)
    )


def export_json(df: DataFrame, path: str, time_format: str = "epoch_ms") -> None:
    """Write a result as JSON lines; timestamps as integer Unix milliseconds
    (``epoch_ms``, the default) or ISO-8601 UTC text (``iso``)."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            if time_format == "epoch_ms":
                c = F.unix_millis(c)
            else:
                c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
        cols.append(c.alias(field.name))
    df.select(*cols).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def create_table_as(
    df: DataFrame,
    name: str,
    path: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Save a result as a new named table at ``path``, optionally forcing the
    column types (and order) of ``schema``. An existing name is refused and
    left unchanged."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        raise ValueError(f"table {name} already exists")
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    df.write.mode("errorifexists").option("path", path).format("parquet").saveAsTable(name)
    return spark.table(name)


def csv_to_table(
    spark: SparkSession,
    path: str,
    table: str,
    table_path: str,
    schema: T.StructType | str | None = None,
    mode: str = "append",
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    **options: str,
) -> DataFrame:
    """Load CSV files into a named table with the upload defaults: comma,
    header, blank lines skipped, leading spaces kept, an empty field as null,
    dates parsed, duplicate header names made distinct, appended.

    Pass ``schema`` for production loads; without it Spark infers the types,
    which costs an extra pass over the files.
    """
    opts = {
        "header": "true",
        "sep": ",",
        "multiLine": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": timestamp_format,
        "mode": "PERMISSIVE",
    }
    opts.update(options)
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    df = _distinct_names(df)
    df.write.mode(mode).option("path", table_path).format("parquet").saveAsTable(table)
    return spark.table(table)


def _distinct_names(df: DataFrame) -> DataFrame:
    """Rename repeated column names ``a, a`` to ``a, a.1`` (upload behaviour)."""
    seen: dict[str, int] = {}
    names = []
    for name in df.columns:
        if name in seen:
            seen[name] += 1
            names.append(f"{name}.{seen[name]}")
        else:
            seen[name] = 0
            names.append(name)
    return df.toDF(*names) if names != df.columns else df


def read_database(
    spark: SparkSession,
    url: str,
    table: str,
    column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table of an external SQL database given by JDBC URL.

    With ``column`` and bounds, the read is split into ``num_partitions``
    parallel range queries on that numeric column (rows outside the bounds
    still land in the first and last ranges).
    """
    props = dict(properties or {})
    if column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions or 1,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)
