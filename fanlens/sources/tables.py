"""Reading the stored tables.

Tables are Parquet (one folder or file per table). Reads are lazy, so filters
and column selections of the operators reach the scan (``PushedFilters``,
``ReadSchema``) and only the needed columns and row groups are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of a stored table: ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Stored times are UTC instants, wire times end in a literal Z, and every
    day, hour and text rendering in this library means UTC; a session in
    another zone would shift day boundaries and wire texts.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table, ``<tables_dir>/<name>.parquet``, in a UTC session."""
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table of readings: ``__time, id, v, agent``."""
    return read_table(spark, tables_dir, "readings").select("__time", "id", "v", "agent")
