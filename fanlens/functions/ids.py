"""Distributed numbering of rows.

A global ``row_number()`` without a partition runs in a single task. These
helpers split the rows into hash buckets, number each bucket on its own and add
the bucket's offset, found from the (tiny) table of bucket sizes. The numbers
are deterministic, dense and unique, so a recomputed partition after an
executor loss gets the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_ids(
    df: DataFrame,
    order_cols: list[str],
    start: Column | int = 1,
    name: str = "id",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``name`` numbering the rows ``start, start + 1, ...``.

    Rows are bucketed by a hash of ``order_cols`` (which must identify a row),
    numbered in ``order_cols`` order inside their bucket, and offset by the
    sizes of the lower buckets. There is one bucket per shuffle partition by
    default, so buckets grow with the cluster, not with the data.
    """
    if buckets is None:
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    keyed = df.withColumn("_bucket", F.pmod(F.xxhash64(*order_cols), F.lit(buckets)))
    numbered = keyed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols))
    )
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        (
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    # The offsets table has one row per bucket, so broadcasting it is safe.
    out = numbered.join(F.broadcast(offsets), "_bucket")
    return out.withColumn(name, start_col + F.col("_offset") + F.col("_rn") - 1).drop(
        "_bucket", "_rn", "_offset"
    )
