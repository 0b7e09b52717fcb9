"""Whitening of embeddings: uncorrelated components of variance one.

Crawled data repeats, and so do its embeddings. Equal vectors are grouped
first and carry their number as a weight, so the covariance and the projection
are computed once per distinct vector and then joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanlens.session import new_run_dir

#: Entries are rounded down to this part of one and made positive by the offset.
STEPS_PER_UNIT = 1024
OFFSET = 100_000
#: Entries beyond this either way count as this, so that sums over billions of rows stay exact.
LARGEST = 1_000_000.0
#: A vector in more than this share of the rows is joined by broadcast; there can be at most 1,000 of them.
COMMON_SHARE = 0.001
#: Components with less variance than this share of the largest are rounding noise.
_NOISE = 1e-12


@dataclass
class Fit:
    """What the fit list tells: its size, sums per dimension, components (one per column) and their variances."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def on_grid(vector: Column) -> Column:
    """A vector as whole numbers; null if it is null or holds null or non-finite entries."""
    within = lambda c: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), c))
    whole = F.transform(vector.cast("array<double>"), lambda c: F.floor(within(c) * STEPS_PER_UNIT) + OFFSET)
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~bad, whole)


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Lists as the rows of a matrix; missing last entries count as zero before the offset."""
    lengths = np.diff(column.offsets.to_numpy())
    rows = np.full((len(column), dims), OFFSET, np.int64)
    rows[np.arange(dims) < lengths[:, None]] = column.flatten().to_numpy()
    return rows


def fit(distinct: DataFrame) -> Fit:
    """Components of distinct vectors ``x`` weighted by ``n``, by falling variance.

    Only sums leave the tasks: one row per dimension, then one per pair of dimensions.
    """
    rows = distinct.select("n", F.posexplode("x").alias("i", "x"))
    per_dim = rows.groupBy("i").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("x")).alias("s")).orderBy("i").collect()
    n = distinct.agg(F.sum("n")).first()[0] or 0
    dims = len(per_dim)
    sums = np.array([row.s + OFFSET * (n - row.n) for row in per_dim], np.int64)
    if not dims:
        return Fit(n, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    mean = sums / n

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            centred = _matrix(batch.column(0), dims) - mean
            total += (centred * batch.column(1).to_numpy()[:, None]).T @ centred
        lists = pa.ListArray.from_arrays(pa.array(range(0, dims * dims + 1, dims), pa.int32()), pa.array(total.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(range(dims), pa.int32()), lists], ["i", "products"])

    parts = distinct.select("x", "n").mapInArrow(products, "i int, products array<double>")
    entries = parts.select("i", F.posexplode("products").alias("j", "product"))
    covariance = np.zeros((dims, dims))
    for i, j, value in entries.groupBy("i", "j").agg(F.sum("product")).collect():
        covariance[i, j] = value / n
    variances, components = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-variances)
    order = order[variances[order] > _NOISE * max(variances.max(), _NOISE)]
    return Fit(n, sums, components[:, order], variances[order], float(np.trace(covariance)))


def _squared_deviation(x: np.ndarray, fitted: Fit) -> list[int]:
    """Sum over the dimensions of (n * x - sum) squared, exact however large."""
    apart = fitted.n * x - fitted.sums
    small = np.square(apart.astype(float)).sum(axis=1) < 2**62
    total = np.square(apart).sum(axis=1).astype(object)
    if not small.all():
        total[~small] = np.square(apart[~small].astype(object)).sum(axis=1)
    return total.tolist()


def whiten(docs: DataFrame, k: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and each of its first ``k`` whitened components.

    Columns: id, component (from 1, by falling variance), n (rows fitted),
    deviation (decimal: squared distance from the mean in whole numbers),
    whitened, explained (the component's share of all variance) and
    identity_error (how far the whitened values' covariance is from the
    identity). Rows without a vector, or with null or non-finite entries, are
    left out. Short vectors count as filled up with zeros. Components without
    variance don't exist, so equal vectors alone give no rows. Repeated rows
    stay repeated.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "whitening")
    rows = docs.select(F.col(id_col).alias("id"), on_grid(F.col(vector_col)).alias("x")).where(F.col("x").isNotNull())
    rows.groupBy("x").agg(F.count("*").alias("n")).write.parquet(f"{folder}/distinct")
    # 128 bits name a vector in the join back, so that its entries aren't shuffled again.
    key = F.struct(F.xxhash64("x").alias("a"), F.xxhash64(F.lit(1), "x").alias("b"))
    distinct = spark.read.parquet(f"{folder}/distinct").withColumn("key", key)
    fitted = fit(distinct)
    kept = min(k, len(fitted.variances))
    shared = spark.sparkContext.broadcast(fitted)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        scaled = known.components[:, :kept] / np.sqrt(known.variances[:kept])
        for batch in batches:
            x = _matrix(batch.column(2), len(known.sums))
            values = (x - known.sums / known.n) @ scaled
            ends = pa.array(np.arange(len(x) + 1) * kept, pa.int32())
            deviation = pa.array(map(str, _squared_deviation(x, known)), pa.string())
            lists = pa.ListArray.from_arrays(ends, pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], deviation, lists], ["key", "n", "deviation", "whitened"])

    projected = distinct.select("key", "n", "x").mapInArrow(
        project, "key struct<a:bigint,b:bigint>, n bigint, deviation string, whitened array<double>"
    )
    projected.withColumn("deviation", F.col("deviation").cast("decimal(38,0)")).write.parquet(f"{folder}/whitened")
    whitened = spark.read.parquet(f"{folder}/whitened")
    error = identity_error(whitened, kept)

    common = F.col("n") > COMMON_SHARE * fitted.n
    keyed = rows.select("id", key.alias("key"))
    often = F.broadcast(whitened.where(common))
    seldom = keyed.join(often.select("key"), "key", "left_anti").join(whitened.where(~common), "key")
    joined = keyed.join(often, "key").unionByName(seldom)
    return joined.select("id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "id",
        (F.col("i") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances[:kept]]), "i").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def identity_error(whitened: DataFrame, k: int) -> float:
    """The largest entry by which the weighted covariance of ``k`` whitened components misses the identity."""
    value = [F.get("whitened", F.lit(i)) for i in range(k)]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    sums = [F.sum(F.col("n") * v) for v in value] + [F.sum(F.col("n") * value[i] * value[j]) for i, j in pairs]
    found = whitened.agg(F.sum("n"), *sums).first()
    if not k:
        return 0.0
    n, means, products = found[0], np.array(found[1 : k + 1]) / found[0], found[k + 1 :]
    return max(abs(p / n - means[i] * means[j] - (i == j)) for (i, j), p in zip(pairs, products, strict=True))
