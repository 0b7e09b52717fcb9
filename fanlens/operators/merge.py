"""Importing dataset column definitions: upsert and sync.

Imports apply one by one in ``import_id`` order, but the result is computed
with set operations over all imports at once:

* a field's final value is the last non-null value supplied by an applied
  import (``max_by`` on the import id), else the target's;
* a key absent from the target is inserted once, with a fresh id;
* an import that lists a key twice, or a key matching two or more target rows,
  is refused as a whole;
* with sync, an applied import also deletes the columns of each datasource it
  mentions that it does not list. A key's final state is then decided by its
  last event: listed (present) or deleted (absent). Only listings after the
  key's last deletion supply its fields; a deleted and re-listed key is a new
  row.

Under sync a deletion can lift an ambiguity (a repeated key deleted by an
earlier import no longer matches two rows), so refusals depend on earlier
refusals. They are found by a fixpoint over the (small) import table: start
with every import that is not refused on its own, recompute, and stop when
nothing changes. Because an import only depends on earlier ones, the fixpoint
is unique and is reached in at most one round per chain of dependent imports.

The "last import of a datasource not listing the key" is found without
pairing keys with imports: rank the imports mentioning each datasource, count
how many of the top ranks list the key in an unbroken run, and take the next
rank.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanlens.functions.ids import dense_ids
from fanlens.session import shared_dir

KEYS = ("datasource_name", "column_name")
FIELDS = ("type", "groupby", "filterable", "is_dttm", "verbose_name", "description")
ORDER = "import_id"
COLUMNS = ("id", *KEYS, *FIELDS, "changed_on")


@dataclass
class MergeResult:
    """The merged target, the refused imports (with the keys that caused the
    refusal) and the target rows that were deleted."""

    target: DataFrame
    refused: DataFrame
    deleted: DataFrame


def _refused_on_their_own(imports: DataFrame) -> DataFrame:
    twice = imports.groupBy(ORDER, *KEYS).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return twice.select(ORDER, *KEYS, F.lit("key listed twice").alias("reason"))


def _repeated_target_keys(target: DataFrame) -> DataFrame:
    counts = target.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") >= 2)


def _next_unlisted(applied: DataFrame, keys: DataFrame, descending: bool) -> DataFrame:
    """Per key: the latest (``descending``) or earliest applied import that
    mentions the key's datasource without listing the key; null if none."""
    ds = "datasource_name"
    mentions = applied.select(ORDER, ds).distinct()
    order = F.col(ORDER).desc() if descending else F.col(ORDER).asc()
    ranked = mentions.withColumn("_r", F.row_number().over(Window.partitionBy(ds).orderBy(order)))
    listed = applied.select(ORDER, *KEYS).distinct().join(ranked, [ORDER, ds])
    run = listed.withColumn("_rn", F.row_number().over(Window.partitionBy(*KEYS).orderBy("_r")))
    streak = run.where(F.col("_r") == F.col("_rn")).groupBy(*KEYS).agg(F.max("_rn").alias("_s"))
    base = keys.select(*KEYS).distinct().join(streak, list(KEYS), "left")
    base = base.withColumn("_r", F.coalesce(F.col("_s"), F.lit(0)) + 1)
    found = base.join(ranked.select(ds, "_r", F.col(ORDER).alias("_at")), [ds, "_r"], "left")
    return found.select(*KEYS, "_at")


def _apply(
    target: DataFrame,
    applied: DataFrame,
    last_delete: DataFrame | None,
    now: Column,
) -> tuple[DataFrame, DataFrame]:
    """Merged target and deleted rows, given the applied listings and, for
    sync, each key's last deletion (``_deleted_at``)."""
    listings = applied
    if last_delete is not None:
        listings = listings.join(last_delete, list(KEYS), "left").where(
            F.col("_deleted_at").isNull() | (F.col(ORDER) > F.col("_deleted_at"))
        )
    latest = listings.groupBy(*KEYS).agg(
        *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col(ORDER))).alias(f"_n_{f}") for f in FIELDS],
        F.max(ORDER).alias("_listed_at"),
    )
    if last_delete is not None:
        gone = last_delete.where(F.col("_deleted_at").isNotNull()).select(*KEYS)
    else:
        gone = latest.limit(0).select(*KEYS)
    kept = target.join(gone, list(KEYS), "left_anti")
    deleted = target.join(gone, list(KEYS), "left_semi")
    touched = kept.join(latest, list(KEYS), "left")
    hit = F.col("_listed_at").isNotNull()
    updated = touched.select(
        "id",
        *KEYS,
        *[F.when(hit, F.coalesce(F.col(f"_n_{f}"), F.col(f))).otherwise(F.col(f)).alias(f) for f in FIELDS],
        F.when(hit, now).otherwise(F.col("changed_on")).alias("changed_on"),
    )
    fresh = latest.join(kept.select(*KEYS).distinct(), list(KEYS), "left_anti")
    start = target.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max")).first()["_max"] + 1
    fresh = dense_ids(fresh, list(KEYS), start=start, name="id").select(
        "id", *KEYS, *[F.col(f"_n_{f}").alias(f) for f in FIELDS], now.alias("changed_on")
    )
    return updated.unionByName(fresh).select(*COLUMNS), deleted.select(*COLUMNS)


def upsert_columns(target: DataFrame, imports: DataFrame, now: Column | None = None) -> MergeResult:
    """Upsert imported column definitions into the target (no deletions)."""
    now = now if now is not None else F.current_timestamp()
    listings = imports.select(ORDER, *KEYS, *FIELDS)
    repeated = _repeated_target_keys(target)
    ambiguous = (
        listings.select(ORDER, *KEYS)
        .distinct()
        .join(repeated, list(KEYS))
        .select(ORDER, *KEYS, F.format_string("key matches %d rows", F.col("_rows")).alias("reason"))
    )
    refused = _refused_on_their_own(listings).unionByName(ambiguous)
    applied = listings.join(refused.select(ORDER).distinct(), ORDER, "left_anti")
    merged, deleted = _apply(target, applied, None, now)
    return MergeResult(merged, refused, deleted)


def sync_columns(
    target: DataFrame,
    imports: DataFrame,
    now: Column | None = None,
) -> MergeResult:
    """Upsert, then drop the columns of each imported datasource that the
    import does not list; refused imports delete nothing."""
    spark = target.sparkSession
    now = now if now is not None else F.current_timestamp()
    listings = imports.select(ORDER, *KEYS, *FIELDS)
    own = _refused_on_their_own(listings)
    repeated = _repeated_target_keys(target)
    listed_repeated = listings.select(ORDER, *KEYS).distinct().join(repeated, list(KEYS))
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/fanlens/rdd-checkpoints")

    refused_ids = own.select(ORDER).distinct().checkpoint()
    ambiguous = listed_repeated.limit(0).select(ORDER, *KEYS, F.lit(None).cast("string").alias("reason"))
    # Only imports listing a repeated key can depend on earlier imports.
    dependent = not listed_repeated.isEmpty()
    while dependent:
        applied = listings.join(refused_ids, ORDER, "left_anti")
        # Reliable checkpoints per round keep each round's plan small.
        first_delete = _next_unlisted(applied, repeated, descending=False).checkpoint()
        ambiguous = (
            listed_repeated.join(first_delete, list(KEYS), "left")
            .where(F.col("_at").isNull() | (F.col("_at") > F.col(ORDER)))
            .select(ORDER, *KEYS, F.format_string("key matches %d rows", F.col("_rows")).alias("reason"))
        )
        new_ids = own.select(ORDER).unionByName(ambiguous.select(ORDER)).distinct().checkpoint()
        # The new refusals are a fixpoint when no import left the refused set
        # and none of the imports it adds is a key's first deleter: the next
        # round would see the same first deletions and refuse the same imports.
        added_deleters = first_delete.join(new_ids, first_delete["_at"] == new_ids[ORDER], "left_semi")
        witnesses = refused_ids.exceptAll(new_ids).unionByName(added_deleters.select(F.col("_at").alias(ORDER)))
        refused_ids = new_ids
        if witnesses.isEmpty():
            break
    refused = own.unionByName(ambiguous)
    applied = listings.join(refused_ids, ORDER, "left_anti")
    candidates = target.select(*KEYS).unionByName(applied.select(*KEYS)).distinct()
    last_delete = _next_unlisted(applied, candidates, descending=True).withColumnRenamed("_at", "_deleted_at")
    # The merged target and the deleted rows both read each key's last
    # deletion; computing it once keeps the two outputs cheap and consistent.
    last_delete = last_delete.where(F.col("_deleted_at").isNotNull()).checkpoint()
    merged, deleted = _apply(target, applied, last_delete, now)
    return MergeResult(merged, refused, deleted)


def write_version(df: DataFrame, root: str) -> str:
    """Write a table as its next version folder ``<root>/version=<n>`` and
    return the folder; readers pick the highest version."""
    spark = df.sparkSession
    try:
        last = spark.read.parquet(root).agg(F.max("version")).first()[0]
    except AnalysisException:
        last = None
    version = 0 if last is None else last + 1
    path = f"{root}/version={version}"
    df.write.mode("errorifexists").parquet(path)
    return path
