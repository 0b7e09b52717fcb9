"""Exact deduplication of texts, safe for texts that a third of all rows share.

Texts are equal when they are identical after lower-casing A to Z. Each stage
groups by the digest and by the whole text, so no stage trusts a hash alone:

1. every task combines its own copies (the partial aggregate);
2. those rows merge per text and salt, the salt being the task's number, so
   the copies of one text spread over several tasks;
3. the few winners per text, one per salt, merge into the final one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanlens.llm.text import ascii_lower, text_or_empty


def _fingerprinted(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, content, digest (SHA-256) and check (an independent 64-bit hash)."""
    content = docs.select(F.col(id_col).alias("id"), ascii_lower(text_or_empty(text_col)).alias("content"))
    return content.select(
        "id", "content", F.unhex(F.sha2("content", 256)).alias("digest"), F.xxhash64("content").alias("check")
    )


def equal_text_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16
) -> DataFrame:
    """One row per distinct text: digest, check, keep_id (largest id) and group_size.

    Null texts count as empty. ``keep_id`` is null only where all ids are null.
    An empty table gives no rows.
    """
    rows = _fingerprinted(docs, id_col, text_col).withColumn("salt", F.spark_partition_id() % salts)
    salted = rows.groupBy("digest", "check", "content", "salt").agg(
        F.max("id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return (
        salted.groupBy("digest", "check", "content")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .drop("content")
    )


def duplicate_report(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16
) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and text_sha256.

    Where the surviving id occurs in several rows of the group, exactly one of
    them is kept. Those rows are the same in every column returned here, so
    they are counted first and spread out again at the end.
    """
    groups = equal_text_groups(docs, id_col, text_col, salts)
    rows = (
        _fingerprinted(docs, id_col, text_col)
        .groupBy("digest", "check", "id")
        .agg(F.count("*").alias("copies"))
    )
    return (
        rows.join(groups, ["digest", "check"])
        .select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .select(
            "id",
            "keep_id",
            "group_size",
            (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16
) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one per distinct text.

    The join uses the id beside the digest, so the dropped copies of one text
    spread over all tasks.
    """
    groups = equal_text_groups(docs, id_col, text_col, salts)
    content = ascii_lower(text_or_empty(text_col))

    def key(name: str) -> Column:
        """The id as text, never null: equal keys then need no second shuffle below."""
        return F.coalesce(F.col(name).cast("string"), F.lit(""))

    packed = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        key(id_col).alias("key"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
    )
    winners = groups.select("digest", key("keep_id").alias("key"))
    return packed.join(winners, ["digest", "key"], "left_semi").dropDuplicates(["digest", "key"]).select("row.*")
