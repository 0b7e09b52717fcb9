"""The document operators applied to the stored tables.

Each job takes (spark, tables_dir), where ``tables_dir`` holds
``<table>.parquet``, and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.llm import (
    byte_bpe,
    exact_dedup,
    html_text,
    lexical_search,
    line_dedup,
    mixing,
    near_dedup,
    personal_data,
    quality_ledger,
    shard_table,
    toxicity,
    url_rules,
    whitening,
)
from fanlens.llm.text import table, text_or_empty

#: Host and path rules of the crawl; they outrank the general spam rules.
SITE_RULES = [
    url_rules.UrlRule("||net/", "block", 1),
    url_rules.UrlRule("||example.net/en/", "allow", 1),
    url_rules.UrlRule("||example.com/de/", "block", 1),
    url_rules.UrlRule("||org/fr/", "allow", 1),
]
SHARDS = [f"shard-{i:03d}" for i in range(64)]
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOXIC_FROM = 0.7


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page: site rules first, then general spam rules, else allow."""
    judged = url_rules.judge(table(spark, tables_dir, "pages"), SITE_RULES + url_rules.SPAM_RULES)
    site = F.col("pattern").isin([rule.pattern for rule in SITE_RULES])
    return judged.select(
        F.col("id").alias("page_id"),
        "host",
        "path",
        F.when(site, F.regexp_replace("pattern", r"^\|\|", "")).alias("rule"),
        F.coalesce("verdict", F.lit("allow")).alias("verdict"),
        F.when(~site, F.col("pattern")).alias("spam_pattern"),
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.duplicate_report(table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of each text's ids and of the text decoded from them.

    ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR.
    """
    tokens = byte_bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = byte_bpe.encode(table(spark, tables_dir, "documents"), tokens)
    return byte_bpe.decode(encoded, tokens).select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    spare = ("source", "lang", "n_chars")
    placed = shard_table.place(table(spark, tables_dir, "documents"), SHARDS, "doc_id", spare)
    return placed.withColumnRenamed("key", "doc_id")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document. A third of the ids is held out from learning, to measure accuracy."""
    docs, labels = (table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    costs = toxicity.letter_costs(docs.select(text_or_empty("text").alias("text")))
    lexicon = toxicity.train(docs.filter(~held_out), labels.filter(~held_out), costs)
    return toxicity.score(docs, costs, lexicon).select(
        F.col("id").alias("doc_id"),
        F.coalesce(F.crc32(F.col("id").cast("string")) % 3 == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents hold."""
    cut = line_dedup.drop_shared_lines(table(spark, tables_dir, "documents"), min_docs=10, min_chars=1)
    return cut.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measurements of each document and whether the current policy keeps it."""
    rows = quality_ledger.ledger(table(spark, tables_dir, "documents"))
    return rows.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_ledger.passes("base-1")).alias("base_failed"),
        quality_ledger.passes("web-1").alias("kept"),
        "failures",
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, and which of them stays."""
    found = near_dedup.near_duplicates(table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "class_id", "class_size", "kept")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = personal_data.find_personal_data(table(spark, tables_dir, "documents"))

    def number(rank: int):
        return F.size(F.filter("known", lambda s: s["rank"] == rank)).cast("long")

    counts = [number(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS[:4])]
    return found.select(
        F.col("id").alias("doc_id"),
        *counts,
        F.sha2(personal_data.describe(F.col("known")), 256).alias("base_sha256"),
        personal_data.describe(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many copies of each document the training mix takes to meet its source's target."""
    mixed = mixing.mix(table(spark, tables_dir, "documents"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source", "copies")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item, as candidates for contamination checks."""
    docs, items = (table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return lexical_search.search(docs, items).withColumnRenamed("query_id", "item_id")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = table(spark, tables_dir, "pages").withColumn("page", F.struct("page_id", "url"))
    text = html_text.main_text(pages, "page")
    return text.select("id.page_id", "id.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    whitened = whitening.whiten(table(spark, tables_dir, "embeddings"))
    return whitened.withColumnRenamed("id", "vec_id").withColumn("deviation", F.col("deviation").try_cast("bigint"))
