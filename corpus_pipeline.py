"""From crawled documents to token ids, in five stages.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before
it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.llm import byte_bpe, exact_dedup, mixing, near_dedup, quality_ledger
from fanlens.llm.jobs import VOCABULARY
from fanlens.session import new_run_dir, small_batches


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality policy rejects."""
    return quality_ledger.keep_passing(docs)


def exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.drop_duplicates(docs)


def near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix asks for; documents with no copies go."""
    return mixing.repeat_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, beside its id and source.

    The ids are stored before they are decoded. In one go, each core would need
    two Python workers, which keep their memory long after.
    """
    vocabulary = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    keyed = docs.select(F.struct("doc_id", "source").alias("key"), "text")
    folder = new_run_dir(spark, "token-ids")
    with small_batches(spark):
        byte_bpe.encode(keyed, vocabulary, "key").write.parquet(f"{folder}/encoded")
        decoded = byte_bpe.decode(spark.read.parquet(f"{folder}/encoded"), vocabulary)
        checked = decoded.select("id.*", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))
        checked.write.parquet(f"{folder}/checked")
    return spark.read.parquet(f"{folder}/checked")


STAGES = [
    ("quality rules", quality),
    ("exact dedup", exact),
    ("near dedup", near),
    ("source mix", mixed),
    ("token ids", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read again."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
