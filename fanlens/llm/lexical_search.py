"""Ranked lexical search: the best documents for each query text.

Documents are reduced once to an index of the queries' terms. Every task then
scores its documents term at a time, rarest term first, with one accumulator
per document. Once the terms still to come can't lift a new document into the
best ``k``, no further accumulators are created and the remaining terms only
update those that exist. The ranking is exact: only documents that can't
qualify are left out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fanlens.llm.text import text_or_empty
from fanlens.session import new_run_dir

#: Query texts scored in one pass over the index, in bytes. More queries take more passes.
PASS_BYTES = 16 << 20

#: ASCII letters and digits in lower case, all other ASCII as spaces; the bytes of other characters stay.
_FOLD = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.translate(_FOLD).split()


def term_weight(n_docs: int, holders: int) -> int:
    """How much a term tells: high for one that few of the documents hold."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))


@dataclass
class Queries:
    """Query ids with the numbers of their terms, rarest first, and the weight of each term."""

    ids: pa.Array
    terms: list[np.ndarray]
    weights: np.ndarray


def build_index(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """One row per document: id, its number of terms, and number and occurrences of those in ``vocabulary``."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            sizes, ends, found, times = [], [0], [], []
            for text in batch.column(1):
                terms = terms_of(text.as_py())
                counts = Counter(map(number, terms))
                counts.pop(None, None)
                sizes.append(len(terms))
                found.extend(counts.keys())
                times.extend(counts.values())
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["id", "size", "terms", "times"])

    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, size bigint, terms array<int>, times array<int>")


def holders_of(index: DataFrame, n_terms: int) -> np.ndarray:
    """For each term, how many documents of the index hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(n_terms, np.int64)
        for batch in batches:
            holders += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array(holders[held])], ["term", "n"])

    counted = index.select("terms").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n"))
    holders = np.zeros(n_terms, np.int64)
    for term, n in counted.collect():
        holders[term] = n
    return holders


class _Block:
    """The postings of some documents, by term and then document, with what each adds to a score."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int):
        order = pc.sort_indices(batch.column(0))
        batch = batch.take(order)
        self.ids = batch.column(0)
        sizes = batch.column(1).to_numpy()
        lengths = pc.list_value_length(batch.column(2)).to_numpy()
        term = batch.column(2).flatten().to_numpy()
        times = batch.column(3).flatten().to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(len(sizes)), lengths)
        damping = 20 * (50 + (50 * sizes * n_docs) // max(n_terms, 1))
        adds = weights[term] * ((1_000_000_000 * times) // (1000 * times + damping[doc]))
        by_term = np.argsort(term, kind="stable")
        self.doc, self.adds = doc[by_term], adds[by_term]
        self.starts = np.searchsorted(term[by_term], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        held = np.flatnonzero(np.diff(self.starts))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.adds, self.starts[held])

    def best(self, terms: np.ndarray, k: int, reached: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best documents, highest first, equal ones by id.

        ``reached`` is a score that ``k`` other documents already have.
        """
        scores = np.zeros(len(self.ids), np.int64)
        to_come = np.append(np.cumsum(self.most[terms][::-1])[::-1], 0)
        alive = None
        for term, rest in zip(terms, to_come[1:], strict=True):
            part = slice(self.starts[term], self.starts[term + 1])
            doc, adds = self.doc[part], self.adds[part]
            if alive is None:
                scores[doc] += adds
                if rest < max(reached, _kth(scores, k)):
                    alive = np.flatnonzero(scores)
            elif len(doc):
                place = np.minimum(np.searchsorted(doc, alive), len(doc) - 1)
                hit = doc[place] == alive
                scores[alive[hit]] += adds[place[hit]]
        least = max(_kth(scores, k), reached, 1)
        above = np.flatnonzero(scores > least)
        chosen = np.concatenate([above, np.flatnonzero(scores == least)[: max(k - len(above), 0)]])
        chosen = chosen[np.lexsort((chosen, -scores[chosen]))]
        return chosen, scores[chosen]


def _kth(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


def _rank(hit: tuple) -> tuple:
    score, doc = hit
    return -score, doc is None, doc


def _best_per_task(index: DataFrame, queries: Queries, n_docs: int, n_terms: int, k: int, schema: str) -> DataFrame:
    """Each task's ``k`` best documents per query."""
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        best: list[list[tuple]] = [[] for _ in asked.terms]
        id_type = pa.null()
        for batch in batches:
            id_type = batch.schema.field(0).type
            block = _Block(batch, asked.weights, n_docs, n_terms)
            for number, terms in enumerate(asked.terms):
                held = best[number]
                places, scores = block.best(terms, k, held[-1][0] if len(held) == k else 0)
                if len(places):
                    new = zip(scores.tolist(), block.ids.take(pa.array(places)).to_pylist(), strict=True)
                    best[number] = sorted([*held, *new], key=_rank)[:k]
        rows = [(number, doc, score) for number, hits in enumerate(best) for score, doc in hits]
        if rows:
            numbers, docs, scores = zip(*rows, strict=True)
            columns = [asked.ids.take(pa.array(numbers)), pa.array(docs, id_type), pa.array(scores, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "doc_id", "score"])

    return index.mapInArrow(score, schema)


def _search_pass(docs: DataFrame, asked: DataFrame, k: int, id_col: str, text_col: str) -> DataFrame:
    spark = docs.sparkSession
    table = asked.toArrow()
    wanted: dict = {}
    for query, text in zip(table["query_id"].to_pylist(), table["text"].to_pylist(), strict=True):
        wanted.setdefault(query, set()).update(terms_of(text.encode()))
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*wanted.values())))}

    path = f"{new_run_dir(spark, 'search')}/index"
    build_index(docs, vocabulary, id_col, text_col).write.parquet(path)
    index = spark.read.parquet(path)
    n_docs, n_terms = index.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    holders = holders_of(index, len(vocabulary))
    queries = Queries(
        pa.array(wanted.keys(), table["query_id"].type),
        [np.array(sorted((vocabulary[t] for t in terms), key=lambda n: (holders[n], n)), np.int64) for terms in wanted.values()],
        np.array([term_weight(n_docs, n) for n in holders.tolist()], np.int64),
    )
    ids = (asked.schema["query_id"].dataType.simpleString(), index.schema["id"].dataType.simpleString())
    hits = _best_per_task(index, queries, n_docs, n_terms, k, "query_id {}, doc_id {}, score bigint".format(*ids))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "doc_id", "score")


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` best documents of each query: query_id, rank from 1, doc_id, score.

    A document scores by the query's terms that it holds: more for rare terms
    and repeats, less for long documents. Equal scores rank by ascending id,
    and documents that score 0 are left out. Null texts have no terms, so such
    a query finds nothing. Rows that share a query id are one query with the
    terms of all. Every document row counts, repeated ones too.
    """
    asked = queries.select(F.col(query_id_col).alias("query_id"), text_or_empty(query_text_col).alias("text"))
    n_bytes = asked.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    passes = 1 + n_bytes // PASS_BYTES
    part = F.pmod(F.xxhash64("query_id"), F.lit(passes))
    return reduce(
        DataFrame.unionByName,
        [_search_pass(docs, asked.where(part == number), k, id_col, text_col) for number in range(passes)],
    )
