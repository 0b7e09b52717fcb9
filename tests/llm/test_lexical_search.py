"""Ranked search against a plain scan of all documents."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from fanlens.llm import jobs, lexical_search
from tests.llm.cases import COLUMNS, odd_rows, prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def best_documents(docs, queries, k=50) -> list[tuple]:
    """(query, rank, document, score) by scoring every document."""
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = [(doc_id, counts) for doc_id, counts in held if counts]
    total = sum(counts.total() for _, counts in held)
    holders = Counter(term for _, counts in held for term in counts)
    asked = defaultdict(set)
    for query, text in queries:
        asked[query].update(terms(text))
    found = []
    for query, words in asked.items():
        scored = []
        for doc_id, counts in held:
            damping = 100 - 50 + 50 * counts.total() * len(held) // total
            weight = {t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders[t] + 1))) for t in words if t in counts}
            score = sum(w * (10**9 * counts[t] // (1000 * counts[t] + 20 * damping)) for t, w in weight.items())
            scored += [(-score, doc_id is None, doc_id)] if score else []
        found += [(query, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return found


def rows(frame) -> Counter:
    return Counter(map(tuple, frame.collect()))


def test_stored_tables(spark, sf0001):
    docs, items = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("documents", "benchmark"))
    expected = best_documents(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert rows(jobs.ranked_documents(spark, sf0001).select("item_id", "rank", "doc_id", "score")) == Counter(expected)


@pytest.mark.parametrize("k", [1, 3, 1000])
def test_odd_rows_and_ties(spark, k):
    """Null and repeated ids, copies with equal scores, queries without terms or with the same id."""
    made = odd_rows() + [(1000 + i, prose(4, 30), None, None, None, None, None) for i in range(40)]
    docs = spark.createDataFrame(made, COLUMNS).repartition(5)
    queries = [(1, prose(4, 12)), (1, "one É x"), (2, None), (None, "word 12"), (3, "--- \n"), (4, prose(1, 50) * 2), (4, prose(1, 50) * 2)]
    asked = spark.createDataFrame([(q, t, 0) for q, t in queries], "item_id int, text string, doc_id int")
    found = lexical_search.search(docs, asked, k)
    assert rows(found) == Counter(best_documents([row[:2] for row in made], queries, k))


def test_passes_give_the_same_result(spark, monkeypatch):
    docs = spark.createDataFrame([(i, prose(i, 40)) for i in range(30)], "doc_id int, text string")
    asked = spark.createDataFrame([(i, prose(i, 9)) for i in range(20)], "item_id int, text string")
    at_once = rows(lexical_search.search(docs, asked, 5))
    monkeypatch.setattr(lexical_search, "PASS_BYTES", 500)
    assert rows(lexical_search.search(docs, asked, 5)) == at_once


@pytest.mark.parametrize("empty", ["documents", "queries"])
def test_empty_tables(spark, empty):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string").where(str(empty != "documents"))
    asked = spark.createDataFrame([(1, "a b")], "item_id int, text string").where(str(empty != "queries"))
    assert lexical_search.search(docs, asked).collect() == []
