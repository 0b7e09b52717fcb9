"""Source mixing with rows that are repeated in full, and against the equations it solves."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from fanlens.llm import mixing
from tests.llm.cases import prose, rows

COLUMNS = "doc_id bigint, text string, source string"


def test_equal_rows_share_their_copies(spark):
    """A third of all rows is one row; its source must still come within one document of its target."""
    made = [(1, "six words that are all alike", "a")] * 100 + [(i, prose(i, 5 + i % 40), "b") for i in range(2, 200)]
    docs = spark.createDataFrame(made, COLUMNS).repartition(5)
    found = mixing.mix(docs).collect()
    assert Counter(r.id for r in found) == Counter(i for i, *_ in made)
    taken = Counter()
    for r in found:
        taken[r.source] += r.taken
    for source, target in {(r.source, r.target) for r in found}:
        assert abs(taken[source] - target) <= 45
    repeated = Counter(r.doc_id for r in mixing.repeat_documents(docs).collect())
    expected = Counter()
    for r in found:
        expected[r.id] += r.copies
    assert repeated == +expected


def test_rates_solve_the_balancing_equations(spark):
    """The multiplier found by Newton steps meets each target as well as plain bisection does."""
    sizes = {s: [1 + (7 * i + k) % 90 for i in range(60)] for k, s in enumerate(("a", "b", None))}
    target = mixing.share_targets({s: sum(x) for s, x in sizes.items()})
    mean = {s: sum(x) / len(x) for s, x in sizes.items()}

    def expected_words(source, multiplier):
        return sum(2 * x / (1 + math.exp(min(700, -multiplier * x / mean[source]))) for x in sizes[source])

    table = [(s, size, n) for s, x in sizes.items() for size, n in Counter(x).items()]
    found = mixing._solve_dual(spark.createDataFrame(table, "source string, size bigint, n bigint"), target, mean)
    for source, multiplier in found.items():
        low, high = -50.0, 50.0
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if expected_words(source, middle) < target[source] else (low, middle)
        exact = expected_words(source, low)
        assert expected_words(source, multiplier) == pytest.approx(exact, rel=0.02)


def test_no_rows(spark):
    assert mixing.mix(spark.createDataFrame([], COLUMNS)).count() == 0
    assert mixing.repeat_documents(spark.createDataFrame(rows([]), "doc_id int, text string, source string")).count() == 0
