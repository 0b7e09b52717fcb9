"""Whitened embeddings against numpy over all rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from fanlens.llm import whitening

COLUMNS = "vec_id bigint, embedding array<float>, x int, n string, key int"


def made_rows(dims: int = 10) -> list[tuple]:
    """Vectors of unequal spread, a third of them equal, with rows that can't be used."""
    pick = random.Random(1)
    vectors = [[pick.gauss(0, 0.1 * (d + 1)) for d in range(dims)] for _ in range(60)]
    vectors += [vectors[0]] * 30
    bad = [None, [None] * dims, [math.nan] * dims, [math.inf, *vectors[1][1:]]]
    return [(i, v, 0, "", 1) for i, v in enumerate(vectors + bad)] + [(3, vectors[3], None, None, None), (None, vectors[5], 1, "", 1)]


def usable(rows: list[tuple]) -> list[tuple]:
    kept = [(i, v) for i, v, *_ in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    return [(i, [math.floor(1024 * float(np.float32(c))) + 100_000 for c in v]) for i, v in kept]


@pytest.mark.parametrize("k", [3, 8, 40])
def test_all_columns(spark, k):
    rows = made_rows()
    fitted = usable(rows)
    x = np.array([v for _, v in fitted])
    n, mean = len(x), x.mean(axis=0)
    variances, components = np.linalg.eigh((x - mean).T @ (x - mean) / n)
    variances, components = variances[::-1], components[:, ::-1]
    values = (x - mean) @ components / np.sqrt(variances)
    found = whitening.whiten(spark.createDataFrame(rows, COLUMNS).repartition(4), k).collect()
    assert len(found) == n * min(k, 10)
    by_component: dict = {}
    for row in found:
        assert row.n == n and abs(row.identity_error) < 1e-9
        assert row.explained == pytest.approx(variances[row.component - 1] / variances.sum())
        by_component.setdefault(row.component, []).append((row.id is None, row.id, row.whitened, int(row.deviation)))
    sums = x.sum(axis=0)
    exact = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(v, sums, strict=True)) for _, v in fitted]
    order = sorted(range(n), key=lambda i: (fitted[i][0] is None, fitted[i][0] or 0))
    for component, cells in by_component.items():
        cells.sort(key=lambda c: (c[0], c[1] or 0))
        assert [c[3] for c in cells] == [exact[i] for i in order]
        expected = values[order, component - 1]
        sign = np.sign(expected[0] * cells[0][2])
        assert np.allclose([c[2] for c in cells], sign * expected, atol=1e-9)


def test_large_entries_stay_exact(spark):
    """Sums of squares beyond 64 bits, and entries beyond the limit."""
    vectors = [[1e6, 0.0], [-1e6, 0.0], [3e38, 5.0], [0.0, -1e5]] * 500
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id int, embedding array<float>")
    found = {r.id: int(r.deviation) for r in whitening.whiten(rows, 1).collect()}
    limited = [[min(c, 1e6) for c in v] for v in vectors]
    x = [[math.floor(1024 * c) + 100_000 for c in v] for v in limited]
    sums = [sum(column) for column in zip(*x, strict=True)]
    assert found == {i: sum((2000 * c - s) ** 2 for c, s in zip(v, sums, strict=True)) for i, v in enumerate(x)}


def test_tables_without_variance(spark):
    """No rows, equal rows, and vectors without entries have no components; short vectors are filled up."""
    schema = "vec_id int, embedding array<double>"
    for rows in ([], [(1, [1.0, 2.0])] * 3, [(1, []), (2, [])], [(1, None)]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).collect() == []
    short = whitening.whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0, 3.0]), (3, [])], schema)).collect()
    full = whitening.whiten(spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 3.0]), (3, [0.0, 0.0])], schema)).collect()
    assert {(r.id, r.component, r.deviation) for r in short} == {(r.id, r.component, r.deviation) for r in full} and len(full) == 6
