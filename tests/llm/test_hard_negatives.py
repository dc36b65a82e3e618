"""Hard negatives equal those found by scoring every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, windows string"


def plain_negatives(rows: list[tuple]) -> set[tuple]:
    rows = sorted(r for r in rows if None not in r[:2])
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = np.array([r[2] for r in rows])
    found = set()
    for anchor in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[anchor]
        order = np.lexsort((ids, -scores))
        same = [n for n in order if labels[n] == labels[anchor] and ids[n] != ids[anchor]][:5]
        for positive in same:
            top = scores[positive]
            other = [n for n in order if labels[n] != labels[anchor] and 50 * top <= 100 * scores[n] <= 95 * top]
            found |= {(ids[anchor], ids[positive], rank, ids[n], top, scores[n])
                      for rank, n in enumerate(other[:3], 1)}
    return found


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Small whole numbers, so that many scores tie; one group of equal vectors, one of a single label."""
    values = np.random.default_rng(5).integers(-3, 4, (400, 6)).astype(float)
    values[100:150] = values[100]
    return [(n, int(n % 4) if n else 9, v.tolist(), "a clashing name") for n, v in enumerate(values)]


def test_equals_scoring_every_pair(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SLICE_ROWS", 90)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 7)
    monkeypatch.setattr(hard_negatives, "VISIT_ROWS", 8)
    odd = [(1000, None, [1.0] * 6, None), (1010, 1, None, None), (1020, 1, [1.0, None] * 3, None),
           (1030, 1, [float("nan")] * 6, None), (1040, 1, [float("inf")] * 6, None), (None, 1, [1.0] * 6, None)]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == plain_negatives(rows)


def test_far_cells_are_not_visited(monkeypatch):
    """In well-parted clusters the search ends long before all cells are read."""
    monkeypatch.setattr(hard_negatives, "VISIT_ROWS", 8)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(8, 16)) * 10
    vectors = np.repeat(centres, 50, axis=0) + rng.normal(size=(400, 16)) * 0.1
    books = tuple(hard_negatives.fit_codebook(v, 8) for v in (vectors[:, :8], vectors[:, 8:]))
    visited = []
    index = hard_negatives.MultiIndex(vectors, books)
    for bound, found in index.visit(vectors[0]):
        assert (vectors[found] @ vectors[0] <= bound + 1e-6).all()
        visited.append(len(found))
    assert sum(visited) == 400
    plain = index.visit
    index.visit = lambda query: (read.append(1) or x for x in plain(query))
    read: list[int] = []
    hard_negatives.best_rows(index, vectors, np.ones(400, bool), vectors[0], [(-np.inf, np.inf)], 5)
    assert len(read) < len(visited)


def test_empty_table(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
