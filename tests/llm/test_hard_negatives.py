"""Hard negatives against a full sort, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import hard_negatives as hard

NOT_A_NUMBER = float("nan")


def expected(rows):
    rows = [(i, v, label) for i, v, label in rows if label is not None and v is not None
            and all(x is not None and np.isfinite(x) for x in v)]
    width = max(len(v) for _, v, _ in rows)
    points = np.array([np.floor(256 * np.array(v + [0.0] * (width - len(v)))) for _, v, _ in rows]).astype(int)
    ids, labels = (np.array([row[k] for row in rows]) for k in (0, 2))
    found = []
    for anchor in np.flatnonzero(ids % 100 == 0):
        score = points @ points[anchor]
        order = np.lexsort((ids, -score))
        same = labels[order] == labels[anchor]
        for positive in order[same & (order != anchor)][:5]:
            others = order[~same]
            fits = (30 * score[positive] <= 100 * score[others]) & (100 * score[others] <= 90 * score[positive])
            found += [(ids[anchor], ids[positive], rank + 1, ids[row], score[positive], score[row])
                      for rank, row in enumerate(others[fits][:10])]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(5)
    centres = random.normal(size=(9, 12))
    vectors = [(centres[i % 9] + 0.4 * random.normal(size=12)).tolist() for i in range(3000)]
    vectors[1000:1900] = [vectors[0]] * 900  # one vector holds a third of all rows
    rows = [(i, vector, int(random.integers(4))) for i, vector in enumerate(vectors)]
    odd = [None, [], [0.0] * 12, [None] * 12, [NOT_A_NUMBER] * 12, [float("inf")] * 12, [1.0, 2.0]]
    return rows + [(4000 + 50 * i, vector, 1) for i, vector in enumerate(odd)] + [(5000, vectors[5], None)]


def test_hard_negatives(spark, rows, monkeypatch):
    """Several blocks of anchors and many small trees give the same as a full sort."""
    monkeypatch.setattr(hard, "BLOCK_ANCHORS", 12)
    vectors = spark.createDataFrame([(*row, "x") for row in rows],
                                    "vec_id long, embedding array<double>, label int, score string")
    found = hard.hard_negatives(vectors, F.col("vec_id") % 100 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == expected(rows)
    assert hard.hard_negatives(vectors.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_search_skips_boxes():
    """Where rows lie in clusters, a search for the best few reads a part of the leaves only."""
    random = np.random.default_rng(6)
    points = np.repeat(100 * random.normal(size=(64, 8)), 128, 0) + random.normal(size=(64 * 128, 8))
    tree, best, read = hard.PackedTree(points), hard.BestRows(1, 5), 0
    for query, row, score in tree.search(points[:1], np.array([[-np.inf, np.inf]]), best.kth):
        a, b = np.nonzero(score >= best.kth[query][:, None])
        best.add(query[a], score[a, b], row[b])
        read += 1
    assert set(best.id) == set(np.argsort(-(points @ points[0]))[:5]) and read <= 16
