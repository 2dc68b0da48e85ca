"""Recall of the vector index where it has many cells, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlens.llm import similar_vectors as similar


@pytest.mark.parametrize("dimensions", [3, 4, 8, 64])
def test_recall_with_many_cells(spark, monkeypatch, dimensions):
    """The data fill all 64 dimensions or only a few, in clusters with neighbours at any similarity."""
    monkeypatch.setattr(similar, "CELL_ROWS", 10)
    random = np.random.default_rng(dimensions)
    span = np.linalg.qr(random.normal(size=(64, dimensions)))[0].T
    centres = random.normal(size=(700 if dimensions > 3 else 2000, dimensions))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    near = centres[random.integers(len(centres), size=4000)]
    near = near + random.uniform(0, 0.2, size=(4000, 1)) * random.normal(size=near.shape) / dimensions ** 0.5
    points = near @ span
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    expected = (points @ points.T >= 0.98).sum(1) - 1
    vectors = spark.createDataFrame([(i, row.tolist(), 1) for i, row in enumerate(points)],
                                    "vec_id long, embedding array<double>, label int")
    found = np.zeros(4000, int)
    for row in similar.similar_vectors(vectors).collect():
        found[row.vec_id] = row.n_links
    assert (found <= expected).all()
    assert found.sum() >= 0.999 * expected.sum() > 1000
