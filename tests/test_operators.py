"""Skew-safe operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.operators.ordering import exact_median, positions_within_groups
from cohortlens.operators.skew import join_splitting_hot_keys
from cohortlens.plans.programme import best_alpha


@pytest.fixture(scope="module")
def skewed(spark):
    """Group 0 holds half of all rows; ties, nulls in other columns and a tiny group."""
    rng = np.random.default_rng(3)
    keys = np.concatenate([np.zeros(600, int), rng.integers(1, 40, 600), [99]])
    values = rng.integers(0, 50, keys.size).astype(float)
    pdf = pd.DataFrame({"g": keys, "v": values, "tie": np.arange(keys.size)})
    return spark.createDataFrame(pdf), pdf


def test_positions_match_a_sort(spark, skewed):
    df, pdf = skewed
    got = positions_within_groups(df, ["g"], ["v", "tie"], lag_col="v", partitions=7) \
        .toPandas().sort_values(["g", "v", "tie"]).reset_index(drop=True)
    expected = pdf.sort_values(["g", "v", "tie"]).reset_index(drop=True)
    expected["_pos"] = expected.groupby("g").cumcount() + 1
    expected["_prev"] = expected.groupby("g")["v"].shift(1)
    assert got["_pos"].tolist() == expected["_pos"].tolist()
    assert got["_prev"].fillna(-1).tolist() == expected["_prev"].fillna(-1).tolist()


def test_exact_median_matches_numpy(spark, skewed):
    df, pdf = skewed
    counts = df.groupBy("g").count()
    got = {r["g"]: r["mediana"] for r in exact_median(df, counts, ["g"], "v").collect()}
    expected = pdf.groupby("g")["v"].median().to_dict()
    assert got == pytest.approx(expected)


def test_exact_median_sorts_only_rows_near_the_middle(spark, monkeypatch):
    rows = spark.range(200_001).select((F.col("id") % 2).alias("g"), F.hash("id").cast("double").alias("v"))
    sorted_rows = []

    def positions(near, *more):
        sorted_rows.append(near.count())
        return positions_within_groups(near, *more)
    monkeypatch.setattr("cohortlens.operators.ordering.positions_within_groups", positions)
    got = {r["g"]: r["mediana"] for r in exact_median(rows, rows.groupBy("g").count(), ["g"], "v").collect()}
    assert got == pytest.approx(rows.toPandas().groupby("g")["v"].median().to_dict())
    assert sorted_rows[0] < 1000


def test_hot_key_join_equals_plain_left_join(spark, skewed):
    df, pdf = skewed
    lookup = spark.createDataFrame(pd.DataFrame({"g": [0, 1, 2, 3], "name": list("abcd")}))
    with_nulls = df.unionByName(spark.sql("select cast(null as bigint) g, 1.0 v, -1L tie"))
    got = join_splitting_hot_keys(with_nulls, lookup, "g", share=0.1)
    plain = with_nulls.join(lookup, "g", "left")
    key = ["g", "v", "tie", "name"]
    assert sorted(map(tuple, got.select(*key).collect()), key=repr) == \
        sorted(map(tuple, plain.select(*key).collect()), key=repr)


@pytest.mark.parametrize("seed", [0, 1, 2, 3])
def test_alpha_fit_is_the_grid_minimum(seed):
    rng = np.random.default_rng(seed)
    base = rng.uniform(0.2, 0.9, 12)
    observed = np.clip(base * rng.uniform(0.5, 2.0) + rng.normal(0, 0.05, 12), 0, 1)
    alpha, err = best_alpha(observed, base, 0.0, 3.0)
    grid = np.linspace(0, 3, 300_001)
    errors = ((observed[None, :] - np.minimum(1, grid[:, None] * base[None, :])) ** 2).sum(1)
    assert err <= errors.min() + 1e-12
    assert abs(alpha - grid[errors.argmin()]) <= max(1e-3, 1e-3 * alpha)
