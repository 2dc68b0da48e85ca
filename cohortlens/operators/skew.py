"""Joins that stay balanced when one key holds a large share of the rows.

Event logs are skewed: a shared demo account can own a tenth or more of all
rows. A shuffle join on the student key would send all of that account's
rows to one task. :func:`join_splitting_hot_keys` finds the keys holding at
least ``share`` of the rows (at most ``1/share`` keys, so the list has a
proven size bound) and spreads their rows over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SHARE = 0.001
# Join keys that the rows of one hot key are dealt over.
SLICES = 256


def hot_keys(big: DataFrame, key: str, share: float = DEFAULT_SHARE) -> DataFrame:
    """Non-null keys holding at least ``share`` of ``big``'s rows (at most ``1/share`` keys)."""
    total = big.select(F.count(F.lit(1))).scalar()
    counts = big.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= total * F.lit(share)).select(key)


def join_splitting_hot_keys(big: DataFrame, lookup: DataFrame, key: str,
                            share: float = DEFAULT_SHARE) -> DataFrame:
    """``big LEFT JOIN lookup USING (key)``, balanced under key skew.

    ``lookup`` must have unique keys (a dimension such as the roster). The
    rows of a hot or null key are dealt over ``SLICES`` join keys, and a hot
    key's lookup row is repeated for each, so ``big`` is read once by the
    join and no task gets a whole hot key.
    """
    hot = F.col(key).isin([row[0] for row in hot_keys(big, key, share).collect()])
    dealt = F.when(F.col(key).isNull() | hot, F.floor(F.rand(0) * SLICES).cast("int"))
    slices = F.when(hot, F.sequence(F.lit(0), F.lit(SLICES - 1))).otherwise(F.array(F.lit(0)))
    return (big.withColumn("_slice", F.coalesce(dealt, F.lit(0)))
            .join(lookup.withColumn("_slice", F.explode(slices)), [key, "_slice"], "left")
            .select(*big.columns, *[c for c in lookup.columns if c != key]))
