"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cohortlens.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``.

    ``component`` is the smallest node reachable. Each round links every
    node's larger neighbours, then its smaller ones, to its smallest one,
    which turns each component into a star in few rounds. The graph stays a
    distributed table; only its size and checksum reach the driver.
    """
    edges, seen = _distinct(links.select("a", "b")), None
    while True:
        edges = stored(edges, "links")
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = _distinct(both.where("b > a").join(least, "a")
                          .select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        edges = _distinct(large.join(least, "a").select("b", "least")
                          .toDF("a", "b").unionAll(least.toDF("a", "b")))
    roots = edges.select("b").distinct()
    return edges.toDF("node", "component").unionAll(roots.select("b", "b"))


def _distinct(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller one."""
    return (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where("a > b").distinct())
