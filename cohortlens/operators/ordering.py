"""Positions within groups without sending a whole group to one task.

A window ``PARTITION BY group ORDER BY ...`` puts every row of a group into
one task; with a skewed key (a demo account with a tenth of all events, an
item most students touch) that task holds a large share of the data. Here
the rows are range-partitioned on ``group + order`` keys instead, so a hot
group is cut into consecutive slices across many tasks. Each slice numbers
its rows locally; the slice sizes (one row per slice and group) are summed
in order to give each slice its offset, and the lag across a slice boundary
comes from the previous slice's last row. The sliced rows are checkpointed
to the shared working folder before they are used twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import work_root


def positions_within_groups(df: DataFrame, group_cols: list[str], order_cols: list[Column | str],
                            lag_col: str | None = None, partitions: int | None = None
                            ) -> DataFrame:
    """Add ``_pos`` (1-based position of the row in its group) and, with
    ``lag_col``, ``_prev`` (that column on the previous row of the group).

    Rows tied on every order key get distinct positions in arbitrary order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    orders = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    # The slice of a row depends on sampled range bounds, so it is fixed once
    # by a reliable checkpoint: both uses below, and any recomputation after
    # a lost executor, then see the same slices.
    work_root(spark)
    ranged = (df.repartitionByRange(n, *[F.col(g) for g in group_cols], *orders)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))
    local = Window.partitionBy("_slice", *group_cols).orderBy(*orders)
    ranged = ranged.withColumn("_local", F.row_number().over(local))
    slice_aggs = [F.count(F.lit(1)).alias("_n")]
    if lag_col is not None:
        ranged = ranged.withColumn("_local_prev", F.lag(lag_col).over(local))
        slice_aggs.append(F.max_by(lag_col, F.struct(*orders)).alias("_last"))
    slices = ranged.groupBy("_slice", *group_cols).agg(*slice_aggs)
    across = Window.partitionBy(*group_cols).orderBy("_slice")
    slices = slices.withColumn("_offset", F.sum("_n").over(across) - F.col("_n"))
    keep = ["_slice", *group_cols, "_offset"]
    if lag_col is not None:
        slices = slices.withColumn("_slice_prev", F.lag("_last").over(across))
        keep.append("_slice_prev")
    out = ranged.join(slices.select(*keep), ["_slice", *group_cols])
    out = out.withColumn("_pos", F.col("_offset") + F.col("_local"))
    if lag_col is not None:
        out = out.withColumn("_prev", F.when(F.col("_local") == 1, F.col("_slice_prev"))
                             .otherwise(F.col("_local_prev")))
        out = out.drop("_local_prev", "_slice_prev")
    return out.drop("_slice", "_local", "_offset")


def exact_median(rows: DataFrame, counts: DataFrame, group_cols: list[str], value_col: str
                 ) -> DataFrame:
    """``counts`` with the exact median of ``value_col`` per group (``mediana``).

    Quantile sketches first give a narrow range around the middle of each
    group. Only the rows in it are sorted; the others are counted. The groups
    must be few (planned items), as their ranges are broadcast.
    """
    work_root(rows.sparkSession)
    value = F.col(value_col)
    rows = rows.where(value.isNotNull())
    # The sketch errs by a ten-thousandth of the rows at most, the range has five on each side.
    ranges = rows.groupBy(*group_cols).agg(
        F.percentile_approx(value, [0.4995, 0.5005], 10_000).alias("_rango")).select(
        *group_cols, F.col("_rango")[0].alias("_desde"), F.col("_rango")[1].alias("_hasta")).checkpoint()
    placed = rows.select(*group_cols, value_col).join(F.broadcast(ranges), group_cols)
    totals = placed.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_total"), F.count_if(value < F.col("_desde")).alias("_antes"))
    ranked = positions_within_groups(
        placed.where(value.between(F.col("_desde"), F.col("_hasta"))).select(*group_cols, value_col),
        group_cols, [value_col])
    # the one or two middle rows: halves of total + 1, rounded down and up
    half = (F.col("_total") + 1) / 2
    middle = ranked.join(F.broadcast(totals), group_cols).where(
        (F.col("_pos") + F.col("_antes")).between(F.floor(half), F.ceil(half)))
    medians = middle.groupBy(*group_cols).agg(F.avg(value_col).alias("mediana"))
    return counts.join(medians, group_cols, "left")
