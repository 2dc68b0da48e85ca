"""Per-student event histories across both sparse logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.ordering import positions_within_groups
from cohortlens.plans.reports import sparse_events

MICROS_PER_HOUR = 3_600_000_000.0


def student_event_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each student's ordered events per cohort, with hours since the previous event.

    Exact repeated rows are kept once. The order is built with a range
    partitioned sort rather than a per-student window, so a student owning a
    large share of the log is spread over many tasks.
    """
    events = (sparse_events(spark, base_dir)
              .where(F.col("estudiante_id").isNotNull() & F.col("timestamp").isNotNull())
              .dropDuplicates(["tipo_item", "evento_id", "cohorte", "estudiante_id",
                               "item_num", "timestamp"]))
    ranked = positions_within_groups(
        events, ["cohorte", "estudiante_id"], ["timestamp", "evento_id", "tipo_item"],
        lag_col="timestamp")
    gap = F.timestamp_diff("MICROSECOND", F.col("_prev"), F.col("timestamp")) / MICROS_PER_HOUR
    return ranked.select(
        "cohorte", "estudiante_id", F.col("_pos").cast("int").alias("orden"), "evento_id",
        "tipo_item", "item_num", "timestamp", gap.alias("horas_desde_anterior"))
