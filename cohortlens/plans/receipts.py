"""Whether the stored logs hold what the platform received."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import cells as C
from cohortlens.sources import tables as T

EVENT = ["log", "cohorte", "estudiante_id", "item_num", "tipo_asistencia", "entregado", "timestamp"]


def reconcile_logs_with_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events that were lost, doubled or changed between their receipt and the logs.

    Rows are equal if all their values are, nulls included. One row per event
    that occurs a different number of times on the two sides. Both sides are
    counted in one aggregation, which each task starts on its own rows, so
    events that repeat thousands of times cost no more than others.
    """
    sessions = T.read_sessions(spark, base_dir).select(
        F.lit("sesiones").alias("log"), "cohorte", "estudiante_id", F.col(C.SESSION_ITEM).alias("item_num"),
        "tipo_asistencia", F.lit(None).cast("boolean").alias("entregado"), "timestamp")
    assignments = T.read_assignments(spark, base_dir).select(
        F.lit("trabajos").alias("log"), "cohorte", "estudiante_id", F.col(C.ASSIGNMENT_ITEM).alias("item_num"),
        F.lit(None).cast("string").alias("tipo_asistencia"), "entregado", "timestamp")
    stored = sessions.unionByName(assignments).withColumn("recibida", F.lit(False))
    received = T.read_receipts(spark, base_dir).select(*EVENT).withColumn("recibida", F.lit(True))
    counts = stored.unionByName(received).groupBy(*EVENT).agg(
        F.count_if(~F.col("recibida")).alias("filas_log"), F.count_if("recibida").alias("filas_recibidas"))
    return counts.where("filas_log <> filas_recibidas")
