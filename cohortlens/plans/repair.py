"""Repairing the sparse logs: misspelt statuses count, leaked absences don't."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.functions import expressions as X
from cohortlens.operators import monitoring as M
from cohortlens.plans.quality import CLEAN, QUARANTINED, unknown_status_report
from cohortlens.session import input_key, job_folder
from cohortlens.sources import outputs
from cohortlens.sources import tables as T
from cohortlens.sources.schemas import SPARSE


def repair_logs(spark: SparkSession, base_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write both repaired logs and their removed rows; return all rows as written.

    A status that clearly means a valid one becomes it (``corregido``). Then
    sessions without attendance and assignments without delivery are removed.
    Each log is written once, in the parts ``limpio`` and ``cuarentena`` of
    the column ``tabla``.
    """
    meant = unknown_status_report(spark, base_dir).where("sugerido is not null").select(
        F.col("estado").alias("tipo_asistencia"), "sugerido")
    # One row per misspelling. Once stored, its size is known, and Spark broadcasts it if it is small.
    sessions = T.read_sessions(spark, base_dir)
    sessions = sessions.join(outputs.stored(meant, "estados"), "tipo_asistencia", "left").select(
        *sessions.columns, "sugerido")
    sessions = sessions.select(
        *[F.coalesce("sugerido", name).alias(name) if name == "tipo_asistencia" else F.col(name)
          for name in sessions.columns if name != "sugerido"],
        F.col("sugerido").isNotNull().alias("corregido"))
    assignments = T.read_assignments(spark, base_dir).withColumn("corregido", F.lit(False))
    written = []
    for name, log, valid in (("sesiones", sessions, X.is_attended(F.col("tipo_asistencia"))),
                             ("trabajos", assignments, F.col("entregado"))):
        part = F.when(valid, F.lit(CLEAN)).otherwise(F.lit(QUARANTINED))
        outputs.write_version(log.withColumn("tabla", part), f"{out_dir}/{name}", partition_by=["tabla"])
        schema = StructType([*log.schema.fields]).add("tabla", "string")
        written.append(outputs.read_latest(spark, f"{out_dir}/{name}", schema=schema))
    return tuple(written)


def log_repair_score_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sparse cohort and student: the score before and after the repair of the logs."""
    cohorts = T.listed_cohorts(spark, base_dir, SPARSE)
    roster, calendar = T.read_roster(spark, base_dir), T.read_cohorts(spark, base_dir)
    sessions, assignments = repair_logs(
        spark, base_dir, job_folder(spark, f"reparacion/{input_key(base_dir)}"))

    def scores(sessions: DataFrame, assignments: DataFrame, name: str) -> DataFrame:
        return M.build_monitoring(
            roster, T.in_cohorts(sessions, cohorts), T.in_cohorts(assignments, cohorts), cohorts, calendar).select(
            "cohorte", "id", F.col("complecion_min").alias(name))
    clean = F.col("tabla") == CLEAN
    before = scores(T.read_sessions(spark, base_dir), T.read_assignments(spark, base_dir), "puntaje_original")
    after = scores(sessions.where(clean), assignments.where(clean), "puntaje_reparado")
    corrected = sessions.where("corregido").groupBy("cohorte", F.col("estudiante_id").alias("id")).agg(
        F.count(F.lit(1)).alias("estados_corregidos"))
    return (before.join(after, ["cohorte", "id"]).join(corrected, ["cohorte", "id"], "left")
            .select("cohorte", "id", "puntaje_original", "puntaje_reparado",
                    (F.col("puntaje_reparado") - F.col("puntaje_original")).alias("cambio"),
                    F.coalesce("estados_corregidos", F.lit(0)).alias("estados_corregidos")))
