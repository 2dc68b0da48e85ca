"""One person, one row: students who registered more than once are merged, with all their activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import expressions as X
from cohortlens.functions import text
from cohortlens.operators import monitoring as M
from cohortlens.operators.skew import join_splitting_hot_keys
from cohortlens.session import input_key, job_folder
from cohortlens.sources import outputs
from cohortlens.sources import tables as T
from cohortlens.sources.schemas import SPARSE

SURVEYS = ("encuesta_inicial", "encuesta_final")


def people(roster: DataFrame) -> DataFrame:
    """The roster with one row per person: accounts with the same e-mail belong together.

    The row is that of the lowest id, with the highest answer to each survey
    and all ids in ``cuentas``. Case, surrounding spaces and Unicode form of
    e-mails don't matter; an account without a valid one is a person of its own.
    """
    correo = F.when(text.has_one_at(text.trim_space("email")), text.canonical_email("email"))
    kept = [name for name in roster.columns if name not in ("id", *SURVEYS)]
    return (roster.withColumn("_persona", F.coalesce(F.concat(F.lit("@"), correo), F.col("id").cast("string")))
            .groupBy("_persona").agg(
                F.min("id").alias("id"), F.min_by(F.struct(*kept), "id").alias("_fila"),
                *[F.max(name).alias(name) for name in SURVEYS], F.array_sort(F.collect_list("id")).alias("cuentas"))
            .select("id", "_fila.*", *SURVEYS, "cuentas"))


def merge_accounts(spark: SparkSession, base_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the merged roster, each account's person and both logs with the person's id; return roster and logs."""
    def written(table: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(table.schema).parquet(outputs.write_version(table, f"{out_dir}/{name}"))

    roster = written(people(T.read_roster(spark, base_dir)), "estudiantes")
    accounts = written(roster.select(F.explode("cuentas").alias("estudiante_id"), F.col("id").alias("persona")), "cuentas")
    # Only accounts that go into another one change in the logs.
    moved = accounts.where("estudiante_id <> persona")
    logs = []
    for name in ("sesiones", "trabajos"):
        log = T.read_table(spark, base_dir, name)
        owner = F.coalesce("persona", "estudiante_id").alias("estudiante_id")
        logs.append(written(join_splitting_hot_keys(log, moved, "estudiante_id").select(
            *[owner if column == "estudiante_id" else column for column in log.columns]), name))
    return roster, *logs


def merge_duplicate_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sparse cohort and person: planned items attended and delivered over all accounts, and the score."""
    roster, *logs = merge_accounts(spark, base_dir, job_folder(spark, f"personas/{input_key(base_dir)}"))
    cohorts = T.listed_cohorts(spark, base_dir, SPARSE)
    table = M.build_monitoring(roster, *(T.in_cohorts(log, cohorts) for log in logs), cohorts,
                               T.read_cohorts(spark, base_dir))
    return table.select(
        "cohorte", "id", "cuentas", F.size(F.filter("sesiones", X.is_attended)).alias("sesiones_atendidas"),
        F.size(F.filter("trabajos", lambda flag: flag == 1)).alias("trabajos_con_entrega"), "complecion_min")
