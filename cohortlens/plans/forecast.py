"""Looking ahead: who will take part in the coming items, and what logs a planned cohort should give."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import expressions as X
from cohortlens.plans import programme as P
from cohortlens.plans.monitoring import DEFAULT_CUTOFF, cut
from cohortlens.plans.reports import roster_size
from cohortlens.session import input_key, job_folder
from cohortlens.sources import outputs
from cohortlens.sources import tables as T
from cohortlens.sources.schemas import SPARSE

ITEM = ["cohorte", "tipo_item", "item_num"]
# Share of a simulated session's participants that attend live.
LIVE_SHARE = 0.6


def upcoming_participation_forecast(spark: SparkSession, base_dir: str,
                                    cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Per sparse cohort and planned item still open at the cutoff: the students expected to take part.

    The engagement factor is fitted to the items whose window has closed, from
    events before the cutoff. Without any participation in them, the planned
    factor stands.
    """
    cohorts = T.read_cohorts(spark, base_dir).where(F.col("convencion") == SPARSE)
    roster = T.read_roster(spark, base_dir)
    closed = P.item_windows(cohorts).where(X.before_cutoff("ventana_fin", cutoff)).select(ITEM)
    seen = P.participation(cohorts, roster, cut(T.read_sessions(spark, base_dir), cutoff),
                           cut(T.read_assignments(spark, base_dir), cutoff)).join(closed, ITEM, "left_semi")
    # The table has a row per closed item; stored, the logs are read once for both uses.
    seen = outputs.stored(seen, "participacion")
    active = seen.groupBy("cohorte").agg(F.max("observado").alias("mayor")).where("mayor > 0")
    fitted = P.fitted_alpha(seen.join(active, "cohorte", "left_semi")).select("cohorte", "alpha_ajustado")
    alpha = F.coalesce("alpha_ajustado", "alpha")
    expected = F.least(F.lit(1.0), F.greatest(F.lit(0.0), alpha * F.col("base")))
    return (P.expected_participation(cohorts).join(closed, ITEM, "left_anti").join(fitted, "cohorte", "left")
            .select(*ITEM, alpha.alias("alpha_ajustado"),
                    (roster_size(roster) * expected).alias("estudiantes_esperados")))


def _draw(purpose: str, seed: int) -> Column:
    """A number in [0, 1) that depends on the seed, the purpose, the item and the student alone."""
    bits = F.xxhash64(F.lit(seed), F.lit(purpose), *ITEM, "estudiante_id")
    return F.shiftrightunsigned(bits, 11) / F.lit(float(1 << 53))


def _event_id(seed: int) -> Column:
    """A name-based UUID of the seed, the item and the student."""
    name = F.sha1(F.to_json(F.struct(F.lit(seed).alias("semilla"), *ITEM, "estudiante_id")))
    return F.concat_ws("-", F.substring(name, 1, 8), F.substring(name, 9, 4),
                       F.concat(F.lit("5"), F.substring(name, 13, 3)),
                       F.concat(F.lit("a"), F.substring(name, 16, 3)), F.substring(name, 19, 12))


def simulated_events(roster: DataFrame, cohorts: DataFrame, kind: str, seed: int) -> DataFrame:
    """One row per student of the roster and planned item of a kind in which the student takes part.

    Each student takes part with the item's expected rate, at a time within
    its window and the cohort's dates. All draws are hashes, so a task that
    runs again gives the same rows.
    """
    wrong = cohorts.where(~F.coalesce(F.col("inicio") < F.col("fin"), F.lit(False))).select("cohorte").first()
    if wrong:
        raise ValueError(f"cohort {wrong['cohorte']} doesn't start before its end")
    items = (P.expected_participation(cohorts).where(F.col("tipo_item") == kind).join(P.item_windows(cohorts), ITEM)
             .join(cohorts.select("cohorte", "inicio", "fin"), "cohorte"))
    # The planned items, a few for each cohort, reach the roster as one array.
    plan = items.select(F.collect_list(F.struct(
        *ITEM, "esperado", "ventana_inicio", "ventana_fin", "inicio", "fin"))).scalar()
    width = F.timestamp_diff("MICROSECOND", F.col("ventana_inicio"), F.col("ventana_fin")) + 1
    moment = F.timestamp_add("MICROSECOND", F.floor(width * _draw("momento", seed)), F.col("ventana_inicio"))
    session = F.col("tipo_item") == "sesion"
    status = F.when(_draw("asistencia", seed) < LIVE_SHARE, F.lit(X.LIVE)).otherwise(F.lit(X.RECORDING))
    return (roster.select(F.col("id").alias("estudiante_id"), F.inline(plan))
            .where(_draw("participa", seed) < F.col("esperado"))
            .select("cohorte", "tipo_item", _event_id(seed).alias("evento_id"), "estudiante_id", "item_num",
                    F.when(session, status).alias("tipo_asistencia"),
                    F.when(~session, F.lit(True)).alias("entregado"),
                    F.least("fin", F.greatest("inicio", moment)).alias("timestamp")))


def simulate_cohorts(spark: SparkSession, base_dir: str, out_dir: str, seed: int) -> str:
    """Write a table folder with simulated logs of the sparse cohorts; return its path.

    It also holds the roster and those cohorts, so every monitoring job can
    run on it. Each run writes a new folder under ``out_dir``.
    """
    cohorts = T.read_cohorts(spark, base_dir).where(F.col("convencion") == SPARSE)
    roster = T.read_roster(spark, base_dir)
    folder = f"{out_dir}/{outputs.new_version()}"
    for name, kind, item in (("sesiones", "sesion", "sesion_num"), ("trabajos", "trabajo", "trabajo_num")):
        log = simulated_events(roster, cohorts, kind, seed).withColumnRenamed("item_num", item).select(
            T.TABLE_SCHEMAS[name].names)
        log.write.parquet(T.table_path(folder, name))
    roster.write.parquet(T.table_path(folder, "estudiantes"))
    cohorts.write.parquet(T.table_path(folder, "cohortes"))
    return folder


def simulate_cohort_events(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """The events that each sparse cohort should give with the real roster, from both simulated logs."""
    folder = simulate_cohorts(spark, base_dir, job_folder(spark, f"simulacion/{input_key(base_dir)}"), seed)
    status, done = F.col("tipo_asistencia"), F.col("entregado")
    columns = ["cohorte", "tipo_item", "evento_id", "estudiante_id", "item_num"]
    sessions = T.read_sessions(spark, folder).withColumn("tipo_item", F.lit("sesion")).withColumnRenamed(
        "sesion_num", "item_num").select(*columns, status, F.lit(None).cast("boolean").alias("entregado"), "timestamp")
    assignments = T.read_assignments(spark, folder).withColumn("tipo_item", F.lit("trabajo")).withColumnRenamed(
        "trabajo_num", "item_num").select(*columns, F.lit(None).cast("string").alias("tipo_asistencia"), done, "timestamp")
    return sessions.unionAll(assignments)
