"""Per-item, per-day and per-cohort reports over the course tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import expressions as X
from cohortlens.operators import attendance as A
from cohortlens.operators import cells as C
from cohortlens.operators import monitoring as M
from cohortlens.sources import tables as T
from cohortlens.sources.schemas import DENSE, SPARSE


def roster_size(roster: DataFrame):
    """Number of roster rows as a scalar subquery column (computed once, no join)."""
    return roster.select(F.count(F.lit(1))).scalar()


def attendance_by_session(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort and session ordinal: non-absent rows and their share of the roster.

    Every row counts (repeats, unknown students); a null ordinal is its own
    row. Map-side partial counts make the shuffle one row per key and task.
    """
    roster = T.read_roster(spark, base_dir, check=False)
    status = F.col("tipo_asistencia")
    kept = T.read_sessions(spark, base_dir).where(status.isNotNull() & (status != X.ABSENT))
    counts = kept.groupBy("cohorte", C.SESSION_ITEM).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(
        "cohorte", C.SESSION_ITEM, "cnt",
        X.percent_half_up("cnt", roster_size(roster)).alias("pct"),
    ).orderBy("cohorte", C.SESSION_ITEM)


def delivery_by_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort and assignment ordinal: rows marked delivered and their share of the roster."""
    roster = T.read_roster(spark, base_dir, check=False)
    counts = T.read_assignments(spark, base_dir).groupBy("cohorte", C.ASSIGNMENT_ITEM).agg(
        F.count_if(F.col("entregado")).alias("cnt"))
    return counts.select(
        "cohorte", C.ASSIGNMENT_ITEM, "cnt",
        X.percent_half_up("cnt", roster_size(roster)).alias("pct"),
    ).orderBy("cohorte", C.ASSIGNMENT_ITEM)


def survey_response_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opening and closing survey response rates over the roster (one pass)."""
    roster = T.read_roster(spark, base_dir, check=False)
    aggs = []
    for survey in ("encuesta_inicial", "encuesta_final"):
        c = F.col(survey)
        aggs += [F.count_if(c >= 1).alias(f"{survey}_si"),
                 F.count_if(c <= 0).alias(f"{survey}_no"),
                 F.count_if(c.isNull()).alias(f"{survey}_nulo")]
    totals = roster.agg(F.count(F.lit(1)).alias("total"), *aggs)
    rows = F.array(*[
        F.struct(F.lit(s).alias("encuesta"), F.col("total"),
                 F.col(f"{s}_si").alias("respondidas"), F.col(f"{s}_no").alias("no_respondidas"),
                 F.col(f"{s}_nulo").alias("nulos"))
        for s in ("encuesta_inicial", "encuesta_final")])
    return totals.select(F.inline(rows)).select(
        "encuesta", "total", "respondidas", "no_respondidas", "nulos",
        X.ratio("respondidas", F.col("respondidas") + F.col("no_respondidas")).alias("tasa"))


def sparse_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both sparse logs as one narrow event stream (no shuffle: a union of scans)."""
    s = T.read_sessions(spark, base_dir).select(
        "cohorte", "estudiante_id", "timestamp", "evento_id",
        F.lit("sesion").alias("tipo_item"), F.col(C.SESSION_ITEM).alias("item_num"))
    t = T.read_assignments(spark, base_dir).select(
        "cohorte", "estudiante_id", "timestamp", "evento_id",
        F.lit("trabajo").alias("tipo_item"), F.col(C.ASSIGNMENT_ITEM).alias("item_num"))
    return s.unionByName(t)


def activity_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per cohort, ISO weekday (1 = Monday) and hour of day."""
    events = sparse_events(spark, base_dir).where(F.col("timestamp").isNotNull())
    return events.groupBy(
        "cohorte",
        (F.weekday("timestamp") + 1).alias("dia_semana"),
        F.hour("timestamp").alias("hora"),
    ).agg(F.count(F.lit(1)).alias("filas"))


def daily_active_students(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort and calendar day: distinct active students and logged rows.

    The distinct count is planned as two aggregations (per day and student,
    then per day), so a busy day never gathers its raw rows in one task.
    """
    events = sparse_events(spark, base_dir).where(F.col("timestamp").isNotNull())
    per_student = events.groupBy(
        "cohorte", F.to_date("timestamp").alias("dia"), "estudiante_id").agg(
        F.count(F.lit(1)).alias("filas"))
    return per_student.groupBy("cohorte", "dia").agg(
        F.count("estudiante_id").alias("estudiantes_activos"),
        F.sum("filas").alias("filas"))


def inactive_students(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sparse cohort: roster students with no row at all in either log."""
    cohorts = T.listed_cohorts(spark, base_dir, SPARSE)
    roster = T.read_roster(spark, base_dir)
    active = (sparse_events(spark, base_dir)
              .where(F.col("estudiante_id").isNotNull())
              .select("cohorte", F.col("estudiante_id").alias("id")).distinct())
    return (M.roster_by_cohort(roster.select("id", "email"), cohorts)
            .join(active, ["cohorte", "id"], "left_anti")
            .select("cohorte", "id", "email"))


def cohort_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per calendar cohort: log volumes in its own convention and the active share of the roster."""
    roster = T.read_roster(spark, base_dir, check=False)
    status = F.col("tipo_asistencia")

    def tagged(log: DataFrame, convention: str, kind: str, positive) -> DataFrame:
        return log.select("cohorte", "estudiante_id", F.lit(convention).alias("convencion"),
                          F.lit(kind).alias("tipo"), positive.alias("positivo"))

    events = (tagged(T.read_sessions(spark, base_dir), SPARSE, "sesion", F.lit(True))
              .unionByName(tagged(T.read_assignments(spark, base_dir), SPARSE, "trabajo",
                                  F.lit(True)))
              .unionByName(tagged(T.read_dense_sessions(spark, base_dir), DENSE, "sesion",
                                  status.isNotNull() & (status != X.ABSENT)))
              .unionByName(tagged(T.read_dense_assignments(spark, base_dir), DENSE, "trabajo",
                                  F.coalesce(F.col("entregado"), F.lit(False)))))
    volumes = events.groupBy("cohorte", "convencion").agg(
        F.count_if(F.col("tipo") == "sesion").alias("filas_sesiones"),
        F.count_if(F.col("tipo") == "trabajo").alias("filas_trabajos"))
    active = (events.where(F.col("positivo") & F.col("estudiante_id").isNotNull())
              .select("cohorte", "convencion", F.col("estudiante_id").alias("id")).distinct()
              .join(roster.select("id"), "id", "left_semi")
              .groupBy("cohorte", "convencion").agg(
                  F.count(F.lit(1)).alias("estudiantes_activos")))
    cohorts = T.read_cohorts(spark, base_dir).select("cohorte", "convencion")
    out = (cohorts.join(volumes, ["cohorte", "convencion"], "left")
           .join(active, ["cohorte", "convencion"], "left"))
    activos = F.coalesce("estudiantes_activos", F.lit(0))
    return out.select(
        "cohorte", "convencion",
        F.coalesce("filas_sesiones", F.lit(0)).alias("filas_sesiones"),
        F.coalesce("filas_trabajos", F.lit(0)).alias("filas_trabajos"),
        activos.alias("estudiantes_activos"),
        X.ratio(activos, roster_size(roster)).alias("cuota_activa"))


def _sparse_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.read_cohorts(spark, base_dir).where(F.col("convencion") == SPARSE)


def live_vs_recording_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sparse cohort and planned session: roster students attending live vs recording."""
    cohorts = _sparse_calendar(spark, base_dir)
    attended = A.attended_session_cells(T.read_sessions(spark, base_dir),
                                        T.read_roster(spark, base_dir), cohorts)
    counts = attended.groupBy("cohorte", C.SESSION_ITEM).agg(
        F.count_if(F.col("estado") == X.LIVE).alias("en_vivo"),
        F.count_if(F.col("estado") == X.RECORDING).alias("grabacion"))
    items = A.planned_items(cohorts, "n_sesiones", C.SESSION_ITEM)
    out = items.join(counts, ["cohorte", C.SESSION_ITEM], "left")
    live = F.coalesce("en_vivo", F.lit(0))
    rec = F.coalesce("grabacion", F.lit(0))
    return out.select("cohorte", C.SESSION_ITEM, live.alias("en_vivo"), rec.alias("grabacion"),
                      X.ratio(live, live + rec).alias("cuota_en_vivo"))


def session_retention_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sparse cohort and session i < N: attendees of i and how many also attend i+1.

    A keyed self-join on (cohort, student, ordinal + 1): each attended cell
    meets at most one partner, so nothing grows quadratically.
    """
    cohorts = _sparse_calendar(spark, base_dir)
    attended = A.attended_session_cells(T.read_sessions(spark, base_dir),
                                        T.read_roster(spark, base_dir), cohorts)
    cur = attended.select("cohorte", "id", C.SESSION_ITEM)
    nxt = attended.select("cohorte", "id",
                          (F.col(C.SESSION_ITEM) - 1).alias(C.SESSION_ITEM),
                          F.lit(True).alias("sigue"))
    pairs = cur.join(nxt, ["cohorte", "id", C.SESSION_ITEM], "left")
    counts = pairs.groupBy("cohorte", C.SESSION_ITEM).agg(
        F.count(F.lit(1)).alias("asistentes"),
        F.count_if(F.col("sigue")).alias("retenidos"))
    items = A.planned_items(cohorts.select("cohorte", (F.col("n_sesiones") - 1).alias("n")),
                            "n", C.SESSION_ITEM)
    out = items.join(counts, ["cohorte", C.SESSION_ITEM], "left")
    asist = F.coalesce("asistentes", F.lit(0))
    ret = F.coalesce("retenidos", F.lit(0))
    return out.select("cohorte", C.SESSION_ITEM, asist.alias("asistentes"),
                      ret.alias("retenidos"), X.ratio(ret, asist).alias("tasa_retencion"))


def _per_roster_student(spark: SparkSession, base_dir: str, per_student: DataFrame
                        ) -> DataFrame:
    """Left-join per-student values onto every sparse cohort x roster student."""
    cohorts = T.listed_cohorts(spark, base_dir, SPARSE)
    roster = T.read_roster(spark, base_dir)
    return M.roster_by_cohort(roster.select("id"), cohorts).join(
        per_student, ["cohorte", "id"], "left")


def dropout_point_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sparse cohort: how many roster students last attended each session (0 = never)."""
    cohorts = _sparse_calendar(spark, base_dir)
    attended = A.attended_session_cells(T.read_sessions(spark, base_dir),
                                        T.read_roster(spark, base_dir), cohorts)
    last = attended.groupBy("cohorte", "id").agg(F.max(C.SESSION_ITEM).alias("ultima"))
    everyone = _per_roster_student(spark, base_dir, last)
    return everyone.groupBy(
        "cohorte", F.coalesce("ultima", F.lit(0)).alias("ultima_sesion")).agg(
        F.count(F.lit(1)).alias("estudiantes"))


def attendance_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sparse cohort and roster student: longest attended run and the run alive at session N."""
    cohorts = _sparse_calendar(spark, base_dir)
    attended = A.attended_session_cells(T.read_sessions(spark, base_dir),
                                        T.read_roster(spark, base_dir), cohorts)
    runs = A.streaks(attended, cohorts)
    everyone = _per_roster_student(spark, base_dir, runs)
    return everyone.select(
        "cohorte", "id",
        F.coalesce("racha_max", F.lit(0)).alias("racha_max"),
        F.coalesce("racha_final", F.lit(0)).alias("racha_final"))


def session_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sparse cohort and planned session: roster students still attending by then.

    A student is still attending at session ``i`` when their last attended
    planned session is ``i`` or later; the share is over the roster. It is
    the cumulative view of the drop-out distribution.
    """
    cohorts = _sparse_calendar(spark, base_dir)
    roster = T.read_roster(spark, base_dir)
    attended = A.attended_session_cells(T.read_sessions(spark, base_dir), roster, cohorts)
    last = attended.groupBy("cohorte", "id").agg(F.max(C.SESSION_ITEM).alias("ultima"))
    per_last = last.groupBy("cohorte", F.col("ultima").alias(C.SESSION_ITEM)).agg(
        F.count(F.lit(1)).alias("n"))
    items = A.planned_items(cohorts, "n_sesiones", C.SESSION_ITEM)
    # suffix sum over the planned sessions: a window per cohort over its N items
    later = Window.partitionBy("cohorte").orderBy(F.col(C.SESSION_ITEM).desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = items.join(per_last, ["cohorte", C.SESSION_ITEM], "left").withColumn(
        "activos", F.sum(F.coalesce("n", F.lit(0))).over(later))
    active = F.coalesce("activos", F.lit(0))
    return out.select("cohorte", C.SESSION_ITEM, active.alias("estudiantes_activos"),
                      X.ratio(active, roster_size(roster)).alias("cuota"))


def legacy_item_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense cohorts' attendance per session and deliveries per assignment, with roster shares.

    Every row counts. A session without any attendance has no row; an
    assignment that nobody delivered has one, with a count of 0.
    """
    status = F.col("tipo_asistencia")
    sessions = T.read_dense_sessions(spark, base_dir).where(status != X.ABSENT).select(
        "cohorte", F.lit("sesion").alias("tipo_item"), F.col(C.SESSION_ITEM).alias("item_num"),
        F.lit(True).alias("cuenta"))
    assignments = T.read_dense_assignments(spark, base_dir).select(
        "cohorte", F.lit("trabajo").alias("tipo_item"), F.col(C.ASSIGNMENT_ITEM).alias("item_num"),
        F.col("entregado").alias("cuenta"))
    keys = ["cohorte", "tipo_item", "item_num"]
    counts = sessions.unionByName(assignments).groupBy(*keys).agg(F.count_if("cuenta").alias("cnt"))
    students = roster_size(T.read_roster(spark, base_dir, check=False))
    return counts.select(*keys, "cnt", X.percent_half_up("cnt", students).alias("pct")).orderBy(*keys)
