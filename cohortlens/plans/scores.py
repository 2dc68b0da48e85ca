"""Completion-score reports: rankings, bands, profiles, reminders and progress over time."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import expressions as X
from cohortlens.functions import text
from cohortlens.operators import cells as C
from cohortlens.operators import monitoring as M
from cohortlens.plans.monitoring import DEFAULT_CUTOFF, monitoring_table_cohorts, sparse_logs
from cohortlens.plans.programme import cohort_item_calendar
from cohortlens.session import input_key, job_folder
from cohortlens.sources import outputs
from cohortlens.sources import tables as T
from cohortlens.sources.schemas import SPARSE

# Size of the follow-up list per cohort.
FOLLOW_UP = 20
# Rankings are computed per (cohort, salt) slice first, so one large cohort
# is ranked by many tasks; each slice keeps its own top rows.
RANK_SLICES = 64
# Cutoffs compared by the score-change report.
CHANGE_CUTOFFS = (date(2025, 10, 20), date(2025, 11, 17))
# Weekly snapshots: every Monday in this range, inclusive.
WEEKLY_FIRST = date(2025, 9, 1)
WEEKLY_LAST = date(2025, 12, 22)
# Cutoffs that are written together: a stopped run loses at most these.
SNAPSHOT_GROUP = 6


def lowest_scores_top_k(spark: SparkSession, base_dir: str, k: int = FOLLOW_UP) -> DataFrame:
    """Per sparse cohort: the ``k`` students with the lowest score (ties by id).

    Two-stage top-k: each (cohort, id-hash slice) keeps its own ``k`` lowest
    rows, then the at most ``k * slices`` candidates of a cohort are ranked.
    """
    table = monitoring_table_cohorts(spark, base_dir).where(
        F.col("complecion_min").isNotNull()).select("cohorte", "id", "complecion_min")
    order = [F.col("complecion_min").asc(), F.col("id").asc()]
    sliced = table.withColumn("_slice", F.pmod(F.xxhash64("id"), F.lit(RANK_SLICES)))
    local = Window.partitionBy("cohorte", "_slice").orderBy(*order)
    candidates = sliced.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy("cohorte").orderBy(*order)
    ranked = candidates.withColumn("posicion", F.row_number().over(final)).where(
        F.col("posicion") <= k)
    return ranked.select("cohorte", "posicion", "id", "complecion_min")


def score_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sparse cohort: students per ten-point score band (100 and above in band 100)."""
    score = F.col("complecion_min")
    band = F.when(score >= 100, F.lit(100)).otherwise(
        (F.floor(score / 10) * 10).cast("int"))
    return monitoring_table_cohorts(spark, base_dir).groupBy(
        "cohorte", band.cast("int").alias("banda")).agg(
        F.count(F.lit(1)).alias("estudiantes"))


def cross_cohort_student_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per roster student across sparse cohorts: active cohorts, mean score, best cohort."""
    table = monitoring_table_cohorts(spark, base_dir)
    score = F.col("complecion_min")
    active = F.col("sesiones_asistidas").isNotNull() | F.col("trabajos_entregados").isNotNull()
    best_key = F.when(score.isNotNull(), F.struct((-score).alias("s"), F.col("cohorte")))
    return table.groupBy("id").agg(
        F.count_if(active).cast("int").alias("cohortes_activas"),
        F.avg(score).alias("puntaje_medio"),
        F.min_by("cohorte", best_key).alias("mejor_cohorte"))


def attendance_delivery_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sparse cohort: Pearson correlation of session and delivery counts of active students."""
    table = monitoring_table_cohorts(spark, base_dir)
    both = F.col("sesiones_asistidas").isNotNull() & F.col("trabajos_entregados").isNotNull()
    s = F.when(both, F.col("sesiones_asistidas").cast("double"))
    t = F.when(both, F.col("trabajos_entregados").cast("double"))
    stats = table.groupBy("cohorte").agg(
        F.count_if(both).alias("n"), F.corr(s, t).alias("r"),
        F.var_pop(s).alias("vs"), F.var_pop(t).alias("vt"))
    return stats.select(
        "cohorte", "n",
        F.when((F.col("n") >= 2) & (F.col("vs") > 0) & (F.col("vt") > 0), F.col("r"))
        .alias("correlacion"))


def pending_reminders(spark: SparkSession, base_dir: str, cutoff: date = DEFAULT_CUTOFF
                      ) -> DataFrame:
    """Students with pending items at a cutoff and a usable e-mail, with what they owe."""
    return _reminders(monitoring_table_cohorts(spark, base_dir, cutoff=cutoff))


def pending_reminders_due(spark: SparkSession, base_dir: str, cutoff: date = DEFAULT_CUTOFF
                          ) -> DataFrame:
    """Reminders of what students owe: planned items whose window closed before the cutoff."""
    cohorts = T.listed_cohorts(spark, base_dir, SPARSE)
    closed = T.in_cohorts(cohort_item_calendar(spark, base_dir), cohorts).where(
        X.before_cutoff("ventana_fin", cutoff))

    def due(kind: str) -> Column:
        return F.array_sort(F.collect_list(F.when(F.col("tipo_item") == kind, F.col("item_num"))))
    # one row per cohort with a due item
    items = F.broadcast(closed.groupBy("cohorte").agg(due("sesion").alias("s"), due("trabajo").alias("t")))
    sessions, assignments = sparse_logs(spark, base_dir, cohorts, cutoff)
    attended = C.session_student_stats(C.session_cell_stats(sessions))
    delivered = C.assignment_student_stats(C.assignment_cell_stats(assignments))
    none = F.array().cast("array<int>")
    return _reminders(
        M.roster_by_cohort(T.read_roster(spark, base_dir).select("id", "email"), cohorts)
        .join(items, "cohorte")
        .join(attended.select("cohorte", "id", "atendidas"), ["cohorte", "id"], "left")
        .join(delivered.select("cohorte", "id", "celdas_trabajo"), ["cohorte", "id"], "left")
        .select("cohorte", "id", "email",
                X.item_names(F.array_except("s", F.coalesce("atendidas", none)), X.SESSION_PREFIX)
                .alias("sesiones_no_vistas"),
                X.item_names(F.array_except("t", F.coalesce("celdas_trabajo", none)), X.ASSIGNMENT_PREFIX)
                .alias("trabajos_no_avalados")))


def _reminders(owed: DataFrame) -> DataFrame:
    """The rows of ``owed`` with a pending item and a usable e-mail."""
    correo = F.lower(text.trim_space("email"))
    usable = (correo.isNotNull() & (correo != "")
              & (F.size(F.split(correo, "@", -1)) == 2))
    pending = F.size("sesiones_no_vistas") + F.size("trabajos_no_avalados")
    return owed.where(usable & (pending > 0)).select(
        "cohorte", "id", correo.alias("correo"), "sesiones_no_vistas",
        "trabajos_no_avalados", pending.cast("int").alias("n_pendientes"))


def outcomes_by_intake_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sparse cohort and intake answer: students, active students and their mean score.

    Scores count the planned items, and inactive students are part of the mean.
    """
    questions = ["pregunta_1", "pregunta_3"]
    # the monitoring table leaves out columns named as questions
    roster = T.read_roster(spark, base_dir).withColumnsRenamed({q: f"en_{q}" for q in questions})
    cohorts = T.listed_cohorts(spark, base_dir, SPARSE)
    table = M.build_monitoring(roster, *sparse_logs(spark, base_dir, cohorts), cohorts,
                               T.read_cohorts(spark, base_dir))
    answers = F.array(*[F.struct(F.lit(q).alias("pregunta"),
                                 F.col(f"en_{q}").cast("string").alias("respuesta")) for q in questions])
    active = F.coalesce("sesiones_asistidas", "trabajos_entregados").isNotNull()
    return (table.select("cohorte", "complecion_min", active.alias("activo"), F.inline(answers))
            .groupBy("cohorte", "pregunta", "respuesta").agg(
                F.count(F.lit(1)).alias("estudiantes"), F.count_if("activo").alias("activos"),
                F.avg("complecion_min").alias("puntaje_medio")))


def planned_progress(spark: SparkSession, base_dir: str, cutoffs: list[date]) -> DataFrame:
    """Per sparse cohort, cutoff and roster student: attended and delivered planned cells, score.

    A cell counts at cutoff ``c`` when its first row is before ``c`` (the
    first row of the rows before ``c`` is the overall first row whenever
    that one is before ``c``). So one cell aggregation serves every cutoff:
    each student carries the first-row times of their attended session
    cells and of their assignment cells, and each cutoff counts the times
    before it.
    """
    cohorts = T.read_cohorts(spark, base_dir).where(F.col("convencion") == SPARSE)
    roster = T.read_roster(spark, base_dir)
    calendar = F.broadcast(cohorts.select("cohorte", "n_sesiones", "n_trabajos"))

    sessions, assignments = sparse_logs(spark, base_dir, cohorts)
    s_cells = C.session_cell_stats(sessions.where(F.col("estudiante_id").isNotNull()))
    s_first = (s_cells.join(calendar, "cohorte")
               .where((F.col(C.SESSION_ITEM) >= 1)
                      & (F.col(C.SESSION_ITEM) <= F.col("n_sesiones"))
                      & X.is_attended(F.col("primera.tipo_asistencia"))
                      & F.col("primera.ts").isNotNull())
               .groupBy("cohorte", F.col("estudiante_id").alias("id"))
               .agg(F.collect_list("primera.ts").alias("s_ts")))
    t_cells = (assignments
               .where(F.col("estudiante_id").isNotNull() & F.col("timestamp").isNotNull())
               .groupBy("cohorte", "estudiante_id", C.ASSIGNMENT_ITEM)
               .agg(F.min("timestamp").alias("ts")))
    t_first = (t_cells.join(calendar, "cohorte")
               .where((F.col(C.ASSIGNMENT_ITEM) >= 1)
                      & (F.col(C.ASSIGNMENT_ITEM) <= F.col("n_trabajos")))
               .groupBy("cohorte", F.col("estudiante_id").alias("id"))
               .agg(F.collect_list("ts").alias("t_ts")))

    cut_points = F.array(*[F.lit(c).cast("date") for c in cutoffs])
    base = (M.roster_by_cohort(roster.select("id", "encuesta_inicial", "encuesta_final"), cohorts)
            .join(calendar, "cohorte")
            .join(s_first, ["cohorte", "id"], "left")
            .join(t_first, ["cohorte", "id"], "left")
            .select("*", F.explode(cut_points).alias("corte")))
    limit = F.col("corte").cast("timestamp_ntz")

    def before(arr: str):
        return F.size(F.filter(F.coalesce(F.col(arr), F.array().cast("array<timestamp_ntz>")),
                               lambda t: t < limit))
    counted = base.select("cohorte", "corte", "id", "encuesta_inicial", "encuesta_final",
                          "n_sesiones", "n_trabajos",
                          before("s_ts").alias("sesiones_atendidas"),
                          before("t_ts").alias("trabajos_con_entrega"))
    n_s, n_t = F.col("n_sesiones"), F.col("n_trabajos")
    attendance = F.when(n_s > 0, F.col("sesiones_atendidas") / n_s.cast("double")).otherwise(0.0)
    delivery = F.when(n_t > 0, F.col("trabajos_con_entrega") / n_t.cast("double")).otherwise(0.0)
    score = (F.least(attendance, F.lit(1.0)) * X.ATTENDANCE_WEIGHT
             + F.least(delivery, F.lit(1.0)) * X.DELIVERY_WEIGHT
             + F.col("encuesta_inicial") * X.SURVEY_WEIGHT
             + F.col("encuesta_final") * X.SURVEY_WEIGHT)
    return counted.select("cohorte", "corte", "id", "sesiones_atendidas",
                          "trabajos_con_entrega", score.alias("complecion_min"))


def score_change_between_cutoffs(spark: SparkSession, base_dir: str,
                                 cutoffs: tuple[date, date] = CHANGE_CUTOFFS) -> DataFrame:
    """Per sparse cohort and student: score at two cutoffs (planned totals) and the change."""
    before, after = cutoffs
    progress = planned_progress(spark, base_dir, [before, after])
    pivoted = progress.groupBy("cohorte", "id").agg(
        F.max(F.when(F.col("corte") == F.lit(before), F.col("complecion_min")))
        .alias("puntaje_antes"),
        F.max(F.when(F.col("corte") == F.lit(after), F.col("complecion_min")))
        .alias("puntaje_despues"))
    return pivoted.select("cohorte", "id", "puntaje_antes", "puntaje_despues",
                          (F.col("puntaje_despues") - F.col("puntaje_antes")).alias("cambio"))


def mondays(first: date, last: date) -> list[date]:
    return [first + timedelta(days=7 * i) for i in range((last - first).days // 7 + 1)]


SNAPSHOT = ("cohorte string, corte date, id long, sesiones_atendidas int, "
            "trabajos_con_entrega int, complecion_min double")


def write_weekly_snapshots(spark: SparkSession, base_dir: str, table_dir: str,
                           cutoffs: list[date]) -> None:
    """Write the snapshot rows of the cutoffs, resuming an unfinished table.

    Cutoffs are written in groups of ``SNAPSHOT_GROUP``, each of which reads the
    logs once. While cutoffs are missing from the table, only those are
    written: an earlier run was stopped. Once it has them all, every cutoff is
    computed anew and replaces its rows, as late events change past weeks too.
    """
    done = outputs.part_versions(spark, table_dir)
    pending = [c for c in cutoffs if f"p-{c}" not in done] or cutoffs
    for at in range(0, len(pending), SNAPSHOT_GROUP):
        group = pending[at:at + SNAPSHOT_GROUP]
        outputs.write_parts(planned_progress(spark, base_dir, group), table_dir, "corte", group)


def read_weekly_snapshots(spark: SparkSession, table_dir: str) -> DataFrame:
    """The snapshot table: for each cutoff, the rows last written."""
    return outputs.read_parts(spark, table_dir, SNAPSHOT)


def weekly_progress_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly progress history of every student in every sparse cohort, as a snapshot table."""
    table_dir = job_folder(spark, f"progreso_semanal/{input_key(base_dir)}")
    cutoffs = mondays(WEEKLY_FIRST, WEEKLY_LAST)
    write_weekly_snapshots(spark, base_dir, table_dir, cutoffs)
    return read_weekly_snapshots(spark, table_dir).where(F.col("corte").isin(*cutoffs))


def cohort_progress_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sparse cohort and weekly cutoff: mean score and share of students at 50 or more.

    Scores use the planned totals, so the curve shows how a cohort advances
    through its calendar week by week: every Monday from the first cohort's
    start to the first Monday after the last one's end.
    """
    first, last = T.read_cohorts(spark, base_dir).where(F.col("convencion") == SPARSE).agg(
        F.next_day(F.min("inicio"), "Mon"), F.next_day(F.max("fin"), "Mon")).first()
    progress = planned_progress(spark, base_dir, mondays(first, last) if first and last else [])
    score = F.col("complecion_min")
    return progress.groupBy("cohorte", "corte").agg(
        F.avg(score).alias("puntaje_medio"),
        X.ratio(F.count_if(score >= 50), F.count(score)).alias("cuota_50"),
        F.count(F.lit(1)).alias("estudiantes"))
