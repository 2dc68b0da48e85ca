"""Monitoring-table jobs over a table folder.

Each function takes a Spark session and the folder holding the course
tables, and returns a lazy DataFrame. Parameters (cohort, cutoff, planned
totals) default to the programme's current run and can be overridden.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import expressions as X
from cohortlens.functions.frames import literal_rows
from cohortlens.operators import cells as C
from cohortlens.operators import monitoring as M
from cohortlens.sources import tables as T
from cohortlens.sources.schemas import SPARSE

# The cohort and cutoff the programme currently reports on.
DEFAULT_COHORT = "aurora"
DEFAULT_CUTOFF = date(2025, 10, 20)
# The dense pilot cohort at its last progress stage.
DEFAULT_DENSE_COHORT = "piloto_m2"
# Planned number of sessions and assignments of a cohort.
PLANNED_SESSIONS = 10
PLANNED_ASSIGNMENTS = 10


def cut(log: DataFrame, cutoff: date | None) -> DataFrame:
    """The log restricted to rows strictly before the cutoff date, if any."""
    return log if cutoff is None else log.where(X.before_cutoff("timestamp", cutoff))


def monitoring_for_cohort(spark: SparkSession, roster: DataFrame, sessions: DataFrame,
                          assignments: DataFrame, cohort: str,
                          planned: tuple[int, int] | None = None) -> DataFrame:
    """One cohort's monitoring table, without the cohort column."""
    planned_frame = None
    if planned is not None:
        planned_frame = literal_rows(spark, [(cohort, planned[0], planned[1])],
                                     [("cohorte", "string"), ("n_sesiones", "int"),
                                      ("n_trabajos", "int")])
    own = F.col("cohorte") == cohort
    return M.build_monitoring(roster, sessions.where(own), assignments.where(own),
                              M.cohort_frame(spark, [cohort]), planned_frame).drop("cohorte")


def monitoring_table(spark: SparkSession, base_dir: str, cohort: str = DEFAULT_COHORT,
                     cutoff: date | None = None) -> DataFrame:
    """Flagship: one row per roster student of a cohort, totals inferred."""
    roster = T.read_roster(spark, base_dir)
    sessions = cut(T.read_sessions(spark, base_dir), cutoff)
    assignments = cut(T.read_assignments(spark, base_dir), cutoff)
    return monitoring_for_cohort(spark, roster, sessions, assignments, cohort)


def monitoring_table_cutoff(spark: SparkSession, base_dir: str, cohort: str = DEFAULT_COHORT,
                            cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """The flagship table as of a cutoff date, totals inferred after the cut."""
    return monitoring_table(spark, base_dir, cohort, cutoff)


def monitoring_table_planned(spark: SparkSession, base_dir: str, cohort: str = DEFAULT_COHORT,
                             cutoff: date | None = DEFAULT_CUTOFF,
                             n_sessions: int = PLANNED_SESSIONS,
                             n_assignments: int = PLANNED_ASSIGNMENTS) -> DataFrame:
    """Wide table with explicit totals: one column per session and assignment."""
    roster = T.read_roster(spark, base_dir)
    sessions = cut(T.read_sessions(spark, base_dir), cutoff)
    assignments = cut(T.read_assignments(spark, base_dir), cutoff)
    table = monitoring_for_cohort(spark, roster, sessions, assignments, cohort,
                                  (n_sessions, n_assignments))
    return M.widen(table, n_sessions, n_assignments)


def sparse_logs(spark: SparkSession, base_dir: str, cohorts: DataFrame, cutoff: date | None = None
                ) -> tuple[DataFrame, DataFrame]:
    """Both sparse logs of the cohorts, up to the cutoff."""
    return tuple(T.in_cohorts(cut(log, cutoff), cohorts) for log in
                 (T.read_sessions(spark, base_dir), T.read_assignments(spark, base_dir)))


def monitoring_table_cohorts(spark: SparkSession, base_dir: str,
                             cutoff: date | None = None, keep_totals: bool = False
                             ) -> DataFrame:
    """The monitoring table of every sparse cohort, each with its own totals.

    The cohort list comes from the calendar, so a cohort with no events still
    gets a row per student (zero totals, default cells).
    """
    cohorts = T.listed_cohorts(spark, base_dir, SPARSE)
    return M.build_monitoring(T.read_roster(spark, base_dir), *sparse_logs(spark, base_dir, cohorts, cutoff),
                              cohorts, keep_totals=keep_totals)


def monitoring_table_cohorts_planned(spark: SparkSession, base_dir: str,
                                     cutoff: date | None = None) -> DataFrame:
    """Every sparse cohort's monitoring table with its planned totals from the calendar.

    Item arrays have the calendar's ``n_sesiones`` and ``n_trabajos``
    entries whatever ordinals the logs hold, so items not yet held count as
    pending and stray ordinals only add to the row counts.
    """
    cohorts = T.listed_cohorts(spark, base_dir, SPARSE)
    planned = T.read_cohorts(spark, base_dir).select("cohorte", "n_sesiones", "n_trabajos")
    return M.build_monitoring(T.read_roster(spark, base_dir), *sparse_logs(spark, base_dir, cohorts, cutoff),
                              cohorts, planned)


def monitoring_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five rows of the flagship table with the lowest ids (a top-k, not a sort)."""
    return monitoring_table(spark, base_dir).orderBy("id").limit(5)


def session_cells(spark: SparkSession, base_dir: str, cohort: str = DEFAULT_COHORT
                  ) -> DataFrame:
    """Long session grid of one cohort: status and row count of every cell."""
    roster = T.read_roster(spark, base_dir)
    sessions = T.read_sessions(spark, base_dir).where(F.col("cohorte") == cohort)
    cells = C.session_cell_stats(sessions)
    totals = sessions.groupBy("cohorte").agg(F.max(C.SESSION_ITEM).alias("n"))
    totals = M.cohort_frame(spark, [cohort]).join(totals, "cohorte", "left").select(
        "cohorte", F.coalesce("n", F.lit(0)).alias("n"))
    grid = M.item_grid(spark, roster, cells, C.SESSION_ITEM, cohort, totals, "n")
    return grid.select(
        "id", C.SESSION_ITEM,
        F.coalesce(F.col("primera.tipo_asistencia"), F.lit(X.ABSENT)).alias("estado"),
        F.coalesce("n_filas", F.lit(0)).alias("n_filas"))


def assignment_cells(spark: SparkSession, base_dir: str, cohort: str = DEFAULT_COHORT
                     ) -> DataFrame:
    """Long assignment grid of one cohort: 1 when any delivery row exists."""
    roster = T.read_roster(spark, base_dir)
    assignments = T.read_assignments(spark, base_dir).where(F.col("cohorte") == cohort)
    cells = C.assignment_cell_stats(assignments)
    totals = assignments.groupBy("cohorte").agg(F.max(C.ASSIGNMENT_ITEM).alias("m"))
    totals = M.cohort_frame(spark, [cohort]).join(totals, "cohorte", "left").select(
        "cohorte", F.coalesce("m", F.lit(0)).alias("m"))
    grid = M.item_grid(spark, roster, cells, C.ASSIGNMENT_ITEM, cohort, totals, "m")
    return grid.select(
        "id", C.ASSIGNMENT_ITEM,
        F.when(F.col("n_filas") > 0, 1).otherwise(0).cast("tinyint").alias("entregado"),
        F.coalesce("n_filas", F.lit(0)).alias("n_filas"))


def activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort and student with any event: counts, percentages, activity bounds."""
    return M.activity_summary(spark, T.read_sessions(spark, base_dir),
                              T.read_assignments(spark, base_dir))


def infer_item_totals(spark: SparkSession, base_dir: str, cutoff: date = DEFAULT_CUTOFF
                      ) -> DataFrame:
    """Inferred session and assignment totals per cohort, without and with a cutoff.

    Each log is scanned once: the plain and the cut-off maxima are two
    aggregates of the same pass.
    """
    cohorts = T.read_cohorts(spark, base_dir).select("cohorte")

    def maxima(log: DataFrame, item: str, prefix: str) -> DataFrame:
        before = X.before_cutoff("timestamp", cutoff)
        return log.groupBy("cohorte").agg(
            F.max(item).alias(f"{prefix}_todo"),
            F.max(F.when(before, F.col(item))).alias(f"{prefix}_corte"))

    s = maxima(T.read_sessions(spark, base_dir), C.SESSION_ITEM, "s")
    a = maxima(T.read_assignments(spark, base_dir), C.ASSIGNMENT_ITEM, "a")
    joined = cohorts.join(s, "cohorte", "left").join(a, "cohorte", "left")
    variants = F.array(
        F.struct(F.lit(None).cast("date").alias("corte"),
                 F.col("s_todo").alias("n_s"), F.col("a_todo").alias("n_a")),
        F.struct(F.lit(cutoff).cast("date").alias("corte"),
                 F.col("s_corte").alias("n_s"), F.col("a_corte").alias("n_a")))
    return joined.select("cohorte", F.inline(variants)).select(
        "cohorte", "corte",
        F.coalesce("n_s", F.lit(0)).cast("int").alias("n_sesiones_inferido"),
        F.coalesce("n_a", F.lit(0)).cast("int").alias("n_trabajos_inferido"))


def cohort_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sparse cohort: table rows and mean percentages of active students."""
    table = monitoring_table_cohorts(spark, base_dir)
    return table.groupBy("cohorte").agg(
        F.count(F.lit(1)).alias("filas"),
        F.avg("pct_asistencia").alias("asistencia_media"),
        F.avg("pct_entrega").alias("entrega_media"))


def first_session_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.first_session_events(T.read_sessions(spark, base_dir))


def first_assignment_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.first_assignment_events(T.read_assignments(spark, base_dir))


def dense_logs(spark: SparkSession, base_dir: str, cohort: str
               ) -> tuple[DataFrame, DataFrame]:
    sessions = T.read_dense_sessions(spark, base_dir).where(F.col("cohorte") == cohort)
    assignments = T.read_dense_assignments(spark, base_dir).where(F.col("cohorte") == cohort)
    return sessions, assignments


def positive_events(sessions: DataFrame, assignments: DataFrame
                    ) -> tuple[DataFrame, DataFrame]:
    """Turn dense logs sparse: drop absences and non-deliveries (nulls too)."""
    status = F.col("tipo_asistencia")
    return (sessions.where(status.isNotNull() & (status != X.ABSENT)),
            assignments.where(F.col("entregado")))


def monitoring_table_dense_unfiltered(spark: SparkSession, base_dir: str,
                                      cohort: str = DEFAULT_DENSE_COHORT) -> DataFrame:
    """Dense legacy logs fed unchanged to the current builder.

    Absence rows then count as attended rows and any assignment row marks
    its cell delivered; this reproduces what the builder does when given a
    legacy export by mistake, for comparison with the filtered pilot table.
    """
    roster = T.read_roster(spark, base_dir)
    sessions, assignments = dense_logs(spark, base_dir, cohort)
    return monitoring_for_cohort(spark, roster, sessions, assignments, cohort)


def pilot_monitoring_table(spark: SparkSession, base_dir: str,
                           cohort: str = DEFAULT_DENSE_COHORT) -> DataFrame:
    """Current monitoring table of a dense pilot cohort after turning its logs sparse."""
    roster = T.read_roster(spark, base_dir)
    sessions, assignments = positive_events(*dense_logs(spark, base_dir, cohort))
    return monitoring_for_cohort(spark, roster, sessions, assignments, cohort)
