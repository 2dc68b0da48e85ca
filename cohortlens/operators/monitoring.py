"""The monitoring table: one row per cohort and roster student.

Plan shape, per log: one cell aggregation (map-side combined), one small
per-student aggregation of the cells, then left joins onto the roster. The
grid of students x items is never materialised: item cells are rebuilt per
row from the student's map of first statuses, and roster students without
events get default cells from the same expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import expressions as X
from cohortlens.functions.frames import literal_rows
from cohortlens.operators import cells as C
from cohortlens.session import work_root

# Output columns after the roster's own columns.
ITEM_COLUMNS = ["sesiones", "trabajos"]
SUMMARY_COLUMNS = [
    "primera_actividad", "sesiones_asistidas", "sesiones_en_vivo", "sesiones_grabacion",
    "trabajos_entregados", "pct_asistencia", "pct_entrega", "ultima_actividad",
    "complecion_min", "sesiones_no_vistas", "trabajos_no_avalados",
]
IDENTITY_COLUMNS = ["id", "name", "username", "email"]


def roster_columns(roster: DataFrame) -> list[str]:
    """Roster columns carried into the table: identity first, intake answers dropped."""
    rest = [c for c in roster.columns
            if c not in IDENTITY_COLUMNS and not c.startswith("pregunta")]
    return IDENTITY_COLUMNS + rest


def cohort_frame(spark, labels: list[str]) -> DataFrame:
    """Cohort labels that a caller names, as a table."""
    return literal_rows(spark, [(label,) for label in labels], [("cohorte", "string")])


def roster_by_cohort(roster: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Each roster row once per cohort, without a join.

    The cohorts are one array, found by a subquery when the query runs; so the
    roster scan stays narrow and needs no shuffle.
    """
    labels = cohorts.select(F.array_sort(F.collect_set("cohorte"))).scalar()
    return roster.select(F.explode(labels).alias("cohorte"), *roster.columns)


def totals_for(cohorts: DataFrame, found: DataFrame) -> DataFrame:
    """``(cohorte, n_sesiones, n_trabajos)`` for each cohort, 0 where ``found`` has no row.

    One row per cohort: bounded, so it can be broadcast to the roster side.
    """
    return cohorts.select("cohorte").join(
        found.select("cohorte", "n_sesiones", "n_trabajos"), "cohorte", "left").select(
        "cohorte",
        F.coalesce("n_sesiones", F.lit(0)).alias("n_sesiones"),
        F.coalesce("n_trabajos", F.lit(0)).alias("n_trabajos"))


def inferred_rows(sessions: DataFrame, assignments: DataFrame) -> DataFrame:
    """The inferred totals of the given rows, one row per cohort, checkpointed.

    The table needs its totals in three places. As a plan they would read
    both logs again for each.
    """
    work_root(sessions.sparkSession)
    return C.inferred_totals(sessions, assignments).coalesce(1).checkpoint()


def build_monitoring(roster: DataFrame, sessions: DataFrame, assignments: DataFrame,
                     cohorts: DataFrame, planned: DataFrame | None = None,
                     keep_totals: bool = False) -> DataFrame:
    """Monitoring rows for every roster student in every one of the ``cohorts``.

    ``sessions`` and ``assignments`` are the logs to count, already cut off.
    Rows of other cohorts don't reach the output; leaving them out beforehand
    saves their aggregation. Totals are inferred per cohort unless
    ``planned`` gives them. With ``keep_totals`` the columns ``n_sesiones``
    and ``n_trabajos`` stay in the output.
    """
    if planned is None:
        planned = inferred_rows(sessions, assignments)
    return monitoring_from_cells(roster, C.session_cell_stats(sessions),
                                 C.assignment_cell_stats(assignments), cohorts, planned,
                                 keep_totals)


def monitoring_from_cells(roster: DataFrame, s_cells: DataFrame, a_cells: DataFrame,
                          cohorts: DataFrame, totals: DataFrame,
                          keep_totals: bool = False) -> DataFrame:
    """Monitoring rows from the cohorts' cells (see :mod:`cohortlens.operators.cells`) and totals.

    Cells may come from a batch aggregation or from a stream's kept table.
    """
    totals = totals_for(cohorts, totals).select(
        "cohorte", "n_sesiones", "n_trabajos",
        X.item_names(X.item_range("n_sesiones"), X.SESSION_PREFIX).alias("_todas_s"),
        X.item_names(X.item_range("n_trabajos"), X.ASSIGNMENT_PREFIX).alias("_todas_t"))
    people = roster_columns(roster)
    keys = ["cohorte", "id"]
    joined = (roster_by_cohort(roster.select(*people), cohorts)
              .join(C.session_student_stats(s_cells), keys, "left")
              .join(C.assignment_student_stats(a_cells), keys, "left")
              .join(F.broadcast(totals), "cohorte"))
    return monitoring_projection(with_items(joined), people, keep_totals)


def with_items(joined: DataFrame) -> DataFrame:
    """Add each student's item cells, pending names and counts of attended and delivered items.

    This comes after the joins: they sort their rows in memory, where a
    student's ordinals are several times smaller than the texts made of them.
    The texts of students without rows are made once per cohort.
    """
    n_s, n_t = F.col("n_sesiones"), F.col("n_trabajos")
    attended, delivered = F.col("atendidas"), F.col("celdas_trabajo")

    def pending(total: Column, done: Column, prefix: str, every: str) -> Column:
        return F.when(done.isNull(), F.col(every)).otherwise(
            X.item_names(F.array_except(X.item_range(total), done), prefix))
    listed = joined.withColumns({
        "_sesiones": F.when(attended.isNull(), F.array_repeat(F.lit(X.ABSENT), n_s)).otherwise(
            X.session_cells_array("celdas_sesion", n_s)),
        "_trabajos": F.when(delivered.isNull(), F.array_repeat(F.lit(0).cast("tinyint"), n_t)).otherwise(
            X.assignment_cells_array(delivered, n_t)),
        "_no_vistas": pending(n_s, attended, X.SESSION_PREFIX, "_todas_s"),
        "_no_avalados": pending(n_t, delivered, X.ASSIGNMENT_PREFIX, "_todas_t")})
    return listed.withColumns({"_n_atendidas": n_s - F.size("_no_vistas"),
                               "_n_entregados": n_t - F.size("_no_avalados")})


def monitoring_projection(joined: DataFrame, people: list[str], keep_totals: bool = False
                          ) -> DataFrame:
    """Final projection: percentages, activity bounds and score.

    The score comes from the attended and delivered counts.
    """
    n_s, n_t = F.col("n_sesiones"), F.col("n_trabajos")
    attendance = F.when(n_s > 0, F.col("_n_atendidas") / n_s.cast("double")).otherwise(F.lit(0.0))
    delivery = F.when(n_t > 0, F.col("_n_entregados") / n_t.cast("double")).otherwise(F.lit(0.0))
    score = (F.least(attendance, F.lit(1.0)) * X.ATTENDANCE_WEIGHT
             + F.least(delivery, F.lit(1.0)) * X.DELIVERY_WEIGHT
             + F.col("encuesta_inicial") * X.SURVEY_WEIGHT
             + F.col("encuesta_final") * X.SURVEY_WEIGHT)
    return joined.select(
        "cohorte", *people, F.col("_sesiones").alias("sesiones"), F.col("_trabajos").alias("trabajos"),
        F.least("s_primera", "t_primera").alias("primera_actividad"),
        "sesiones_asistidas", "sesiones_en_vivo", "sesiones_grabacion",
        "trabajos_entregados",
        X.percent_half_up("sesiones_asistidas", n_s).alias("pct_asistencia"),
        X.percent_half_up("trabajos_entregados", n_t).alias("pct_entrega"),
        F.greatest("s_ultima", "t_ultima").alias("ultima_actividad"),
        score.alias("complecion_min"),
        F.col("_no_vistas").alias("sesiones_no_vistas"),
        F.col("_no_avalados").alias("trabajos_no_avalados"),
        *([n_s, n_t] if keep_totals else []))


def monitoring_columns(roster: DataFrame) -> list[str]:
    return roster_columns(roster) + ITEM_COLUMNS + SUMMARY_COLUMNS


def widen(table: DataFrame, n_sessions: int, n_assignments: int) -> DataFrame:
    """Replace the item arrays by one column per item, ``sesion_i`` and ``trabajo_j``.

    The widths are fixed numbers (planned totals), so the schema is known
    before the plan runs.
    """
    cols = []
    for c in table.columns:
        if c == "sesiones":
            cols += [F.get("sesiones", i - 1).alias(f"{X.SESSION_PREFIX}{i}")
                     for i in range(1, n_sessions + 1)]
        elif c == "trabajos":
            cols += [F.get("trabajos", j - 1).alias(f"{X.ASSIGNMENT_PREFIX}{j}")
                     for j in range(1, n_assignments + 1)]
        else:
            cols.append(F.col(f"`{c}`"))
    return table.select(*cols)


def activity_summary(spark, sessions: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per cohort and student with any logged row: counts, percentages, bounds.

    Totals are the highest ordinals of each cohort's rows. Students need not
    be on a roster. Session fields are null for a student without session
    rows, assignment fields likewise.
    """
    s_cells = C.session_cell_stats(sessions)
    a_cells = C.assignment_cell_stats(assignments)
    # one row per cohort label found in the logs
    totals = F.broadcast(C.inferred_totals(sessions, assignments))
    s = C.session_student_stats(s_cells).drop("celdas_sesion")
    a = C.assignment_student_stats(a_cells).drop("celdas_trabajo", "trabajos_true")
    per_student = s.join(a, ["cohorte", "id"], "full")
    n_s, n_t = F.col("n_sesiones"), F.col("n_trabajos")
    return per_student.join(totals, "cohorte", "left").select(
        "cohorte", F.col("id").alias("estudiante_id"),
        "sesiones_asistidas", "sesiones_en_vivo", "sesiones_grabacion",
        "trabajos_entregados",
        X.percent_half_up("sesiones_asistidas", n_s).alias("pct_asistencia"),
        X.percent_half_up("trabajos_entregados", n_t).alias("pct_entrega"),
        F.least("s_primera", "t_primera").alias("primera_actividad"),
        F.greatest("s_ultima", "t_ultima").alias("ultima_actividad"))


def item_grid(spark, roster: DataFrame, cell_stats: DataFrame, item_col: str,
              label: str, totals: DataFrame, total_col: str) -> DataFrame:
    """Long grid: every roster id and item 1..total of one cohort, with its cell.

    ``totals`` holds the cohort's total in ``total_col``; the roster is
    tagged with the cohort, joined to that one-row frame on it (a broadcast
    equi-join) and exploded over the item range, so no cross join is planned.
    Cells outside the range, and cells of students not on the roster, find
    no grid row.
    """
    grid = (roster.select(F.lit(label).alias("cohorte"), "id")
            .join(F.broadcast(totals.select("cohorte", total_col)), "cohorte")
            .select("cohorte", "id", F.explode(X.item_range(total_col)).alias(item_col)))
    cells = cell_stats.where(F.col("estudiante_id").isNotNull()).withColumnRenamed(
        "estudiante_id", "id")
    return grid.join(cells, ["cohorte", "id", item_col], "left")
