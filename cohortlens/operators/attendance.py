"""Attended-session cells over the planned calendar.

Several reports ask, per cohort and roster student, which planned sessions
were attended (the cell's first row is exactly live or recording). They all
start from the cell aggregation of the log, so the raw log is shuffled once
and a student's replays collapse on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlens.functions import expressions as X
from cohortlens.operators import cells as C


def planned_items(cohorts: DataFrame, total_col: str, item_col: str) -> DataFrame:
    """``(cohorte, item)`` for items 1..total of every calendar row given."""
    return cohorts.select("cohorte", F.explode(X.item_range(total_col)).alias(item_col))


def roster_ids(roster: DataFrame) -> DataFrame:
    return roster.select(F.col("id").alias("estudiante_id"))


def attended_session_cells(sessions: DataFrame, roster: DataFrame, cohorts: DataFrame
                           ) -> DataFrame:
    """``(cohorte, id, sesion_num, estado)`` for roster students' cells within 1..n_sesiones.

    ``cohorts`` carries ``cohorte, n_sesiones`` (a small calendar, broadcast).
    ``estado`` is the first row's status; only cells whose status is exactly
    live or recording are kept.
    """
    cells = C.session_cell_stats(sessions.where(F.col("estudiante_id").isNotNull()))
    cells = cells.join(F.broadcast(cohorts.select("cohorte", "n_sesiones")), "cohorte")
    cells = cells.where((F.col(C.SESSION_ITEM) >= 1)
                        & (F.col(C.SESSION_ITEM) <= F.col("n_sesiones")))
    cells = cells.join(roster_ids(roster), "estudiante_id", "left_semi")
    return (cells.select("cohorte", F.col("estudiante_id").alias("id"), C.SESSION_ITEM,
                         F.col("primera.tipo_asistencia").alias("estado"))
            .where(X.is_attended(F.col("estado"))))


def delivered_assignment_cells(assignments: DataFrame, roster: DataFrame, cohorts: DataFrame
                               ) -> DataFrame:
    """``(cohorte, id, trabajo_num)`` for roster students' cells with any row, within 1..n_trabajos."""
    cells = (assignments.where(F.col("estudiante_id").isNotNull())
             .select("cohorte", "estudiante_id", C.ASSIGNMENT_ITEM).distinct())
    cells = cells.join(F.broadcast(cohorts.select("cohorte", "n_trabajos")), "cohorte")
    cells = cells.where((F.col(C.ASSIGNMENT_ITEM) >= 1)
                        & (F.col(C.ASSIGNMENT_ITEM) <= F.col("n_trabajos")))
    cells = cells.join(roster_ids(roster), "estudiante_id", "left_semi")
    return cells.select("cohorte", F.col("estudiante_id").alias("id"), C.ASSIGNMENT_ITEM)


def streaks(attended: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Per ``(cohorte, id)`` with attended cells: longest run and the run ending at session N.

    Gaps and islands: within a student, ``sesion_num - rank`` is constant
    along a run of consecutive ordinals. The window is per student over at
    most N cells, so no group grows with the raw log.
    """
    w = Window.partitionBy("cohorte", "id").orderBy(C.SESSION_ITEM)
    islands = attended.withColumn(
        "isla", F.col(C.SESSION_ITEM) - F.row_number().over(w))
    runs = islands.groupBy("cohorte", "id", "isla").agg(
        F.count(F.lit(1)).alias("largo"), F.max(C.SESSION_ITEM).alias("fin"))
    runs = runs.join(F.broadcast(cohorts.select("cohorte", "n_sesiones")), "cohorte")
    return runs.groupBy("cohorte", "id").agg(
        F.max("largo").cast("int").alias("racha_max"),
        F.max(F.when(F.col("fin") == F.col("n_sesiones"), F.col("largo"))).cast("int")
        .alias("racha_final"))
