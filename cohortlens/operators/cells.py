"""Cell-level aggregation of the event logs.

A *cell* is one cohort, student and item ordinal. Every monitoring output is
derived from one aggregation of each log to cells: the raw log is shuffled
once, with a map-side partial aggregate, so a student who replays the same
session thousands of times adds one row per map task to the shuffle, not
thousands. Everything downstream (per-student summaries, item grids,
inferred totals) works on cells, whose number is bounded by students x items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.expressions import (ABSENT, LIVE, RECORDING, first_row_key,
                                              is_attended)

SESSION_ITEM = "sesion_num"
ASSIGNMENT_ITEM = "trabajo_num"


def session_cell_stats(sessions: DataFrame) -> DataFrame:
    """One row per ``(cohorte, estudiante_id, sesion_num)``, null keys included.

    Columns: ``n_filas`` (rows), ``n_en_vivo`` / ``n_grabacion`` (rows whose
    status is exactly live / recording), ``ts_min`` / ``ts_max`` (non-null
    time bounds) and ``primera``, the cell's first row as a struct
    ``(ts_nulo, ts, evento_id, tipo_asistencia)``.
    """
    status = F.col("tipo_asistencia")
    return sessions.groupBy("cohorte", "estudiante_id", SESSION_ITEM).agg(
        F.count(F.lit(1)).alias("n_filas"),
        F.count_if(status == LIVE).alias("n_en_vivo"),
        F.count_if(status == RECORDING).alias("n_grabacion"),
        F.min("timestamp").alias("ts_min"),
        F.max("timestamp").alias("ts_max"),
        F.min(first_row_key("timestamp", "evento_id", "tipo_asistencia")).alias("primera"),
    )


def assignment_cell_stats(assignments: DataFrame) -> DataFrame:
    """One row per ``(cohorte, estudiante_id, trabajo_num)``, null keys included.

    Columns: ``n_filas``, ``n_entregado`` (rows with ``entregado`` true),
    ``ts_min``, ``ts_max`` and ``primera`` ``(ts_nulo, ts, evento_id, entregado)``.
    """
    return assignments.groupBy("cohorte", "estudiante_id", ASSIGNMENT_ITEM).agg(
        F.count(F.lit(1)).alias("n_filas"),
        F.count_if(F.col("entregado")).alias("n_entregado"),
        F.min("timestamp").alias("ts_min"),
        F.max("timestamp").alias("ts_max"),
        F.min(first_row_key("timestamp", "evento_id", "entregado")).alias("primera"),
    )


def first_session_events(sessions: DataFrame) -> DataFrame:
    """Clean session log: the first event of each cell and the cell's row count."""
    cells = session_cell_stats(sessions.where(
        F.col("estudiante_id").isNotNull() & F.col(SESSION_ITEM).isNotNull()))
    return cells.select(
        "cohorte", "estudiante_id", SESSION_ITEM,
        F.col("primera.evento_id").alias("evento_id"),
        F.col("primera.tipo_asistencia").alias("tipo_asistencia"),
        F.col("primera.ts").alias("timestamp"),
        "n_filas")


def first_assignment_events(assignments: DataFrame) -> DataFrame:
    """Clean assignment log: the first event of each cell and the cell's row count."""
    cells = assignment_cell_stats(assignments.where(
        F.col("estudiante_id").isNotNull() & F.col(ASSIGNMENT_ITEM).isNotNull()))
    return cells.select(
        "cohorte", "estudiante_id", ASSIGNMENT_ITEM,
        F.col("primera.evento_id").alias("evento_id"),
        F.col("primera.entregado").alias("entregado"),
        F.col("primera.ts").alias("timestamp"),
        "n_filas")


def inferred_totals(sessions: DataFrame, assignments: DataFrame) -> DataFrame:
    """Highest non-null ordinal per cohort in each log (rows of any student).

    Columns ``cohorte, n_sesiones, n_trabajos``; one row per cohort present
    in either log, 0 for a log without ordinals. Takes the logs themselves,
    of which it reads two columns, or their cells.
    """
    none = F.lit(None).cast("int")
    items = sessions.select("cohorte", F.col(SESSION_ITEM).alias("s"), none.alias("t")).unionByName(
        assignments.select("cohorte", none.alias("s"), F.col(ASSIGNMENT_ITEM).alias("t")))
    return items.groupBy("cohorte").agg(
        F.coalesce(F.max("s"), F.lit(0)).alias("n_sesiones"),
        F.coalesce(F.max("t"), F.lit(0)).alias("n_trabajos"))


def session_student_stats(session_cells: DataFrame) -> DataFrame:
    """Per ``(cohorte, id)``: session counts, time bounds and first statuses.

    ``celdas_sesion`` maps each ordinal >= 1 to the first row's status
    (absent when that status is null) and ``atendidas`` lists, ascending,
    the ordinals whose first status is attended; both are bounded by the
    number of distinct ordinals of the student, not by the number of rows.
    """
    status = F.coalesce(F.col("primera.tipo_asistencia"), F.lit(ABSENT))
    item = F.col(SESSION_ITEM)
    entry = F.when(item >= 1, F.struct(item, status))
    attended = F.when((item >= 1) & is_attended(status), item)
    return (session_cells.where(F.col("estudiante_id").isNotNull())
            .groupBy("cohorte", F.col("estudiante_id").alias("id")).agg(
                F.sum("n_filas").alias("sesiones_asistidas"),
                F.sum("n_en_vivo").alias("sesiones_en_vivo"),
                F.sum("n_grabacion").alias("sesiones_grabacion"),
                F.min("ts_min").alias("s_primera"),
                F.max("ts_max").alias("s_ultima"),
                F.map_from_entries(F.collect_list(entry)).alias("celdas_sesion"),
                F.array_sort(F.collect_list(attended)).alias("atendidas")))


def assignment_student_stats(assignment_cells: DataFrame) -> DataFrame:
    """Per ``(cohorte, id)``: row count, time bounds and ordinals with a row."""
    entry = F.when(F.col(ASSIGNMENT_ITEM) >= 1, F.col(ASSIGNMENT_ITEM))
    return (assignment_cells.where(F.col("estudiante_id").isNotNull())
            .groupBy("cohorte", F.col("estudiante_id").alias("id")).agg(
                F.sum("n_filas").alias("trabajos_entregados"),
                F.sum("n_entregado").alias("trabajos_true"),
                F.min("ts_min").alias("t_primera"),
                F.max("ts_max").alias("t_ultima"),
                F.array_sort(F.collect_list(entry)).alias("celdas_trabajo")))
