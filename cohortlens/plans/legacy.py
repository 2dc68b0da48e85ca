"""Jobs over the legacy dense logs (one row per pilot student and item).

The legacy monitoring rules differ from the current ones: attended rows
exclude absences, deliveries count ``entregado`` true, denominators are the
number of distinct ordinals observed in the cohort's log, activity bounds
include absence rows, and there is no score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import expressions as X
from cohortlens.functions.expressions import first_row_key
from cohortlens.operators import cells as C
from cohortlens.operators.monitoring import cohort_frame, roster_by_cohort
from cohortlens.plans.monitoring import DEFAULT_DENSE_COHORT, positive_events
from cohortlens.sources import outputs
from cohortlens.sources import tables as T
from cohortlens.sources.schemas import DENSE, SPARSE


def _dense(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return T.read_dense_sessions(spark, base_dir), T.read_dense_assignments(spark, base_dir)


def legacy_item_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dense cohort and item kind: the distinct observed ordinals and their number."""
    sessions, assignments = _dense(spark, base_dir)

    def items(log: DataFrame, item: str, kind: str) -> DataFrame:
        distinct = log.select("cohorte", item).distinct()
        return distinct.groupBy("cohorte").agg(
            F.array_sort(F.collect_list(item)).alias("items")).select(
            "cohorte", F.lit(kind).alias("tipo_item"), "items",
            F.size("items").alias("n_items"))
    return (items(sessions, C.SESSION_ITEM, "sesion")
            .unionByName(items(assignments, C.ASSIGNMENT_ITEM, "trabajo")))


def _legacy_cells(sessions: DataFrame, assignments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cell aggregates of both dense logs with the legacy counters.

    They are stored, as ordinals, counts and details all follow from them; so
    each log is read once.
    """
    status = F.col("tipo_asistencia")
    s = sessions.groupBy("cohorte", "estudiante_id", C.SESSION_ITEM).agg(
        F.count_if(status.isNotNull() & (status != X.ABSENT)).alias("asistidas"),
        F.count_if(status == X.LIVE).alias("en_vivo"),
        F.count_if(status == X.RECORDING).alias("grabacion"),
        F.min("timestamp").alias("ts_min"), F.max("timestamp").alias("ts_max"),
        F.min(first_row_key("timestamp", "evento_id", "tipo_asistencia")).alias("primera"))
    t = assignments.groupBy("cohorte", "estudiante_id", C.ASSIGNMENT_ITEM).agg(
        F.count_if(F.col("entregado")).alias("entregados"),
        F.min("timestamp").alias("ts_min"), F.max("timestamp").alias("ts_max"),
        F.min(first_row_key("timestamp", "evento_id", "entregado")).alias("primera"))
    return outputs.stored(s, "celdas-densas-sesion"), outputs.stored(t, "celdas-densas-trabajo")


def _observed_items(s_cells: DataFrame, t_cells: DataFrame) -> DataFrame:
    """Per cohort, the ordinals of its logs in order (``s_items, t_items``); one row per cohort."""
    def items(cells: DataFrame, item: str, name: str) -> DataFrame:
        return cells.groupBy("cohorte").agg(F.array_sort(F.collect_set(item)).alias(name))
    none = F.array().cast("array<int>")
    return items(s_cells, C.SESSION_ITEM, "s_items").join(
        items(t_cells, C.ASSIGNMENT_ITEM, "t_items"), "cohorte", "full").select(
        "cohorte", F.coalesce("s_items", none).alias("s_items"), F.coalesce("t_items", none).alias("t_items"))


def _legacy_summary(s_cells: DataFrame, t_cells: DataFrame, with_detail: bool) -> DataFrame:
    """Per (cohorte, id) legacy counts and time bounds from cells; detail arrays on request."""
    def per_student(cells: DataFrame, item: str, counters: list, payload: str, detail: str):
        aggs = [F.sum(c).alias(c) for c in counters] + [
            F.min("ts_min").alias(f"{detail}_min"), F.max("ts_max").alias(f"{detail}_max")]
        if with_detail:
            entry = F.when(F.col(item).isNotNull(), F.struct(
                F.col(item).alias(item), F.col(f"primera.{payload}").alias(payload),
                F.col("primera.ts").alias("timestamp")))
            aggs.append(F.collect_list(entry).alias(detail))
        return (cells.where(F.col("estudiante_id").isNotNull())
                .groupBy("cohorte", F.col("estudiante_id").alias("id")).agg(*aggs))

    s = per_student(s_cells, C.SESSION_ITEM, ["asistidas", "en_vivo", "grabacion"],
                    "tipo_asistencia", "sesion_detalle")
    t = per_student(t_cells, C.ASSIGNMENT_ITEM, ["entregados"], "entregado", "trabajo_detalle")
    return s.join(t, ["cohorte", "id"], "full")


def _summary_columns() -> list:
    """The legacy summaries; percentages are of the ordinals observed in the cohort's log."""
    return [
        F.col("asistidas").alias("sesiones_asistidas"),
        F.col("en_vivo").alias("sesiones_en_vivo"),
        F.col("grabacion").alias("sesiones_grabacion"),
        F.col("entregados").alias("trabajos_entregados"),
        X.percent_half_up("asistidas", F.size("s_items")).alias("pct_asistencia"),
        X.percent_half_up("entregados", F.size("t_items")).alias("pct_entrega"),
        F.least("sesion_detalle_min", "trabajo_detalle_min").alias("primera_actividad"),
        F.greatest("sesion_detalle_max", "trabajo_detalle_max").alias("ultima_actividad"),
    ]


def legacy_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Absence-aware activity summaries for every dense cohort and student."""
    cells = _legacy_cells(*_dense(spark, base_dir))
    return _legacy_summary(*cells, with_detail=False).join(
        F.broadcast(_observed_items(*cells)), "cohorte").select(
        "cohorte", F.col("id").alias("estudiante_id"), *_summary_columns())


def legacy_detail_table(roster: DataFrame, sessions: DataFrame, assignments: DataFrame,
                        cohorts: DataFrame) -> DataFrame:
    """Legacy monitoring rows: roster columns, per-item detail arrays, legacy summaries.

    Every roster student gets a row for each of the ``cohorts``. Detail
    arrays list every ordinal observed in the cohort's log, ascending, with
    nulls for items the student has no row for.
    """
    cells = _legacy_cells(sessions, assignments)
    none = F.array().cast("array<int>")
    rows = (roster_by_cohort(roster, cohorts)
            .join(F.broadcast(_observed_items(*cells)), "cohorte", "left")
            .withColumns({name: F.coalesce(name, none) for name in ("s_items", "t_items")})
            .join(_legacy_summary(*cells, with_detail=True), ["cohorte", "id"], "left"))

    def detail(items_col: str, detail_col: str, item: str, payload: str, payload_type: str):
        lookup = F.map_from_entries(F.transform(
            F.col(detail_col),
            lambda e: F.struct(e[item], F.struct(e[payload].alias(payload),
                                                 e["timestamp"].alias("timestamp")))))
        return F.transform(
            F.col(items_col),
            lambda i: F.struct(
                i.alias(item),
                lookup[i][payload].cast(payload_type).alias(payload),
                lookup[i]["timestamp"].alias("timestamp")))

    return rows.select(
        "cohorte", *roster.columns,
        detail("s_items", "sesion_detalle", C.SESSION_ITEM, "tipo_asistencia", "string")
        .alias("sesion_detalle"),
        detail("t_items", "trabajo_detalle", C.ASSIGNMENT_ITEM, "entregado", "boolean")
        .alias("trabajo_detalle"),
        *_summary_columns())


def legacy_monitoring_detail(spark: SparkSession, base_dir: str,
                             cohort: str = DEFAULT_DENSE_COHORT) -> DataFrame:
    """Legacy monitoring table of one dense cohort."""
    own = F.col("cohorte") == cohort
    logs = (log.where(own) for log in _dense(spark, base_dir))
    return legacy_detail_table(T.read_roster(spark, base_dir), *logs,
                               cohort_frame(spark, [cohort])).drop("cohorte")


def cohort_log_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """All cohorts' events in one long table, dense logs reduced to positive events.

    A cohort is kept when it has both a session and an assignment row in its
    own convention's logs (counted before filtering).
    """
    def long(log: DataFrame, kind: str, item: str, convention: str) -> DataFrame:
        is_session = kind == "sesion"
        return log.select(
            "cohorte", F.lit(kind).alias("tipo_item"), "evento_id", "estudiante_id",
            F.col(item).alias("item_num"),
            (F.col("tipo_asistencia") if is_session else F.lit(None).cast("string"))
            .alias("tipo_asistencia"),
            (F.lit(None).cast("boolean") if is_session else F.col("entregado"))
            .alias("entregado"),
            "timestamp", F.lit(convention).alias("_conv"))

    s, t = T.read_sessions(spark, base_dir), T.read_assignments(spark, base_dir)
    ds, dt = _dense(spark, base_dir)
    everything = (long(s, "sesion", C.SESSION_ITEM, SPARSE)
                  .unionByName(long(t, "trabajo", C.ASSIGNMENT_ITEM, SPARSE))
                  .unionByName(long(ds, "sesion", C.SESSION_ITEM, DENSE))
                  .unionByName(long(dt, "trabajo", C.ASSIGNMENT_ITEM, DENSE)))
    complete = everything.groupBy("cohorte", "_conv").agg(
        F.count_if(F.col("tipo_item") == "sesion").alias("_s"),
        F.count_if(F.col("tipo_item") == "trabajo").alias("_t")).where(
        (F.col("_s") > 0) & (F.col("_t") > 0)).select("cohorte", "_conv")
    ps, pt = positive_events(ds, dt)
    kept = (long(s, "sesion", C.SESSION_ITEM, SPARSE)
            .unionByName(long(t, "trabajo", C.ASSIGNMENT_ITEM, SPARSE))
            .unionByName(long(ps, "sesion", C.SESSION_ITEM, DENSE))
            .unionByName(long(pt, "trabajo", C.ASSIGNMENT_ITEM, DENSE)))
    # one row per (cohort, convention) pair: bounded by the number of cohorts
    return kept.join(F.broadcast(complete), ["cohorte", "_conv"], "left_semi").drop("_conv")
