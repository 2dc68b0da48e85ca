"""Programme calendar, expected-participation curve and progress stages.

The programme plans each cohort's sessions evenly between its start and end
dates, maps assignments onto session slots, expects participation to decay
from an initial rate towards a floor scaled by the cohort's engagement
factor ``alpha``, and reports progress at stages covering 20%, 50% and 100%
of the planned items. These jobs compare observed logs against that plan.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as TY

from cohortlens.functions import expressions as X
from cohortlens.operators import attendance as A
from cohortlens.operators import cells as C
from cohortlens.operators.ordering import exact_median
from cohortlens.plans.reports import roster_size
from cohortlens.sources import tables as T
from cohortlens.sources.schemas import DENSE, SPARSE

# The pandas functions below run in Python workers; shipping this module by
# value means executors need no copy of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Expected participation curve: (start rate, end rate) of the decay for
# sessions and for assignments, and its steepness.
SESSION_CURVE = (0.80, 0.27)
ASSIGNMENT_CURVE = (0.60, 0.28)
CURVE_STEEPNESS = 3.0
# Expected participation of the dense cohorts, by ordinal.
LEGACY_SESSION_RATES = [0.80, 0.65, 0.55, 0.45, 0.32, 0.30, 0.30, 0.28]
LEGACY_ASSIGNMENT_RATES = [0.60, 0.40, 0.32, 0.30]
# Progress stages: stage number and the share of the planned items it covers.
STAGES = [(0, 0.2), (1, 0.5), (2, 1.0)]
# Search range of the fitted engagement factor.
ALPHA_RANGE = (0.0, 3.0)

MICROS_PER_HOUR = 3_600_000_000.0
MICROS_PER_DAY = 86_400_000_000.0


def _span_us():
    return F.timestamp_diff("MICROSECOND", F.col("inicio"), F.col("fin"))


def slot_offset_us(slot, n_sessions) -> "F.Column":
    """Offset of session slot ``slot`` (1-based) from the cohort start, in microseconds."""
    return _span_us() * (slot - 1) / F.greatest(n_sessions - 1, F.lit(1))


def window_us(n_sessions) -> "F.Column":
    """Tolerated distance from a slot centre: the jitter, at most half a slot."""
    return F.least(F.col("jitter_dias") * MICROS_PER_DAY,
                   _span_us() / n_sessions / 2)


def assignment_slot(j, n_sessions, n_assignments) -> "F.Column":
    """Session slot of assignment ``j``: spread assignments over the session calendar."""
    return F.floor((j - 1) * (n_sessions - 1) / F.greatest(n_assignments - 1, F.lit(1))) + 1


def planned_calendar(cohorts: DataFrame) -> DataFrame:
    """``(cohorte, tipo_item, item_num, offset_us, w_us, inicio)`` for every planned item."""
    n_s, n_t = F.col("n_sesiones"), F.col("n_trabajos")
    sessions = cohorts.select(
        "cohorte", "inicio", "fin", "jitter_dias", "n_sesiones", "n_trabajos",
        F.lit("sesion").alias("tipo_item"),
        F.explode(X.item_range(n_s)).alias("item_num"))
    assignments = cohorts.select(
        "cohorte", "inicio", "fin", "jitter_dias", "n_sesiones", "n_trabajos",
        F.lit("trabajo").alias("tipo_item"),
        F.explode(X.item_range(n_t)).alias("item_num"))
    items = sessions.unionByName(assignments)
    slot = F.when(F.col("tipo_item") == "sesion", F.col("item_num")).otherwise(
        assignment_slot(F.col("item_num"), n_s, n_t))
    return items.select("cohorte", "tipo_item", "item_num", "inicio",
                        slot_offset_us(slot, n_s).alias("offset_us"),
                        window_us(n_s).alias("w_us"))


def item_windows(cohorts: DataFrame) -> DataFrame:
    """Every planned item's slot centre and tolerated window."""
    cal = planned_calendar(cohorts)
    centre = F.floor("offset_us")
    return cal.select(
        "cohorte", "tipo_item", "item_num",
        F.timestamp_add("MICROSECOND", centre, F.col("inicio")).alias("centro"),
        F.timestamp_add("MICROSECOND", F.floor(centre - F.col("w_us")), F.col("inicio"))
        .alias("ventana_inicio"),
        F.timestamp_add("MICROSECOND", F.floor(centre + F.col("w_us")), F.col("inicio"))
        .alias("ventana_fin"))


def cohort_item_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned calendar: every cohort item's slot centre and tolerated window."""
    return item_windows(T.read_cohorts(spark, base_dir))


def schedule_adherence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged event's offset from its planned slot, labelled early, on time or late.

    The calendar has one row per planned item (bounded by the cohort
    table), so it is broadcast to the log scan: no shuffle of the logs.
    """
    cal = planned_calendar(T.read_cohorts(spark, base_dir))
    s = T.read_sessions(spark, base_dir).select(
        "evento_id", "cohorte", F.lit("sesion").alias("tipo_item"),
        F.col(C.SESSION_ITEM).alias("item_num"), "timestamp")
    t = T.read_assignments(spark, base_dir).select(
        "evento_id", "cohorte", F.lit("trabajo").alias("tipo_item"),
        F.col(C.ASSIGNMENT_ITEM).alias("item_num"), "timestamp")
    events = s.unionByName(t).where(F.col("timestamp").isNotNull())
    joined = events.join(F.broadcast(cal), ["cohorte", "tipo_item", "item_num"])
    since_start = F.timestamp_diff("MICROSECOND", F.col("inicio"), F.col("timestamp"))
    offset_h = (since_start - F.col("offset_us")) / MICROS_PER_HOUR
    w_h = F.col("w_us") / MICROS_PER_HOUR
    return joined.select(
        "evento_id", "cohorte", "tipo_item", "item_num", "timestamp",
        offset_h.alias("desfase_horas"),
        F.when(offset_h < -w_h, F.lit("temprano"))
        .when(offset_h > w_h, F.lit("tarde"))
        .otherwise(F.lit("a_tiempo")).alias("etiqueta"))


def schedule_offset_by_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort and planned item: label counts and the exact median offset."""
    keys = ["cohorte", "tipo_item", "item_num"]
    events = schedule_adherence(spark, base_dir).select(*keys, "desfase_horas", "etiqueta")
    counts = events.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("etiqueta") == "temprano").alias("temprano"),
        F.count_if(F.col("etiqueta") == "a_tiempo").alias("a_tiempo"),
        F.count_if(F.col("etiqueta") == "tarde").alias("tarde"))
    return exact_median(events, counts, keys, "desfase_horas").withColumnRenamed(
        "mediana", "mediana_desfase_horas")


def expected_rate(position, n_items, curve: tuple[float, float], alpha) -> "F.Column":
    """Expected participation of 0-based item ``position`` out of ``n_items``.

    ``round(end + (start - end) * exp(-k * p / (n - 1)), 4)`` (``start`` when
    there is one item), times ``alpha``, clamped to [0, 1].
    """
    start, end = curve
    base = F.when(n_items == 1, F.lit(start)).otherwise(F.round(
        F.lit(end) + F.lit(start - end) * F.exp(
            -CURVE_STEEPNESS * position / (n_items - 1).cast("double")), 4))
    return base, F.least(F.lit(1.0), F.greatest(F.lit(0.0), alpha * base))


def expected_participation(cohorts: DataFrame) -> DataFrame:
    """``cohorte, alpha, tipo_item, item_num, base, esperado`` for every planned item."""
    rows = []
    for kind, total, curve in (("sesion", "n_sesiones", SESSION_CURVE),
                               ("trabajo", "n_trabajos", ASSIGNMENT_CURVE)):
        items = cohorts.select("cohorte", "alpha", F.col(total).alias("n"),
                               F.lit(kind).alias("tipo_item"),
                               F.explode(X.item_range(total)).alias("item_num"))
        base, expected = expected_rate(F.col("item_num") - 1, F.col("n"), curve, F.col("alpha"))
        rows.append(items.select("cohorte", "alpha", "tipo_item", "item_num",
                                 base.alias("base"), expected.alias("esperado")))
    return rows[0].unionByName(rows[1])


def participation(cohorts: DataFrame, roster: DataFrame, sessions: DataFrame,
                  assignments: DataFrame) -> DataFrame:
    """:func:`expected_participation` and ``observado``, the share of the roster that took part."""
    attended = A.attended_session_cells(sessions, roster, cohorts)
    delivered = A.delivered_assignment_cells(assignments, roster, cohorts)
    observed = (attended.groupBy("cohorte", F.col(C.SESSION_ITEM).alias("item_num"))
                .agg(F.count(F.lit(1)).alias("c")).withColumn("tipo_item", F.lit("sesion"))
                .unionByName(delivered.groupBy("cohorte", F.col(C.ASSIGNMENT_ITEM)
                                               .alias("item_num"))
                             .agg(F.count(F.lit(1)).alias("c"))
                             .withColumn("tipo_item", F.lit("trabajo"))))
    out = expected_participation(cohorts).join(observed, ["cohorte", "tipo_item", "item_num"], "left")
    return out.select(
        "cohorte", "alpha", "tipo_item", "item_num", "base", "esperado",
        X.ratio(F.coalesce("c", F.lit(0)), roster_size(roster)).alias("observado"))


def participation_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sparse cohort and planned item: ``base``, ``esperado`` and ``observado``."""
    return participation(T.read_cohorts(spark, base_dir).where(F.col("convencion") == SPARSE),
                         T.read_roster(spark, base_dir), T.read_sessions(spark, base_dir),
                         T.read_assignments(spark, base_dir))


def participation_vs_expected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sparse cohort and item: observed participation against the expected curve."""
    frame = participation_frame(spark, base_dir)
    return frame.select("cohorte", "tipo_item", "item_num", "esperado", "observado",
                        (F.col("observado") - F.col("esperado")).alias("diferencia"))


def legacy_participation_vs_expected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dense cohort and item of its stage: participation against the fixed expected rates.

    Participation is the share of the students found in the cohort's logs.
    A cohort without a known stage is an error.
    """
    stage = F.col("momento")
    share = F.raise_error(F.concat(F.lit("unknown stage of cohort "), F.col("cohorte"))).cast("double")
    for number, covered in STAGES:
        share = F.when(stage == number, F.lit(covered)).otherwise(share)
    cohorts = T.read_cohorts(spark, base_dir).where(F.col("convencion") == DENSE).withColumn("cuota", share)
    items = None
    for kind, total, rates in (("sesion", "n_sesiones", LEGACY_SESSION_RATES),
                               ("trabajo", "n_trabajos", LEGACY_ASSIGNMENT_RATES)):
        covered = F.greatest(F.lit(1), F.floor(F.col(total) * F.col("cuota"))).cast("int")
        rate = F.get(F.array(*map(F.lit, rates)), F.col("item_num") - 1)
        expected = F.when(rate.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("alpha") * rate)))
        part = cohorts.select("cohorte", "alpha", F.lit(kind).alias("tipo_item"),
                              F.explode(X.item_range(covered)).alias("item_num")).select(
            "cohorte", "tipo_item", "item_num", expected.alias("esperado"))
        items = part if items is None else items.unionByName(part)

    # one row per student and item, then the student's fulfilled items
    status = F.col("tipo_asistencia")
    rows = T.read_dense_sessions(spark, base_dir).select(
        "cohorte", "estudiante_id", F.lit("sesion").alias("tipo_item"),
        F.col(C.SESSION_ITEM).alias("item_num"), (status != X.ABSENT).alias("cumple")).unionByName(
        T.read_dense_assignments(spark, base_dir).select(
            "cohorte", "estudiante_id", F.lit("trabajo").alias("tipo_item"),
            F.col(C.ASSIGNMENT_ITEM).alias("item_num"), F.col("entregado").alias("cumple")))
    done = F.when(F.col("cumple"), F.struct("tipo_item", "item_num"))
    students = rows.where(F.col("estudiante_id").isNotNull()).groupBy("cohorte", "estudiante_id").agg(
        F.collect_set(done).alias("cumplidos"))
    # an entry without item counts the student
    counted = students.select("cohorte", F.explode(F.concat("cumplidos", F.array(F.struct(
        F.lit("todos").alias("tipo_item"), F.lit(0).alias("item_num"))))).alias("item")).groupBy(
        "cohorte", "item.tipo_item", "item.item_num").agg(F.count(F.lit(1)).alias("n"))
    people = counted.where("tipo_item = 'todos'").select("cohorte", F.col("n").alias("participantes"))
    observed = X.ratio(F.coalesce("n", F.lit(0)), "participantes")
    return (items.join(people, "cohorte", "left").join(counted, ["cohorte", "tipo_item", "item_num"], "left")
            .select("cohorte", "tipo_item", "item_num",
                    F.coalesce("participantes", F.lit(0)).alias("participantes"), "esperado",
                    observed.alias("observado"), (observed - F.col("esperado")).alias("diferencia")))


def best_alpha(observed: np.ndarray, base: np.ndarray, low: float, high: float
               ) -> tuple[float, float]:
    """Exact least-squares fit of ``a`` in ``[low, high]`` for ``min(1, max(0, a*base))``.

    The error is piecewise quadratic with breakpoints at ``1/base``; on each
    piece the unconstrained minimiser is clipped to the piece, and the best
    candidate (the smallest ``a`` among equal errors) wins.
    """
    def error(a: float) -> float:
        expected = np.minimum(1.0, np.maximum(0.0, a * base))
        return float(((observed - expected) ** 2).sum())

    breaks = sorted({1.0 / b for b in base if b > 0 and low < 1.0 / b < high})
    edges = [low] + breaks + [high]
    candidates = set(edges)
    for lo, hi in zip(edges[:-1], edges[1:]):
        active = base * ((lo + hi) / 2) < 1.0
        denom = float((base[active] ** 2).sum())
        if denom > 0:
            a = float((observed[active] * base[active]).sum()) / denom
            candidates.add(min(max(a, lo), hi))
    scored = sorted((error(a), a) for a in candidates)
    best_error = scored[0][0]
    tol = 1e-12 * max(1.0, best_error)
    alpha = min(a for e, a in scored if e <= best_error + tol)
    return alpha, error(alpha)


FIT_SCHEMA = TY.StructType([
    TY.StructField("cohorte", TY.StringType()),
    TY.StructField("alpha_plan", TY.DoubleType()),
    TY.StructField("alpha_ajustado", TY.DoubleType()),
    TY.StructField("error", TY.DoubleType()),
])


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    alpha, err = best_alpha(pdf["observado"].to_numpy(float), pdf["base"].to_numpy(float),
                            *ALPHA_RANGE)
    return pd.DataFrame({"cohorte": [pdf["cohorte"].iloc[0]],
                         "alpha_plan": [float(pdf["alpha"].iloc[0])],
                         "alpha_ajustado": [alpha], "error": [err]})


def fitted_alpha(items: DataFrame) -> DataFrame:
    """The factor that best fits ``observado`` over each cohort's rows of :func:`participation`.

    The fit runs per cohort on its planned items only (one small group per
    cohort, bounded by the calendar), in a grouped pandas function.
    """
    return items.select("cohorte", "alpha", "base", "observado").groupBy("cohorte").applyInPandas(
        _fit_group, FIT_SCHEMA)


def fit_cohort_alpha(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sparse cohort: the engagement factor that best fits observed participation."""
    return fitted_alpha(participation_frame(spark, base_dir))


def progress_stage_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summaries of each sparse cohort restricted to the items of each progress stage.

    One aggregation of both logs gives a row per student that holds all the
    stages, each with the rows up to its last ordinals. So neither events nor
    cells are copied to the stages, and repeated events are summed before the
    shuffle.
    """
    cohorts = T.read_cohorts(spark, base_dir).where(F.col("convencion") == SPARSE)

    def k(total: str, share: float) -> Column:
        return F.greatest(F.lit(1), F.floor(F.col(total) * F.lit(share))).cast("int")
    totals = ["n_sesiones", "n_trabajos"]
    calendar = F.broadcast(cohorts.select("cohorte", *totals))

    def events(log: DataFrame, item: str, total: str) -> DataFrame:
        """The log's rows with the first stage that includes them, as its place in ``STAGES``."""
        first = F.coalesce(*[F.when(F.col(item) <= k(total, share), F.lit(place))
                             for place, (_, share) in enumerate(STAGES)])
        return log.where(F.col("estudiante_id").isNotNull()).join(calendar, "cohorte").select(
            "cohorte", "estudiante_id", *totals, "timestamp", first.alias("etapa"),
            F.lit(total).alias("total")).where(F.col("etapa").isNotNull())
    both = events(T.read_sessions(spark, base_dir), C.SESSION_ITEM, "n_sesiones").unionByName(
        events(T.read_assignments(spark, base_dir), C.ASSIGNMENT_ITEM, "n_trabajos"))
    sums, stages = [], []
    for place, (moment, share) in enumerate(STAGES):
        kept = F.col("etapa") <= place
        when = F.when(kept, F.col("timestamp"))
        sums += [F.count_if(kept & (F.col("total") == "n_sesiones")).alias(f"s{place}"),
                 F.count_if(kept & (F.col("total") == "n_trabajos")).alias(f"t{place}"),
                 F.min(when).alias(f"desde{place}"), F.max(when).alias(f"hasta{place}")]
        stages.append(F.struct(
            F.lit(moment).alias("momento"), k("n_sesiones", share).alias("k_sesiones"),
            k("n_trabajos", share).alias("k_trabajos"),
            F.nullif(F.col(f"s{place}"), F.lit(0)).alias("sesiones_asistidas"),
            F.nullif(F.col(f"t{place}"), F.lit(0)).alias("trabajos_entregados"),
            F.col(f"desde{place}").alias("primera_actividad"), F.col(f"hasta{place}").alias("ultima_actividad")))
    per_student = both.groupBy("cohorte", "estudiante_id", *totals).agg(*sums).select(
        "cohorte", "estudiante_id", F.inline(F.array(*stages))).where(
        F.col("sesiones_asistidas").isNotNull() | F.col("trabajos_entregados").isNotNull())
    return per_student.select(
        "cohorte", "momento", "estudiante_id", "k_sesiones", "k_trabajos",
        "sesiones_asistidas", "trabajos_entregados",
        X.percent_half_up("sesiones_asistidas", "k_sesiones").alias("pct_asistencia"),
        X.percent_half_up("trabajos_entregados", "k_trabajos").alias("pct_entrega"),
        "primera_actividad", "ultima_actividad")


def delivery_by_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sparse cohort and planned assignment: deliveries by how students attended its session.

    The session is the one whose slot the assignment uses. Counted are roster
    students with any row in the cohort's logs; those who neither attended live
    nor watched the recording are ``SIN ASISTENCIA``. Each student carries their
    cells, so each log is aggregated once.
    """
    cohorts = T.read_cohorts(spark, base_dir).where(F.col("convencion") == SPARSE)
    n_s, n_t, j = F.col("n_sesiones"), F.col("n_trabajos"), F.col("trabajo_num")
    items = F.broadcast(cohorts.select("cohorte", n_s, n_t, F.explode(X.item_range(n_t)).alias("trabajo_num"))
                        .select("cohorte", "trabajo_num", assignment_slot(j, n_s, n_t).cast("int").alias("sesion_num")))
    attended = C.session_student_stats(C.session_cell_stats(T.in_cohorts(T.read_sessions(spark, base_dir), cohorts)))
    delivered = C.assignment_student_stats(
        C.assignment_cell_stats(T.in_cohorts(T.read_assignments(spark, base_dir), cohorts)))
    students = (attended.select("cohorte", "id", "celdas_sesion")
                .join(delivered.select("cohorte", "id", "celdas_trabajo"), ["cohorte", "id"], "full")
                .join(T.read_roster(spark, base_dir).select("id"), "id", "left_semi"))
    status = F.try_element_at("celdas_sesion", F.col("sesion_num"))
    group = F.when(X.is_attended(status), status).otherwise(F.lit(X.ABSENT)).alias("asistencia")
    counts = (students.join(items, "cohorte")
              .select("cohorte", "trabajo_num", group,
                      F.coalesce(F.array_contains("celdas_trabajo", j), F.lit(False)).alias("entregado"))
              .groupBy("cohorte", "trabajo_num", "asistencia")
              .agg(F.count(F.lit(1)).alias("estudiantes"), F.count_if("entregado").alias("entregas")))
    groups = F.explode(F.array(*[F.lit(name) for name in (X.LIVE, X.RECORDING, X.ABSENT)])).alias("asistencia")
    none = F.lit(0).cast("long")
    return (items.select("cohorte", "trabajo_num", groups, "sesion_num")
            .join(counts, ["cohorte", "trabajo_num", "asistencia"], "left")
            .select("cohorte", "trabajo_num", "asistencia", "sesion_num",
                    F.coalesce("estudiantes", none).alias("estudiantes"), F.coalesce("entregas", none).alias("entregas"),
                    X.ratio("entregas", "estudiantes").alias("tasa_entrega")))
