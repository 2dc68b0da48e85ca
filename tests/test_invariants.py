"""Invariants of the monitoring tables and checks of their physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import monitoring as M
from cohortlens.plans import monitoring as P
from cohortlens.plans import scores as S
from cohortlens.sources import tables as T
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def cohorts_table(spark, sf001):
    return P.monitoring_table_cohorts(spark, sf001, keep_totals=True).cache()


def test_one_row_per_cohort_and_roster_student(spark, sf001, cohorts_table):
    roster = T.read_roster(spark, sf001).count()
    sparse = T.listed_cohorts(spark, sf001, "positivos").count()
    assert cohorts_table.count() == roster * sparse
    assert cohorts_table.select("cohorte", "id").distinct().count() == roster * sparse


def test_attended_plus_pending_is_the_total(cohorts_table):
    attended = F.size(F.filter("sesiones", lambda s: s.isin("EN VIVO", "GRABACIÓN")))
    delivered = F.size(F.filter("trabajos", lambda t: t == 1))
    bad = cohorts_table.where(
        (attended + F.size("sesiones_no_vistas") != F.col("n_sesiones"))
        | (delivered + F.size("trabajos_no_avalados") != F.col("n_trabajos"))
        | (F.size("sesiones") != F.col("n_sesiones")))
    assert bad.count() == 0


def test_score_within_bounds_for_binary_surveys(cohorts_table):
    binary = F.col("encuesta_inicial").isin(0, 1) & F.col("encuesta_final").isin(0, 1)
    scores = cohorts_table.where(binary).agg(F.min("complecion_min"), F.max("complecion_min"))
    low, high = scores.first()
    assert 0.0 <= low and high <= 100.0


def test_cohort_without_events_has_empty_items(cohorts_table):
    estela = cohorts_table.where(F.col("cohorte") == "estela")
    assert estela.where((F.size("sesiones") > 0) | F.col("sesiones_asistidas").isNotNull()
                        ).count() == 0


def test_later_cutoff_never_lowers_progress(spark, sf001):
    from datetime import date
    progress = S.planned_progress(spark, sf001, [date(2025, 10, 1), date(2025, 11, 1)])
    pivot = progress.groupBy("cohorte", "id").pivot("corte").agg(
        F.first("sesiones_atendidas"))
    early, late = [c for c in pivot.columns if c not in ("cohorte", "id")]
    assert pivot.where(F.col(late) < F.col(early)).count() == 0


def test_repartitioned_input_gives_the_same_table(spark, sf001):
    roster = T.read_roster(spark, sf001)
    s, t = T.read_sessions(spark, sf001), T.read_assignments(spark, sf001)
    aurora = M.cohort_frame(spark, ["aurora"])
    plain = M.build_monitoring(roster, s, t, aurora)
    shuffled = M.build_monitoring(roster.repartition(7), s.repartition(5, "evento_id"), t.repartition(3), aurora)
    assert rows_of(plain) == rows_of(shuffled)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_no_python_and_no_cross_join(spark, sf001):
    plan = _plan(P.monitoring_table(spark, sf001))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(P.monitoring_table_cutoff(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    log_scans = [line for line in scans if "sesiones.parquet" in line or "trabajos.parquet" in line]
    assert log_scans
    for line in log_scans:
        assert "EqualTo(cohorte,aurora)" in line
        assert "LessThan(timestamp," in line
    assert not any("pregunta_2" in line for line in scans)


def test_planned_totals_scan_each_log_once(spark, sf001):
    plan = _plan(P.monitoring_table_planned(spark, sf001))
    assert plan.count("sesiones.parquet") == 1
    assert plan.count("trabajos.parquet") == 1


def test_inferred_totals_do_not_scan_again(spark, sf001):
    plan = _plan(P.monitoring_table_cohorts(spark, sf001))
    assert plan.count("sesiones.parquet") == 1
    assert plan.count("trabajos.parquet") == 1
