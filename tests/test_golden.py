"""Hand-derived monitoring results on a tiny made-up cohort, and edge cases.

All names, e-mails and event ids below are made up for the test.
"""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import monitoring as P
from cohortlens.sources.tables import RosterError, read_roster
from tests.helpers import ts, write_tables

V, G, A = "EN VIVO", "GRABACIÓN", "SIN ASISTENCIA"


def person(i, opening, closing):
    return (i, f"Nombre{i} Apellido", f"napellido{i}", f"n{i}@example.com", True, "texto", 3,
            opening, closing)


ROSTER = [person(1, 1, 1), person(2, 1, 0), person(3, 1, 0), person(4, 0, 0), person(5, 1, None)]
SESSIONS = [
    ("s1", 1, 1, V, ts("2024-02-05T09:00:00"), "aurora"),
    ("s2", 1, 2, G, ts("2024-02-12T10:00:00.500000"), "aurora"),
    ("s3", 1, 3, V, ts("2024-02-20T00:00:00"), "aurora"),
    ("s4", 2, 1, G, ts("2024-02-06T09:00:00"), "aurora"),
    ("s5", 2, 1, V, ts("2024-02-07T09:00:00"), "aurora"),
    ("s6", 5, 2, V, ts("2024-02-13T09:00:00"), "aurora"),
    ("s7", 99, 1, V, ts("2024-02-05T12:00:00"), "aurora"),
]
ASSIGNMENTS = [
    ("t1", 1, 1, True, ts("2024-02-08T12:00:00"), "aurora"),
    ("t2", 1, 2, True, ts("2024-02-25T12:00:00"), "aurora"),
    ("t3", 4, 1, True, ts("2024-02-09T12:00:00"), "aurora"),
]
COHORTS = [("aurora", "positivos", None, 1.0, 2.0, ts("2024-02-05T09:00:00"),
            ts("2024-03-31T20:00:00"), 3, 2)]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    return write_tables(spark, folder, estudiantes=ROSTER, sesiones=SESSIONS,
                        trabajos=ASSIGNMENTS, cohortes=COHORTS, sesiones_densas=[],
                        trabajos_densos=[])


def by_id(df):
    return {r["id"]: r for r in df.collect()}


def test_golden_monitoring_table(spark, golden):
    rows = by_id(P.monitoring_table(spark, golden))
    assert sorted(rows) == [1, 2, 3, 4, 5]
    expected = {
        1: ([V, G, V], [1, 1], (3, 2, 1), 2, 100.0, 100.0, 100.0, [], []),
        2: ([G, A, A], [0, 0], (2, 1, 1), None, 66.7, None, 18.333333,
            ["sesion_2", "sesion_3"], ["trabajo_1", "trabajo_2"]),
        3: ([A, A, A], [0, 0], (None, None, None), None, None, None, 5.0,
            ["sesion_1", "sesion_2", "sesion_3"], ["trabajo_1", "trabajo_2"]),
        4: ([A, A, A], [1, 0], (None, None, None), 1, None, 50.0, 25.0,
            ["sesion_1", "sesion_2", "sesion_3"], ["trabajo_2"]),
        5: ([A, V, A], [0, 0], (1, 1, 0), None, 33.3, None, None,
            ["sesion_1", "sesion_3"], ["trabajo_1", "trabajo_2"]),
    }
    for i, (cells_s, cells_t, counts, delivered, pa, pe, score, ps, pt) in expected.items():
        r = rows[i]
        assert r["sesiones"] == cells_s and r["trabajos"] == cells_t
        assert (r["sesiones_asistidas"], r["sesiones_en_vivo"], r["sesiones_grabacion"]) == counts
        assert r["trabajos_entregados"] == delivered
        assert r["pct_asistencia"] == pa and r["pct_entrega"] == pe
        assert (r["complecion_min"] is None) == (score is None)
        if score is not None:
            assert r["complecion_min"] == pytest.approx(score, abs=1e-6)
        assert r["sesiones_no_vistas"] == ps and r["trabajos_no_avalados"] == pt
    assert rows[1]["primera_actividad"] == ts("2024-02-05T09:00:00")
    assert rows[1]["ultima_actividad"] == ts("2024-02-25T12:00:00")


def test_golden_cohort_means(spark, golden):
    row = P.cohort_means(spark, golden).collect()[0]
    assert row["filas"] == 5
    assert row["asistencia_media"] == pytest.approx(66.666667, abs=1e-6)
    assert row["entrega_media"] == pytest.approx(75.0)


def test_golden_cutoff_inferred_and_planned(spark, golden):
    cut = date(2024, 2, 20)
    inferred = by_id(P.monitoring_table_cutoff(spark, golden, cutoff=cut))
    assert len(inferred[1]["sesiones"]) == 2 and len(inferred[1]["trabajos"]) == 1
    assert [inferred[i]["complecion_min"] for i in range(1, 6)] == [100.0, 25.0, 5.0, 50.0, None]
    planned = by_id(P.monitoring_table_planned(spark, golden, cutoff=cut, n_sessions=3,
                                               n_assignments=2))
    scores = [planned[i]["complecion_min"] for i in range(1, 6)]
    assert scores[:4] == pytest.approx([61.666667, 18.333333, 5.0, 25.0], abs=1e-6)
    assert scores[4] is None
    assert planned[1]["sesion_3"] == A and planned[1]["trabajo_2"] == 0


def test_unknown_student_only_sets_totals(spark, golden):
    cells = P.session_cells(spark, golden)
    assert cells.where(F.col("id") == 99).count() == 0
    assert cells.count() == 5 * 3


def test_empty_log_with_planned_totals(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), estudiantes=ROSTER, sesiones=[], trabajos=[],
                          cohortes=COHORTS)
    rows = by_id(P.monitoring_table_planned(spark, folder, cutoff=None, n_sessions=3,
                                            n_assignments=2))
    r = rows[1]
    assert [r["sesion_1"], r["sesion_2"], r["sesion_3"]] == [A, A, A]
    assert r["sesiones_asistidas"] is None and r["pct_asistencia"] is None
    assert r["sesiones_no_vistas"] == ["sesion_1", "sesion_2", "sesion_3"]
    assert r["complecion_min"] == 10.0


def test_cutoff_before_every_event(spark, golden):
    rows = by_id(P.monitoring_table_cutoff(spark, golden, cutoff=date(2024, 1, 1)))
    r = rows[1]
    assert r["sesiones"] == [] and r["trabajos"] == []
    assert r["sesiones_no_vistas"] == [] and r["trabajos_no_avalados"] == []
    assert r["complecion_min"] == 10.0


def test_stray_ordinal_counts_but_has_no_cell(spark, tmp_path):
    sessions = SESSIONS + [("s8", 1, 4, V, ts("2024-02-21T09:00:00"), "aurora")]
    folder = write_tables(spark, str(tmp_path), estudiantes=ROSTER, sesiones=sessions,
                          trabajos=ASSIGNMENTS, cohortes=COHORTS)
    rows = by_id(P.monitoring_table_planned(spark, folder, cutoff=None, n_sessions=3,
                                            n_assignments=2))
    assert rows[1]["sesiones_asistidas"] == 4
    assert rows[1]["pct_asistencia"] == 133.3
    assert "sesion_4" not in rows[1].asDict()


def test_unknown_and_null_status(spark, tmp_path):
    sessions = [("u1", 1, 1, "PARCIAL", ts("2024-02-05T09:00:00"), "aurora"),
                ("u2", 1, 2, None, ts("2024-02-12T09:00:00"), "aurora")]
    folder = write_tables(spark, str(tmp_path), estudiantes=ROSTER, sesiones=sessions,
                          trabajos=[], cohortes=COHORTS)
    r = by_id(P.monitoring_table(spark, folder))[1]
    assert r["sesiones"] == ["PARCIAL", A]
    assert r["sesiones_asistidas"] == 2
    assert r["sesiones_no_vistas"] == ["sesion_1", "sesion_2"]
    assert r["complecion_min"] == 10.0


def test_one_of_sixteen_rounds_half_up(spark, tmp_path):
    sessions = [("h1", 1, 1, V, ts("2024-02-05T09:00:00"), "aurora"),
                ("h2", 2, 16, V, ts("2024-02-05T09:00:00"), "aurora")]
    folder = write_tables(spark, str(tmp_path), estudiantes=ROSTER, sesiones=sessions,
                          trabajos=[], cohortes=COHORTS)
    assert by_id(P.monitoring_table(spark, folder))[1]["pct_asistencia"] == 6.3


def test_key_above_two_to_the_31(spark, tmp_path):
    big = 2**31 + 5
    roster = [person(big, 1, 0)]
    sessions = [("k1", big, 1, V, ts("2024-02-05T09:00:00"), "aurora")]
    folder = write_tables(spark, str(tmp_path), estudiantes=roster, sesiones=sessions,
                          trabajos=[], cohortes=COHORTS)
    r = by_id(P.monitoring_table(spark, folder))[big]
    assert r["sesiones"] == [V] and r["sesiones_asistidas"] == 1


def test_repeated_roster_id_is_rejected(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), estudiantes=ROSTER + [person(3, 0, 0)])
    with pytest.raises(RosterError):
        read_roster(spark, folder)
