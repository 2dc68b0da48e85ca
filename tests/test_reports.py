"""Reports without a SQL statement: brute-force checks, tolerances and round trips."""

from __future__ import annotations

import os
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.functions import text
from cohortlens.operators import cells as C
from cohortlens.plans import exports as E
from cohortlens.plans import history as H
from cohortlens.plans import legacy as L
from cohortlens.plans import monitoring as P
from cohortlens.plans import programme as PR
from cohortlens.plans import quality as Q
from cohortlens.plans import reports as R
from cohortlens.plans import scores as S
from cohortlens.session import input_key, job_folder
from cohortlens.sources import outputs
from cohortlens.sources import tables as T
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def table(spark, sf001):
    return P.monitoring_table_cohorts(spark, sf001).toPandas()


def test_lowest_scores_match_a_full_sort(spark, sf001, table):
    got = S.lowest_scores_top_k(spark, sf001).toPandas()
    scored = table[table.complecion_min.notna()].sort_values(["cohorte", "complecion_min", "id"])
    expected = scored.groupby("cohorte").head(20)
    assert sorted(zip(got.cohorte, got.id)) == sorted(zip(expected.cohorte, expected.id))
    assert set(got.posicion) == set(range(1, 21))


def test_score_bands_cover_the_roster(spark, sf001, table):
    got = S.score_distribution(spark, sf001).toPandas()
    assert got.groupby("cohorte").estudiantes.sum().to_dict() == \
        table.groupby("cohorte").size().to_dict()


def test_correlation_matches_numpy(spark, sf001, table):
    got = {r["cohorte"]: r for r in S.attendance_delivery_correlation(spark, sf001).collect()}
    for cohort, part in table.groupby("cohorte"):
        both = part.dropna(subset=["sesiones_asistidas", "trabajos_entregados"])
        assert got[cohort]["n"] == len(both)
        if len(both) >= 2:
            r = np.corrcoef(both.sesiones_asistidas, both.trabajos_entregados)[0, 1]
            assert got[cohort]["correlacion"] == pytest.approx(r)


def test_student_history_orders_each_student(spark, sf001):
    hist = H.student_event_history(spark, sf001).toPandas()
    hist = hist.sort_values(["cohorte", "estudiante_id", "orden"])
    firsts = hist.groupby(["cohorte", "estudiante_id"]).orden.min()
    assert (firsts == 1).all()
    sizes = hist.groupby(["cohorte", "estudiante_id"]).orden.agg(["max", "size"])
    assert (sizes["max"] == sizes["size"]).all()
    gaps = hist.groupby(["cohorte", "estudiante_id"]).timestamp.diff().dt.total_seconds() / 3600
    assert np.allclose(gaps.fillna(-1), hist.horas_desde_anterior.fillna(-1))


def test_weekly_snapshots_resume_and_replace(spark, sf001, scratch):
    cutoffs = [date(2025, 9, 1), date(2025, 9, 8)]
    S.write_weekly_snapshots(spark, sf001, scratch, cutoffs[:1])
    S.write_weekly_snapshots(spark, sf001, scratch, cutoffs)
    S.write_weekly_snapshots(spark, sf001, scratch, cutoffs[1:])
    table = S.read_weekly_snapshots(spark, scratch)
    keys = table.groupBy("cohorte", "corte", "id").count()
    assert keys.where(F.col("count") > 1).count() == 0
    assert table.select("corte").distinct().count() == 2
    assert rows_of(table) == rows_of(S.planned_progress(spark, sf001, cutoffs))


def test_a_stopped_snapshot_run_resumes_with_the_missing_cutoffs(spark, data_root, scratch, monkeypatch):
    folder, cutoffs, write = f"{data_root}/sf0.001", S.mondays(date(2025, 9, 1), date(2025, 10, 13)), outputs.write_parts
    written = []

    def stops_after_a_group(df, table_dir, column, values):
        if len(written) == 1:
            raise RuntimeError("stopped")
        written.append(values)
        write(df, table_dir, column, values)
    monkeypatch.setattr(outputs, "write_parts", stops_after_a_group)
    with pytest.raises(RuntimeError):
        S.write_weekly_snapshots(spark, folder, scratch, cutoffs)
    assert written == [cutoffs[:S.SNAPSHOT_GROUP]]
    monkeypatch.setattr(outputs, "write_parts", lambda *args: (written.append(args[-1]), write(*args)))
    S.write_weekly_snapshots(spark, folder, scratch, cutoffs)
    assert written[1:] == [cutoffs[S.SNAPSHOT_GROUP:]]
    assert rows_of(S.read_weekly_snapshots(spark, scratch)) == rows_of(S.planned_progress(spark, folder, cutoffs))


def _logged(folder) -> pd.DataFrame:
    """Both sparse logs in one frame, read without Spark."""
    parts = []
    for name, kind, item in (("sesiones", "sesion", "sesion_num"), ("trabajos", "trabajo", "trabajo_num")):
        log = pd.read_parquet(f"{folder}/{name}.parquet").rename(columns={item: "item_num"})
        parts.append(log[["cohorte", "evento_id", "estudiante_id", "item_num", "timestamp"]].assign(tipo_item=kind))
    return pd.concat(parts, ignore_index=True)


def test_history_holds_every_event_in_order(spark, sf001):
    log = _logged(sf001).dropna(subset=["estudiante_id", "timestamp"]).drop_duplicates()
    log = log.sort_values(["cohorte", "estudiante_id", "timestamp", "evento_id", "tipo_item"], ignore_index=True)
    student = log.groupby(["cohorte", "estudiante_id"])
    log["orden"], log["horas"] = student.cumcount() + 1, student["timestamp"].diff().dt.total_seconds() / 3600
    found = H.student_event_history(spark, sf001).toPandas().sort_values(
        ["cohorte", "estudiante_id", "orden"], ignore_index=True)
    for name in ("cohorte", "estudiante_id", "orden", "evento_id", "tipo_item"):
        assert (found[name] == log[name]).all()
    assert np.allclose(found["horas_desde_anterior"].fillna(-1), log["horas"].fillna(-1))


def test_fitted_alpha_is_the_best(spark, sf001):
    """No other factor on a fine grid fits the observed rates better."""
    frame = PR.participation_frame(spark, sf001).toPandas()
    fitted = PR.fit_cohort_alpha(spark, sf001).toPandas().set_index("cohorte")
    assert set(fitted.index) == set(frame["cohorte"])
    column = next(name for name in fitted.columns if name.startswith("alpha_a"))
    for cohort, items in frame.groupby("cohorte"):
        def error(alpha):
            return ((items["observado"] - np.clip(alpha * items["base"], 0, 1)) ** 2).sum()
        if items["observado"].sum() > 0:
            assert error(fitted.loc[cohort, column]) <= min(map(error, np.linspace(0, 3, 3001))) + 1e-9


def test_export_round_trip(spark, sf001, scratch):
    report = {r["cohorte"]: r for r in E.export_monitoring(spark, sf001, scratch).collect()}
    path = outputs.latest_version(spark, f"{scratch}/bm")
    written = spark.read.csv(f"{path}/cohorte=aurora", header=True)
    assert len(written.columns) == report["aurora"]["columnas"]
    assert written.count() == report["aurora"]["filas"]
    assert written.columns[:8] == ["id", "name", "username", "email", "encuesta_inicial",
                                   "encuesta_final", "sesion_1", "sesion_2"]
    assert written.columns[-3:] == ["complecion-min", "sesiones no vistas",
                                    "trabajos no avalados"]
    flagship = P.monitoring_table(spark, sf001).toPandas().set_index("id")
    back = written.toPandas().set_index("id")
    back.index = back.index.astype("int64")
    sample = flagship.index[:50]
    assert (back.loc[sample, "sesiones no vistas"].fillna("") ==
            flagship.loc[sample, "sesiones_no_vistas"].map(", ".join)).all()


def test_export_rejects_a_malformed_cutoff_before_writing(spark, sf001, scratch):
    with pytest.raises(ValueError):
        E.export_monitoring(spark, sf001, scratch, cutoff_text="2025-13-40")
    assert not os.listdir(scratch)


def test_handle_rule_on_made_up_names(spark):
    # made-up roster rows for the test
    rows = pd.DataFrame({"id": [1, 2, 3, 4], "name": ["  Ana  María López ", "Óscar", None,
                                                      "Luis Pérez"],
                         "username": ["amaríalópez11", None, "x1", "lperes20"]})
    got = {r["id"]: r for r in Q.contact_handles(spark.createDataFrame(rows)).collect()}
    assert got[1]["usuario"] == "amaríalópez11" and got[1]["coincide"] is True
    assert got[1]["correo"] == "amaríalópez11@example.com"
    assert got[2]["usuario"] == "ó12" and got[2]["coincide"] is None
    assert got[3]["usuario"] is None and got[3]["coincide"] is None
    assert got[4]["coincide"] is False


def test_suggested_statuses(spark):
    values = ["en vivo", "EN VIVO ", "GRABACION", "Grabación", "en_vivo", "PARCIAL", None,
              "GRABACIÓN"]
    df = spark.createDataFrame([(v,) for v in values], "estado string")
    got = [r[0] for r in df.select(text.suggested_status("estado")).collect()]
    assert got == ["EN VIVO", "EN VIVO", "GRABACIÓN", "GRABACIÓN", "EN VIVO", None, None,
                   "GRABACIÓN"]


def test_roster_checks_on_made_up_rows(spark):
    # made-up roster rows for the test
    rows = [(1, "a", "u", " a@b.c ", 1, 0, 3), (2, "b", None, "ab.c", 2, 0, 9),
            (3, "c", "u", None, None, None, None)]
    df = spark.createDataFrame(rows, "id long, name string, username string, email string, "
                                     "encuesta_inicial int, encuesta_final int, pregunta_3 int")
    got = sorted(tuple(r) for r in Q.roster_checks(df).collect())
    assert got == [(2, "email_invalido"), (2, "encuesta_fuera_de_rango"),
                   (2, "pregunta_3_fuera_de_rango"), (2, "username_nulo"),
                   (3, "email_invalido")]


def test_session_funnel_is_the_cumulative_dropout(spark, sf001):
    drop = R.dropout_point_distribution(spark, sf001).toPandas()
    funnel = R.session_funnel(spark, sf001).toPandas()
    for (cohort, i), row in funnel.set_index(["cohorte", "sesion_num"]).iterrows():
        part = drop[(drop.cohorte == cohort) & (drop.ultima_sesion >= i)]
        assert row.estudiantes_activos == part.estudiantes.sum()


def test_progress_curve_matches_the_snapshots(spark, sf001):
    curve = {(r["cohorte"], r["corte"]): r for r in S.cohort_progress_curve(spark, sf001).collect()}
    progress = S.planned_progress(spark, sf001, [date(2025, 10, 20)]).toPandas()
    for cohort, part in progress.groupby("cohorte"):
        row = curve[(cohort, date(2025, 10, 20))]
        scored = part.complecion_min.dropna()
        assert row["puntaje_medio"] == pytest.approx(scored.mean())
        assert row["cuota_50"] == pytest.approx((scored >= 50).mean())


def test_legacy_export_layout(spark, sf001, scratch):
    report = {r["cohorte"]: r for r in E.export_legacy_monitoring(spark, sf001, scratch).collect()}
    items = {(r["cohorte"], r["tipo_item"]): r["items"]
             for r in L.legacy_item_lists(spark, sf001).collect()}
    path = outputs.latest_version(spark, f"{scratch}/bm")
    for cohort, row in report.items():
        written = spark.read.csv(f"{path}/cohorte={cohort}", header=True, multiLine=True)
        sessions, assignments = items[(cohort, "sesion")], items[(cohort, "trabajo")]
        interleaved = ([f"sesion_{i}_{k}" for i in sessions for k in ("tipo", "timestamp")]
                       + [f"trabajo_{j}_{k}" for j in assignments
                          for k in ("entregado", "timestamp")])
        assert written.columns[9:9 + len(interleaved)] == interleaved
        assert row["columnas"] == 17 + len(interleaved) == len(written.columns)
        assert written.count() == row["filas"]


def test_export_with_cutoff_names_outputs_by_cutoff(spark, sf001, scratch):
    report = E.export_monitoring(spark, sf001, scratch, cutoff_text="2025-10-20").collect()
    assert report
    path = outputs.latest_version(spark, f"{scratch}/bm_2025-10-20")
    found = spark.read.csv(path, header=True).select("cohorte").distinct().collect()
    assert {row[0] for row in found} == {row["cohorte"] for row in report}
    assert outputs.latest_version(spark, f"{scratch}/bm") is None


def test_exports_keep_labels_that_look_like_numbers(spark, data_root, scratch):
    """With cohorts 2024 and 2025 only, labels stay text and all item columns are written."""
    calendar = T.read_cohorts(spark, f"{data_root}/sf0.001").where("convencion = 'positivos'")
    first, second = [row[0] for row in calendar.join(
        T.read_assignments(spark, f"{data_root}/sf0.001"), "cohorte", "left_semi").select("cohorte").take(2)]
    renamed = F.when(F.col("cohorte") == first, "2024").when(F.col("cohorte") == second, "2025")
    T.read_table(spark, f"{data_root}/sf0.001", "estudiantes").write.parquet(f"{scratch}/estudiantes.parquet")
    for name in ("cohortes", "sesiones", "trabajos"):
        (T.read_table(spark, f"{data_root}/sf0.001", name).withColumn("cohorte", renamed)
         .where("cohorte is not null").write.parquet(f"{scratch}/{name}.parquet"))
    report = E.export_monitoring(spark, scratch, f"{scratch}/out")
    assert dict(report.dtypes)["cohorte"] == "string"
    totals = {row[0]: row[1] + row[2] for row in C.inferred_totals(
        T.read_sessions(spark, scratch), T.read_assignments(spark, scratch)).collect()}
    assert {row["cohorte"]: row["columnas"] for row in report.collect()} == {
        label: 17 + totals[label] for label in ("2024", "2025")}


def test_validated_logs_add_up_and_stay_apart(spark, data_root):
    first, second = f"{data_root}/sf0.001", f"{data_root}/odd"
    Q.quarantine_session_rows(spark, first)
    Q.quarantine_session_rows(spark, second)
    for folder in (first, second):
        out = job_folder(spark, f"validacion/{input_key(folder)}")
        parts = [Q.split_table(spark, out, "sesiones", part) for part in (Q.CLEAN, Q.QUARANTINED)]
        log = T.read_sessions(spark, folder)
        assert parts[0].columns == log.columns
        assert rows_of(parts[0].unionByName(parts[1].drop("motivo"))) == rows_of(log)


def test_finished_snapshots_take_in_late_rows(spark, data_root, scratch):
    small = f"{data_root}/sf0.001"
    for name in ("estudiantes", "cohortes", "trabajos"):
        T.read_table(spark, small, name).write.parquet(T.table_path(scratch, name))
    log, late = T.read_sessions(spark, small), F.pmod(F.xxhash64("evento_id"), F.lit(2)) == 0
    log.where(~late).write.parquet(T.table_path(scratch, "sesiones"))
    before = S.weekly_progress_snapshots(spark, scratch).agg(F.sum("sesiones_atendidas")).first()[0]
    log.where(late).write.mode("append").parquet(T.table_path(scratch, "sesiones"))
    after = S.weekly_progress_snapshots(spark, scratch)
    assert after.agg(F.sum("sesiones_atendidas")).first()[0] > before
    assert rows_of(after) == rows_of(S.weekly_progress_snapshots(spark, small))
