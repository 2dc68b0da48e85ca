"""Forecasts, simulated logs and the copy for research."""

from __future__ import annotations

import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.plans import forecast, monitoring, programme, release
from cohortlens.sources import tables as T
from tests.helpers import rows_of, ts, write_tables

# Made-up secrets.
SECRET, OTHER = b"made up for the tests", b"another made-up secret"


def student(i):
    return (i, f"n{i}", None, None, True, "text", 3, 1, 0)


def cohort(label, n=3, start="2025-10-01", end="2025-11-01", alpha=0.9, kind="positivos"):
    return (label, kind, None, alpha, 2.0, ts(start), ts(end), n, n)


def test_forecast_fits_closed_items_only(spark, scratch):
    early, late = ts("2025-10-02"), ts("2025-10-25")
    sessions = [(f"e{i}", i, 1, "EN VIVO", early, "a") for i in range(4)]
    # neither rows of open items, rows after the cutoff nor repeated ones count
    sessions += [sessions[0], ("x", 5, 3, "EN VIVO", early, "a"), ("y", 6, 1, "EN VIVO", late, "a"),
                 ("z", 5, 1, "EN VIVO", late, "sin")]
    base = write_tables(spark, scratch, estudiantes=[student(i) for i in range(10)],
                        cohortes=[cohort("a"), cohort("sin"), cohort("densa", kind="completo"),
                                  cohort("cerrada", end="2025-10-05")],
                        sesiones=sessions, trabajos=[("t", 1, 1, True, early, "a")])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in forecast.upcoming_participation_forecast(spark, base).collect()}
    # windows of the first two items close on 3 and 18 October
    assert set(found) == {(c, k, 3) for c in ("a", "sin") for k in ("sesion", "trabajo")}
    rates = {kind: [start, end + (start - end) * np.exp(-1.5), end + (start - end) * np.exp(-3)]
             for kind, (start, end) in (("sesion", (0.8, 0.27)), ("trabajo", (0.6, 0.28)))}
    base_rates = np.round(np.array(rates["sesion"][:2] + rates["trabajo"][:2]), 4)
    grid = np.linspace(0, 3, 300_001)[:, None]
    error = ((np.array([0.4, 0, 0.1, 0]) - np.clip(grid * base_rates, 0, 1)) ** 2).sum(1)
    best = grid[error.argmin(), 0]
    for kind, values in rates.items():
        assert found["a", kind, 3] == pytest.approx((best, 10 * best * round(values[2], 4)), abs=1e-3)
        assert found["sin", kind, 3] == pytest.approx((0.9, 9 * round(values[2], 4)))


def test_forecast_over_tables(spark, sf001):
    found = forecast.upcoming_participation_forecast(spark, sf001).toPandas()
    assert len(found) and not found.duplicated(["cohorte", "tipo_item", "item_num"]).any()
    assert found.notna().all(axis=None)


def test_simulated_events_follow_the_plan(spark, sf001):
    found = forecast.simulate_cohort_events(spark, sf001).toPandas()
    key = ["cohorte", "tipo_item", "item_num"]
    assert not found.duplicated([*key, "estudiante_id"]).any() and found.evento_id.is_unique
    assert all(str(uuid.UUID(text)) == text for text in found.evento_id[:100])
    n = T.read_roster(spark, sf001).count()
    cohorts = T.read_cohorts(spark, sf001).where("convencion = 'positivos'")
    plan = programme.expected_participation(cohorts).join(programme.item_windows(cohorts), key).join(
        cohorts.select("cohorte", "inicio", "fin"), "cohorte").toPandas()
    groups = dict(list(found.groupby(key)))
    assert set(groups) <= set(plan[key].itertuples(index=False, name=None))
    for item in plan.itertuples():
        rows, p = groups[item.cohorte, item.tipo_item, item.item_num], item.esperado
        assert abs(len(rows) / n - p) <= 5 * (p * (1 - p) / n) ** 0.5 + 5 / n
        assert rows.timestamp.between(max(item.inicio, item.ventana_inicio), min(item.fin, item.ventana_fin)).all()
        if item.tipo_item == "sesion":
            live = (rows.tipo_asistencia == "EN VIVO").mean()
            assert abs(live - 0.6) <= 5 * (0.24 / len(rows)) ** 0.5 + 5 / len(rows)
            assert set(rows.tipo_asistencia) <= {"EN VIVO", "GRABACIÓN"} and rows.entregado.isna().all()
        else:
            assert rows.entregado.eq(True).all() and rows.tipo_asistencia.isna().all()
    # students take part in one item whether or not they do in another
    first, second = (set(groups["aurora", "sesion", i].estudiante_id) for i in (1, 2))
    p = len(first) * len(second) / n ** 2
    assert abs(len(first & second) / n - p) <= 5 * (p * (1 - p) / n) ** 0.5


def test_simulated_folder_serves_the_monitoring(spark, scratch):
    base = write_tables(spark, scratch, estudiantes=[student(i) for i in range(50)], cohortes=[cohort("a", alpha=9.0)])
    folder = forecast.simulate_cohorts(spark, base, f"{scratch}/out", 1)
    table = monitoring.monitoring_table_cohorts(spark, folder)
    assert table.count() == 50 and table.where(
        "size(sesiones_no_vistas) + size(trabajos_no_avalados) = 0").count() == 50
    cohorts, roster = T.read_cohorts(spark, base), T.read_roster(spark, base)
    same, other = (forecast.simulated_events(roster, cohorts, "sesion", seed) for seed in (1, 2))
    again = T.read_sessions(spark, folder).select("estudiante_id", "sesion_num", "timestamp")
    columns = ["estudiante_id", "item_num", "timestamp"]
    assert rows_of(same.select(columns)) == rows_of(again) != rows_of(other.select(columns))


@pytest.mark.parametrize("end", ["2025-10-01", "2025-09-01"])
def test_simulation_needs_a_start_before_the_end(spark, scratch, end):
    base = write_tables(spark, scratch, estudiantes=[student(1)], cohortes=[cohort("mal", end=end)])
    with pytest.raises(ValueError, match="mal"):
        forecast.simulate_cohort_events(spark, base)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_release_keeps_links_and_nothing_else(spark, request, scratch, folder):
    base = request.getfixturevalue(folder)
    events, roster = release.release_for_research(spark, base, scratch, SECRET)
    person, event = release.substitutes(SECRET, "persona"), release.substitutes(SECRET, "evento")
    logs = {name: T.read_table(spark, base, name) for name in ("sesiones", "sesiones_densas", "trabajos", "trabajos_densos")}
    assert events.count() == sum(log.count() for log in logs.values())
    for kind, item, value, names in (("sesion", "sesion_num", "tipo_asistencia", ("sesiones", "sesiones_densas")),
                                     ("trabajo", "trabajo_num", "entregado", ("trabajos", "trabajos_densos"))):
        columns = ["cohorte", value, "timestamp"]
        expected = logs[names[0]].select("evento_id", "estudiante_id", item, *columns).unionAll(
            logs[names[1]].select("evento_id", "estudiante_id", item, *columns))
        got = events.where(F.col("tipo_item") == kind).select("evento", "persona", "item_num", *columns)
        assert rows_of(got) == rows_of(expected.select(event("evento_id"), person("estudiante_id"), item, *columns))
    ids = logs["sesiones"].select("estudiante_id").distinct().select("estudiante_id", person("estudiante_id").alias("p"))
    assert ids.count() == ids.select("p").distinct().count()
    assert ids.where("(estudiante_id is null) <> (p is null)").isEmpty()
    assert roster.columns == ["persona", "pregunta_1", "pregunta_3", "encuesta_inicial", "encuesta_final"]
    people = T.read_roster(spark, base)
    assert rows_of(roster) == rows_of(people.select(person("id"), *roster.columns[1:]))


def test_substitutes_depend_on_the_secret(spark):
    ids = spark.range(3)
    first, again, other = (rows_of(ids.select(release.substitutes(secret, "persona")("id")))
                           for secret in (SECRET, SECRET, OTHER))
    assert first == again and not set(first) & set(other)
    plan = ids.select(release.substitutes(SECRET, "persona")("id"))._jdf.queryExecution().toString()
    assert SECRET.decode() not in plan
    with pytest.raises(ValueError):
        release.substitutes(b"short", "persona")
