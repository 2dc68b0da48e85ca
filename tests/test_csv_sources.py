"""Loading headed-CSV exports: types, extra columns, cohort file discovery, round trip.

The rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import exports, monitoring
from cohortlens.sources import csv_io
from cohortlens.sources import tables as T
from tests.helpers import rows_of


def write(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)


def test_cohort_files_with_fallback_and_skip(spark, scratch):
    write(os.path.join(scratch, "estudiantes.csv"),
          "id,name,username,email,pregunta_1,pregunta_2,pregunta_3,encuesta_inicial,encuesta_final\n"
          "1,Ana Ruiz,aruiz10,aruiz10@example.com,true,hola,3,1,0\n")
    write(os.path.join(scratch, "sesiones_optimista.csv"),
          "evento_id,estudiante_id,sesion_num,tipo_asistencia,timestamp\n"
          "a1,1,1,EN VIVO,2024-02-05T09:00:00\n"
          "a2,1,2,GRABACIÓN,2024-02-12T10:00:00.500000\n")
    write(os.path.join(scratch, "trabajos_optimista.csv"),
          "evento_id,estudiante_id,trabajo_num,entregado,timestamp\n"
          "b1,1,1,true,2024-02-08T12:00:00\n")
    # only the stage-2 pair exists for "base"; its session file has the legacy extra column
    write(os.path.join(scratch, "sesiones_momento_2_final.csv"),
          "evento_id,estudiante_id,sesion_num,tipo_asistencia,timestamp,\n"
          "c0,1,2,SIN ASISTENCIA,2024-02-05T09:00:00.123,\n"
          "c1,1,1,EN VIVO,2024-02-05T09:00:00.123,\n")
    write(os.path.join(scratch, "trabajos_momento_2_final.csv"),
          "evento_id,estudiante_id,trabajo_num,entregado,timestamp\n"
          "d0,1,2,false,2024-02-09T12:00:00\n"
          "d1,1,1,true,2024-02-09T12:00:00\n")
    # "pesimista" lacks its assignment log, so it is skipped
    write(os.path.join(scratch, "sesiones_pesimista.csv"),
          "evento_id,estudiante_id,sesion_num,tipo_asistencia,timestamp\n"
          "e1,1,1,EN VIVO,2024-02-05T09:00:00\n")
    files = csv_io.cohort_files(spark, scratch, csv_io.named_cohorts(
        spark, ["base", "optimista", "pesimista", "ordenado"]))
    sessions, assignments = csv_io.read_cohort_logs(spark, scratch, files)
    got = {(r["cohorte"], r["evento_id"]): r for r in sessions.collect()}
    assert set(got) == {("optimista", "a1"), ("optimista", "a2"), ("base", "c1")}
    assert got[("optimista", "a2")]["timestamp"] == dt.datetime(2024, 2, 12, 10, 0, 0, 500000)
    assert got[("base", "c1")]["timestamp"] == dt.datetime(2024, 2, 5, 9, 0, 0, 123000)
    assert sessions.schema.simpleString() == T.TABLE_SCHEMAS["sesiones"].simpleString()
    assert sorted((r["cohorte"], r["entregado"]) for r in assignments.collect()) == \
        [("base", True), ("optimista", True)]
    roster = csv_io.read_roster_csv(spark, scratch).collect()
    assert roster[0]["id"] == 1 and roster[0]["encuesta_final"] == 0


def test_parquet_to_csv_round_trip(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    labels = [r[0] for r in T.read_cohorts(spark, folder).where(
        F.col("convencion") == "positivos").select("cohorte").collect()]
    for stem, name in (("sesiones", "sesiones"), ("trabajos", "trabajos")):
        log = T.read_table(spark, folder, name)
        for label in labels:
            (log.where(F.col("cohorte") == label).drop("cohorte").write
             .option("header", "true")
             .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
             .option("ignoreLeadingWhiteSpace", "false")
             .option("ignoreTrailingWhiteSpace", "false")
             .csv(f"{scratch}/{stem}_{label}.csv"))
    files = csv_io.cohort_files(spark, scratch, csv_io.named_cohorts(spark, labels))
    sessions, assignments = csv_io.read_cohort_logs(spark, scratch, files)
    assert rows_of(sessions) == rows_of(T.read_sessions(spark, folder).where(
        F.col("cohorte").isin(*labels)))
    assert rows_of(assignments) == rows_of(T.read_assignments(spark, folder).where(
        F.col("cohorte").isin(*labels)))


def test_quotes_commas_and_line_breaks_survive(spark, scratch):
    # A made-up answer with everything that CSV has to quote.
    answer = 'dijo "hola", y\nse fue'
    write(os.path.join(scratch, "estudiantes.csv"),
          'id,name,pregunta_2,encuesta_final\n1,Ana,"dijo ""hola"", y\nse fue",1\n')
    row = csv_io.read_roster_csv(spark, scratch).first()
    assert (row["pregunta_2"], row["encuesta_final"]) == (answer, 1)


def test_text_survives_the_export(spark, scratch):
    """Made-up answers: empty, null, spaces, quotes, backslashes, breaks and both Unicode forms."""
    answers = ["", None, "  a ", 'a"b', 'a\\"b\\', "a,b", "a\nb", "a\r\nb", "\\", '"', "o\u0301", "\u00f3", "NULL", "#a"]
    roster = spark.createDataFrame([(i, a) for i, a in enumerate(answers)], "id long, pregunta_2 string")
    roster.coalesce(1).write.options(**csv_io.WRITE_OPTIONS).csv(f"{scratch}/estudiantes.csv")
    read = csv_io.read_roster_csv(spark, scratch).orderBy("id").collect()
    assert [row["pregunta_2"] for row in read] == answers


LABELS = ["otoño 2025", "100% + uno", "a%41b", "niño's #1", "2024"]


def test_labels_of_any_text_keep_their_events(spark, scratch):
    """Single files and folders that Spark dealt a log into are both found by their labels."""
    for i, label in enumerate(LABELS):
        write(os.path.join(scratch, f"sesiones_{label}.csv"),
              f"evento_id,estudiante_id,sesion_num,tipo_asistencia,timestamp\ns{i},1,1,EN VIVO,2024-02-05T09:00:00\n")
        write(os.path.join(scratch, f"trabajos_{label}.csv"),
              f"evento_id,estudiante_id,trabajo_num,entregado,timestamp\nt{i},1,1,true,2024-02-05T09:00:00\n")
    both = csv_io.read_cohort_logs(spark, scratch, csv_io.cohort_files(
        spark, scratch, csv_io.named_cohorts(spark, LABELS)))
    for log in both:
        assert {int(row["evento_id"][1:]): row["cohorte"] for row in log.collect()} == dict(enumerate(LABELS))
    for name, log in zip(("sesiones", "trabajos"), both):
        log.write.parquet(f"{scratch}/tables/{name}.parquet")
    tables = f"{scratch}/tables"
    for log, name in zip(both, ("sesiones_densas", "trabajos_densos")):
        log.limit(0).write.parquet(f"{tables}/{name}.parquet")
    spark.createDataFrame([(label, "positivos") for label in LABELS], "cohorte string, convencion string").write.parquet(
        f"{tables}/cohortes.parquet")
    spark.createDataFrame([(1, "Ana", 1, 0)], "id long, name string, encuesta_inicial int, encuesta_final int").write.parquet(
        f"{tables}/estudiantes.parquet")
    table = exports.monitoring_from_csv_exports(spark, tables)
    assert sorted((row["cohorte"], row["complecion_min"]) for row in table.collect()) == sorted(
        (label, 95.0) for label in LABELS)


def test_only_files_with_inner_line_breaks_are_read_whole(spark, scratch):
    """A large log is split over tasks, though another file of the folder has a value that spans lines."""
    rows = "".join(f"e{i},{i},1,EN VIVO,2024-02-05T09:00:00\n" for i in range(20_000))
    head = "evento_id,estudiante_id,sesion_num,tipo_asistencia,timestamp\n"
    write(os.path.join(scratch, "sesiones_a.csv"), head + rows)
    write(os.path.join(scratch, "sesiones_b.csv"), head + '"x\ny",1,1,"EN ""VIVO""",2024-02-05T09:00:00\n')
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        log = csv_io.read_csv(spark, f"{scratch}/sesiones_*.csv", T.TABLE_SCHEMAS["sesiones"])
        tasks = log.groupBy(F.spark_partition_id()).count().where("count > 1").count()
        assert log.count() == 20_001 and tasks >= 8
        assert log.where("estudiante_id = 1 and evento_id <> 'e1'").first()["evento_id"] == "x\ny"
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_tables_from_exports_equal_those_from_the_logs(spark, data_root):
    folder = f"{data_root}/odd"
    table = exports.monitoring_from_csv_exports(spark, folder)
    sparse = monitoring.monitoring_table_cohorts(spark, folder)
    labels = [row[0] for row in sparse.select("cohorte").distinct().collect()]
    found = {row[0] for row in table.select("cohorte").distinct().collect()}
    assert "piloto_m2" in found
    both = found & set(labels)
    assert both and rows_of(table.where(F.col("cohorte").isin(labels))) == rows_of(
        sparse.where(F.col("cohorte").isin(list(both))))
    assert rows_of(table.where("cohorte = 'piloto_m2'").drop("cohorte")) == rows_of(
        monitoring.pilot_monitoring_table(spark, folder))


def test_loads_follow_the_tables(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    for name in ("cohortes", "estudiantes"):
        T.read_table(spark, source, name).write.parquet(f"{scratch}/{name}.parquet")
    before = [row[0] for row in T.listed_cohorts(spark, scratch).collect()]
    T.read_roster(spark, scratch)
    cohorts = T.read_cohorts(spark, source).limit(1).withColumn("cohorte", F.lit("nueva"))
    cohorts.write.mode("append").parquet(f"{scratch}/cohortes.parquet")
    assert sorted(row[0] for row in T.listed_cohorts(spark, scratch).collect()) == sorted([*before, "nueva"])
    T.read_table(spark, source, "estudiantes").limit(1).write.mode("append").parquet(
        f"{scratch}/estudiantes.parquet")
    with pytest.raises(T.RosterError):
        T.read_roster(spark, scratch)


def test_exports_become_a_table_folder_again(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    csv_io.write_csv_exports(spark, folder, f"{scratch}/csv")
    csv_io.csv_export_to_tables(spark, f"{scratch}/csv", T.read_cohorts(spark, folder), f"{scratch}/tables")
    calendar = T.read_cohorts(spark, folder)
    for name, kind in (("estudiantes", None), ("cohortes", None), ("sesiones", "positivos"),
                       ("trabajos", "positivos"), ("sesiones_densas", "completo"),
                       ("trabajos_densos", "completo")):
        want, got = T.read_table(spark, folder, name), T.read_table(spark, f"{scratch}/tables", name)
        if kind:
            want = T.in_cohorts(want, T.calendar_cohorts(calendar, kind))
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
