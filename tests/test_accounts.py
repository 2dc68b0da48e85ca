"""Merged accounts and reconciled logs, on rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.plans import accounts, monitoring, receipts
from cohortlens.session import input_key, job_folder
from cohortlens.sources import outputs
from cohortlens.sources import tables as T
from tests.helpers import norm, rows_of, ts, write_tables

START, END = ts("2025-09-01T09:00:00"), ts("2025-12-01T09:00:00")


def person(key, email, first, last):
    return (key, f"Persona {key}", f"p{key}", email, None, None, None, first, last)


def test_accounts_of_one_person_are_merged(spark, scratch):
    write_tables(
        spark, scratch,
        estudiantes=[person(5, " ANÁ@x.es", 1, None), person(2, "aná@X.es ", 0, None),
                     person(3, "no mail", 1, 1), person(4, "no mail", 0, 0), person(9, None, 1, 1)],
        cohortes=[("c", "positivos", None, 1.0, 1.0, START, END, 2, 2)],
        # The second account has the earlier row of session 1.
        sesiones=[("a", 2, 1, "EN VIVO", ts("2025-09-03T09:00:00"), "c"),
                  ("b", 5, 1, "desconocido", ts("2025-09-02T09:00:00"), "c"),
                  ("d", 5, 2, "GRABACIÓN", ts("2025-09-09T09:00:00"), "c")],
        trabajos=[("e", 5, 1, True, ts("2025-09-05T09:00:00"), "c"), ("f", 2, 2, True, ts("2025-09-05T09:00:00"), "c"),
                  ("g", 4, 2, True, None, "c"), ("h", None, 1, True, None, "c")])
    found = {row.id: tuple(norm(value) for value in row)[2:] for row in
             accounts.merge_duplicate_accounts(spark, scratch).collect()}
    assert found == {2: ((2, 5), 1, 2, None), 3: ((3,), 0, 0, 10.0), 4: ((4,), 0, 1, 25.0), 9: ((9,), 0, 0, 10.0)}
    log = outputs.read_latest(spark, f"{job_folder(spark, f'personas/{input_key(scratch)}')}/trabajos")
    assert {row.evento_id: row.estudiante_id for row in log.collect()} == {"e": 2, "f": 2, "g": 4, "h": None}


def test_people_keep_the_activity_of_their_accounts(spark, data_root, scratch):
    """Some students register a second time; the scores of all others stay as they are."""
    for name in ("cohortes", "sesiones", "trabajos"):
        T.read_table(spark, f"{data_root}/odd", name).write.parquet(f"{scratch}/{name}.parquet")
    twice = F.when(F.col("id") % 3 == 0, F.format_string(" Made.up@%d", F.pmod(F.xxhash64("id"), F.lit(50))))
    roster = T.read_table(spark, f"{data_root}/odd", "estudiantes")
    roster.withColumn("email", F.coalesce(twice, "email")).write.parquet(f"{scratch}/estudiantes.parquet")
    merged = accounts.merge_duplicate_accounts(spark, scratch)
    single = merged.where(F.size("cuentas") == 1).select("cohorte", "id", "complecion_min")
    plain = monitoring.monitoring_table_cohorts_planned(spark, scratch).select("cohorte", "id", "complecion_min")
    assert not merged.where(F.size("cuentas") > 1).isEmpty()
    assert rows_of(single) == rows_of(plain.join(single.select("cohorte", "id"), ["cohorte", "id"], "left_semi"))


def test_lost_doubled_and_changed_events_are_found(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    for name in ("trabajos", "recepciones"):
        T.read_table(spark, folder, name).write.parquet(f"{scratch}/{name}.parquet")
    log = T.read_sessions(spark, folder)
    counts = log.groupBy(*[name for name in log.columns if name != "evento_id"]).agg(
        F.min("evento_id").alias("evento_id"), F.count(F.lit(1)).alias("n")).where("n = 1 and sesion_num is not null")
    lost, doubled, changed = [row.evento_id for row in counts.orderBy("evento_id").take(3)]
    own = F.col("evento_id")
    log = (log.where(own != lost).unionByName(log.where(own == doubled))
           .withColumn("sesion_num", F.when(own == changed, 77).otherwise(F.col("sesion_num"))))
    log.write.parquet(f"{scratch}/sesiones.parquet")
    assert receipts.reconcile_logs_with_receipts(spark, folder).isEmpty()
    found = receipts.reconcile_logs_with_receipts(spark, scratch).collect()
    assert sorted((row.filas_log, row.filas_recibidas) for row in found) == [(0, 1), (0, 1), (1, 0), (2, 1)]
    assert [row.item_num for row in found if row.filas_recibidas == 0] == [77]
