"""Streaming jobs end equal to their batch counterparts, across restarts and arrival orders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens import session
from cohortlens.plans import monitoring as P
from cohortlens.plans import quality as Q
from cohortlens.plans import reports as R
from cohortlens.sources import tables as T
from cohortlens.streaming import jobs as S
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def shuffled_feed(spark, small, tmp_path_factory):
    """The small tables with each log split into several files, latest events first.

    Streaming file by file in that order makes late rows (older timestamps)
    arrive after newer ones.
    """
    folder = str(tmp_path_factory.mktemp("feed"))
    for name in ("estudiantes", "cohortes"):
        T.read_table(spark, small, name).write.parquet(T.table_path(folder, name))
    for name in ("sesiones", "trabajos"):
        log = T.read_table(spark, small, name)
        bucket = F.pmod(F.xxhash64("evento_id", "timestamp"), F.lit(3))
        for part in (2, 0, 1):
            (log.where(bucket == part).orderBy(F.col("timestamp").desc()).coalesce(1)
             .write.mode("append").parquet(T.table_path(folder, name)))
    return folder


def test_attendance_counts_stream_equals_batch(spark, small):
    streamed = S.stream_attendance_counts(spark, small)
    assert rows_of(streamed) == rows_of(R.attendance_by_session(spark, small))


def test_restart_does_not_double_count(spark, small):
    first = rows_of(S.stream_daily_active_students(spark, small))
    second = rows_of(S.stream_daily_active_students(spark, small))
    assert first == second == rows_of(R.daily_active_students(spark, small))


def test_daily_active_over_many_files_in_any_order(spark, shuffled_feed, small):
    streamed = S.stream_daily_active_students(spark, shuffled_feed)
    assert rows_of(streamed) == rows_of(R.daily_active_students(spark, small))


def test_monitoring_refresh_equals_batch_table(spark, shuffled_feed, small):
    streamed = S.monitoring_stream_refresh(spark, shuffled_feed)
    batch = P.monitoring_table_cohorts(spark, small)
    assert streamed.columns == batch.columns
    assert rows_of(streamed) == rows_of(batch)


def test_refresh_takes_more_tasks_for_more_rows(spark, small, tmp_path, monkeypatch):
    """The rows that a task sorts don't grow with the logs; the session's settings are left as they were."""
    monkeypatch.setattr(session, "PARTITION_ROWS", 200)
    for name in ("estudiantes", "cohortes", "sesiones", "trabajos"):
        T.read_table(spark, small, name).write.parquet(T.table_path(str(tmp_path), name))
    before, size = (spark.conf.get(f"spark.sql.{key}") for key in ("shuffle.partitions", "autoBroadcastJoinThreshold"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        streamed = S.monitoring_stream_refresh(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert rows_of(streamed) == rows_of(P.monitoring_table_cohorts(spark, small))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    state = S._state_dir(spark, "monitoreo", str(tmp_path))
    for table in ("celdas", "tabla"):
        tasks = (spark.read.option("basePath", f"{state}/{table}").parquet(f"{state}/{table}/version=*").select(
            F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1)).distinct().count())
        assert tasks > 2 * int(before), table


def test_stream_quarantine_equals_batch_validation(spark, shuffled_feed, small):
    streamed = S.stream_quarantine(spark, shuffled_feed)
    batch = (Q.split_log_sessions(spark, small).withColumn("log", F.lit("sesiones"))
             .unionByName(Q.split_log_assignments(spark, small)
                          .withColumn("log", F.lit("trabajos"))))
    assert rows_of(streamed) == rows_of(batch.select(*streamed.columns))


def test_resume_after_new_files_arrive(spark, small, tmp_path):
    """Run, let more files arrive, run again: the result covers every row exactly once."""
    folder = str(tmp_path)
    for name in ("estudiantes", "cohortes"):
        T.read_table(spark, small, name).write.parquet(T.table_path(folder, name))
    bucket = F.pmod(F.xxhash64("evento_id"), F.lit(2))
    for name in ("sesiones", "trabajos"):
        T.read_table(spark, small, name).where(bucket == 0).write.mode("append").parquet(
            T.table_path(folder, name))
    first = S.stream_attendance_counts(spark, folder)
    first_monitoring = S.monitoring_stream_refresh(spark, folder)
    assert first.count() > 0 and first_monitoring.count() > 0
    for name in ("sesiones", "trabajos"):
        T.read_table(spark, small, name).where(bucket == 1).write.mode("append").parquet(
            T.table_path(folder, name))
    assert rows_of(S.stream_attendance_counts(spark, folder)) == \
        rows_of(R.attendance_by_session(spark, small))
    assert rows_of(S.monitoring_stream_refresh(spark, folder)) == \
        rows_of(P.monitoring_table_cohorts(spark, small))


def test_refresh_follows_the_calendar_and_the_roster(spark, small, tmp_path):
    """A cohort is added after its events, and a student later still, without new events."""
    folder = str(tmp_path)
    calendar, roster = T.read_cohorts(spark, small), T.read_table(spark, small, "estudiantes")
    for name in ("sesiones", "trabajos"):
        T.read_table(spark, small, name).write.parquet(T.table_path(folder, name))
    calendar.where("cohorte <> 'aurora'").write.parquet(T.table_path(folder, "cohortes"))
    roster.where("id % 5 > 0").write.parquet(T.table_path(folder, "estudiantes"))
    assert S.monitoring_stream_refresh(spark, folder).where("cohorte = 'aurora'").isEmpty()
    calendar.where("cohorte = 'aurora'").write.mode("append").parquet(T.table_path(folder, "cohortes"))
    refreshed = S.monitoring_stream_refresh(spark, folder)
    assert not refreshed.where("cohorte = 'aurora' and sesiones_asistidas > 0").isEmpty()
    assert rows_of(refreshed) == rows_of(P.monitoring_table_cohorts(spark, folder))
    roster.where("id % 5 = 0").write.mode("append").parquet(T.table_path(folder, "estudiantes"))
    assert rows_of(S.monitoring_stream_refresh(spark, folder)) == rows_of(P.monitoring_table_cohorts(spark, small))


def test_late_audit_does_not_depend_on_the_order_of_files(spark, small, tmp_path):
    """Later receipts are read first, so the watermarks of days already read rise afterwards."""
    receipts = T.read_receipts(spark, small)
    middle = receipts.selectExpr("percentile_approx(recepcion_id, 0.5)").first()[0]
    parts = [receipts.where(F.col("recepcion_id") > middle),
             receipts.where((F.col("recepcion_id") <= middle) & (F.col("recepcion_id") % 2 == 0)),
             receipts.where((F.col("recepcion_id") <= middle) & (F.col("recepcion_id") % 2 == 1))]
    for part in parts:
        part.write.mode("append").parquet(T.table_path(str(tmp_path), "recepciones"))
        audit = S.stream_late_event_audit(spark, str(tmp_path))
    received = S.read_batches(spark, f"{S._state_dir(spark, 'tardios', str(tmp_path))}/recibidas", S.RECEIPTS)
    plan = received.where("dia = date'2025-10-01'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dia" in plan
    expected = rows_of(S.stream_late_event_audit(spark, small))
    assert expected and rows_of(audit) == expected


def test_stream_quarantine_writes_both_tables_in_one_pass(spark, shuffled_feed, small):
    """The clean and the quarantined rows are the whole logs, with one written version per batch."""
    S.stream_quarantine(spark, shuffled_feed)
    clean, failed = (S.validated_rows(spark, shuffled_feed, part) for part in (Q.CLEAN, Q.QUARANTINED))
    logs = [T.read_table(spark, small, name).select("evento_id") for name in ("sesiones", "trabajos")]
    assert rows_of(clean.unionByName(failed).select("evento_id")) == rows_of(logs[0].union(logs[1]))
    assert clean.where("motivo IS NOT NULL").isEmpty() and failed.where("motivo IS NULL").isEmpty()
    state = S._state_dir(spark, "validacion", shuffled_feed)
    for kind in ("sesiones", "trabajos"):
        batches = spark.read.json(f"{state}/{kind}/{S.BATCH_COMMITS}")
        assert batches.count() == batches.select("batch").distinct().count()
