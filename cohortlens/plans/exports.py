"""Batch exports: one headed CSV output per cohort, plus a report of what was written.

All cohorts' tables are staged once as Parquet in the shared working folder
(cutting the lineage, so a lost executor recomputes from the staged files,
not from the raw logs), then widened to their column layouts and written as
CSV, one folder per cohort. An export is a new committed version of a folder
named by the cutoff, so a rerun replaces what readers see without deleting
anything.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import monitoring as M
from cohortlens.plans.legacy import legacy_detail_table
from cohortlens.plans.monitoring import cut, sparse_logs
from cohortlens.session import input_key, job_folder
from cohortlens.sources import csv_io, outputs
from cohortlens.sources import tables as T
from cohortlens.sources.schemas import DENSE, SPARSE

# Column headers of the exported monitoring table where they differ from
# the DataFrame's column names.
EXPORT_HEADERS = {
    "complecion_min": "complecion-min",
    "sesiones_no_vistas": "sesiones no vistas",
    "trabajos_no_avalados": "trabajos no avalados",
}
LIST_SEPARATOR = ", "
# Roster columns of the legacy export.
LEGACY_PEOPLE = ["id", "name", "username", "email", "pregunta_1", "pregunta_2", "pregunta_3",
                 "encuesta_inicial", "encuesta_final"]


def parse_cutoff(text: str | None) -> date | None:
    """``YYYY-MM-DD`` text to a date; a malformed date stops the job before any output."""
    if text is None:
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError as exc:
        raise ValueError(f"malformed cutoff date {text!r}; expected YYYY-MM-DD") from exc


def cohorts_with_both_logs(sessions: DataFrame, assignments: DataFrame) -> DataFrame:
    """The cohorts that have at least one row in each log (a per-cohort aggregate)."""
    return sessions.select("cohorte").distinct().join(assignments.select("cohorte").distinct(), "cohorte")


def _stage(table: DataFrame, stage_root: str) -> DataFrame:
    """Write the table in a partition per cohort; labels stay text on reading, whatever they look like."""
    path = outputs.write_version(table, stage_root, partition_by=["cohorte"])
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _means_report(staged: DataFrame, columns: Column) -> DataFrame:
    """Per cohort: rows, columns written, and means; ``columns`` is the same in all rows of a cohort."""
    return staged.groupBy("cohorte").agg(
        F.count(F.lit(1)).alias("filas"),
        F.max(columns).cast("int").alias("columnas"),
        F.avg("pct_asistencia").alias("asistencia_media"),
        F.avg("pct_entrega").alias("entrega_media"))


def export_monitoring(spark: SparkSession, base_dir: str, out_dir: str,
                      cutoff_text: str | None = None) -> DataFrame:
    """Write each sparse cohort's monitoring table as CSV; report rows, width and means.

    Cohorts lacking rows in either log are skipped and not reported. The
    CSV has one column per session and assignment (``sesion_1..N``,
    ``trabajo_1..M``) and the pending lists joined with ``", "``. It is a
    version of ``bm`` (with a cutoff, ``bm_<cutoff>``) with a folder
    ``cohorte=<label>`` for each cohort. All cohorts of one width are written
    together, so the number of jobs doesn't grow with the cohorts.
    """
    cutoff = parse_cutoff(cutoff_text)
    logs = sparse_logs(spark, base_dir, T.listed_cohorts(spark, base_dir, SPARSE))
    table = M.build_monitoring(T.read_roster(spark, base_dir), *(cut(log, cutoff) for log in logs),
                               cohorts_with_both_logs(*logs), keep_totals=True)
    staged = _stage(table, job_folder(spark, "exportacion_intermedia"))
    listed = {name: F.array_join(name, LIST_SEPARATOR) for name in ("sesiones_no_vistas", "trabajos_no_avalados")}
    totals = ["n_sesiones", "n_trabajos"]
    tables = []
    for n, m in staged.select(*totals).distinct().collect():
        rows = staged.where((F.col("n_sesiones") == n) & (F.col("n_trabajos") == m)).drop(*totals)
        tables.append(M.widen(rows.withColumns(listed), n, m).withColumnsRenamed(EXPORT_HEADERS))
    outputs.write_layouts(spark, tables, f"{out_dir}/bm{f'_{cutoff.isoformat()}' if cutoff else ''}", "csv",
                          ["cohorte"], **csv_io.WRITE_OPTIONS)
    # all columns but the cohort, the totals and the two lists of cells
    fixed = len(staged.columns) - 5
    return _means_report(staged, fixed + F.col("n_sesiones") + F.col("n_trabajos"))


def monitoring_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monitoring export with no cutoff, into the shared working folder."""
    return export_monitoring(spark, base_dir, job_folder(spark, "exportacion"))


def export_legacy_monitoring(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write each dense cohort's legacy table as CSV; report rows, width and means.

    Columns: the legacy roster columns, then ``sesion_n_tipo,
    sesion_n_timestamp`` for every observed session ordinal and
    ``trabajo_n_entregado, trabajo_n_timestamp`` for every observed
    assignment ordinal, then the legacy summaries. The output is a version of
    ``bm`` as in :func:`export_monitoring`; cohorts with the same ordinals are
    written together.
    """
    cohorts = T.listed_cohorts(spark, base_dir, DENSE)
    logs = [T.in_cohorts(log, cohorts) for log in
            (T.read_dense_sessions(spark, base_dir), T.read_dense_assignments(spark, base_dir))]
    table = legacy_detail_table(T.read_roster(spark, base_dir), *logs, cohorts_with_both_logs(*logs))
    staged = _stage(table, job_folder(spark, "exportacion_legado_intermedia"))
    details = ["sesion_detalle", "trabajo_detalle"]
    summaries = [name for name in staged.columns if name not in ("cohorte", *details, *LEGACY_PEOPLE)]
    items = [F.col("sesion_detalle.sesion_num"), F.col("trabajo_detalle.trabajo_num")]
    tables = []
    for s_items, t_items in staged.select(*items).distinct().collect():
        wide = []
        for k, n in enumerate(s_items):
            cell = F.get("sesion_detalle", k)
            wide += [cell["tipo_asistencia"].alias(f"sesion_{n}_tipo"),
                     cell["timestamp"].alias(f"sesion_{n}_timestamp")]
        for k, n in enumerate(t_items):
            cell = F.get("trabajo_detalle", k)
            wide += [cell["entregado"].alias(f"trabajo_{n}_entregado"),
                     cell["timestamp"].alias(f"trabajo_{n}_timestamp")]
        same = (items[0] == F.lit(s_items).cast("array<int>")) & (items[1] == F.lit(t_items).cast("array<int>"))
        tables.append(staged.where(same).select("cohorte", *LEGACY_PEOPLE, *wide, *summaries))
    outputs.write_layouts(spark, tables, f"{out_dir}/bm", "csv", ["cohorte"], **csv_io.WRITE_OPTIONS)
    return _means_report(staged, len(LEGACY_PEOPLE) + len(summaries)
                         + 2 * F.size("sesion_detalle") + 2 * F.size("trabajo_detalle"))


def legacy_monitoring_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The legacy export of every dense stage cohort, into the shared working folder."""
    return export_legacy_monitoring(spark, base_dir, job_folder(spark, "exportacion_legado"))


def monitoring_from_csv(spark: SparkSession, folder: str, cohorts: DataFrame, out_dir: str) -> DataFrame:
    """The monitoring tables of the cohorts whose CSV exports lie in ``folder``.

    ``cohorts`` are :func:`csv_io.named_cohorts`. Those that lack either log
    are skipped; their labels are written to the table ``omitidas`` of ``out_dir``.
    """
    files = outputs.stored(csv_io.cohort_files(spark, folder, cohorts), "archivos")
    sessions, assignments = csv_io.read_cohort_logs(spark, folder, files)
    # the files are parsed once
    sessions = _stage(sessions, f"{out_dir}/sesiones")
    assignments = _stage(assignments, f"{out_dir}/trabajos")
    outputs.write_version(cohorts.join(files, "cohorte", "left_anti").select("cohorte"), f"{out_dir}/omitidas")
    roster = T.check_roster_ids(csv_io.read_roster_csv(spark, folder))
    return M.build_monitoring(roster, sessions, assignments, files)


def monitoring_from_csv_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the tables as CSV exports and build every cohort's monitoring table from the files.

    For exports of your own, call :func:`monitoring_from_csv`.
    """
    out_dir = job_folder(spark, f"csv/{input_key(base_dir)}/{outputs.new_version()}")
    csv_io.write_csv_exports(spark, base_dir, f"{out_dir}/exportacion")
    cohorts = T.read_cohorts(spark, base_dir).select("cohorte", (F.col("convencion") == DENSE).alias("densa"))
    return monitoring_from_csv(spark, f"{out_dir}/exportacion", cohorts.distinct(), out_dir)
