"""Headed-CSV exports: loading them with declared types, and finding each cohort's logs.

Platform exports are folders of headed CSV files: a roster
``estudiantes.csv`` and, per cohort label, a session log
``sesiones_<label>.csv`` and an assignment log ``trabajos_<label>.csv``.
A cohort whose pair is missing may have been exported under its final
progress-stage name, ``momento_2_<label>`` (``momento_2_final`` for the
``base`` cohort). Legacy session exports carry an extra unnamed column.

Files are read as text columns and cast to the declared schema, so
timestamps with and without fractional seconds both parse, extra columns
are ignored, and every log file of a folder is read by one scan whose rows
are labelled from the file name (no loop over files on the driver).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.functions import expressions as X
from cohortlens.functions.frames import literal_rows
from cohortlens.sources import schemas
from cohortlens.sources import tables as T

# Export file-name stems of the two logs, and the progress-stage fallback
# name of a cohort: momento_2_<label>, or momento_2_final for "base".
SESSION_STEM = "sesiones"
ASSIGNMENT_STEM = "trabajos"
STAGE_PREFIX = "momento_2_"
BASE_LABEL, BASE_STAGE_LABEL = "base", "momento_2_final"
# A log that Spark wrote for all cohorts at once lies in folders named archivo=<stem>_<label>.csv.
FILE_COLUMN = "archivo"

# Quotes are doubled, spaces and times written as they are. An empty field is
# null and a quoted empty one is empty text, so no text at all stands for null on reading.
WRITE_OPTIONS = {"header": "true", "escape": '"', "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
READ_OPTIONS = {"header": "true", "escape": '"', "nullValue": "\0"}


def spanning_files(spark: SparkSession, path: str) -> list[str]:
    """The files in which some value spans lines: a line there has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return [row[0] for row in spark.read.text(path).where(quotes % 2 == 1)
            .select("_metadata.file_path").distinct().collect()]


def read_csv(spark: SparkSession, path: str, schema, *more: Column) -> DataFrame:
    """Headed CSV files (a path or glob) with the declared schema; extra columns are ignored.

    Files are split over many tasks. Only those with a value that spans lines,
    such as free-text answers, must be read by one task each; a pass over the
    text finds them first. ``more`` are further columns to select.
    """
    spanning = spanning_files(spark, path)
    parts = []
    for whole in (False, True) if spanning else (False,):
        raw = spark.read.options(**READ_OPTIONS, multiLine=whole).csv(path)
        if spanning:
            raw = raw.where(F.col("_metadata.file_path").isin(spanning) == whole)
        present = set(raw.columns)
        parts.append(raw.select(*[
            (F.col(f"`{field.name}`") if field.name in present else F.lit(None)).cast(field.dataType)
            .alias(field.name) for field in schema.fields], *more))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def read_roster_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The roster export."""
    return read_csv(spark, f"{folder.rstrip('/')}/estudiantes.csv", schemas.ROSTER)


def _log_glob(folder: str, stem: str) -> str:
    return f"{folder.rstrip('/')}/{{,{FILE_COLUMN}=}}{stem}_*.csv"


def _file_label(stem: str) -> Column:
    """The cohort label in the name of the file that a row comes from.

    Paths are percent-encoded there, and the names of folders that Spark
    partitioned a log by once more.
    """
    def decoded(name: Column) -> Column:
        return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    path = F.col("_metadata.file_path")
    plain, dealt = (F.regexp_extract(path, rf"/{prefix}{stem}_([^/]+?)\.csv(?:/[^/]*)?$", 1)
                    for prefix in ("", f"{FILE_COLUMN}="))
    return F.when(dealt != "", decoded(decoded(dealt))).otherwise(decoded(plain))


def _labelled_log(spark: SparkSession, folder: str, stem: str, schema) -> DataFrame:
    """Every ``<stem>_<label>.csv`` of the folder, with ``archivo`` = the label in the name.

    A name may also be a folder of part files written by Spark.
    """
    fields = StructType([field for field in schema.fields if field.name != "cohorte"])
    return read_csv(spark, _log_glob(folder, stem), fields, _file_label(stem).alias("archivo"))


def cohort_files(spark: SparkSession, folder: str, cohorts: DataFrame) -> DataFrame:
    """``cohorts`` and the label in the file names that each is read from (``archivo``).

    A cohort uses its own pair of files, else the pair of its last progress
    stage, else it is left out. Only file names are read.
    """
    def present(stem: str) -> DataFrame:
        files = spark.read.format("binaryFile").load(_log_glob(folder, stem))
        return files.select(_file_label(stem).alias("archivo")).distinct()
    both = F.broadcast(present(SESSION_STEM).join(present(ASSIGNMENT_STEM), "archivo"))
    stage = F.when(F.col("cohorte") == BASE_LABEL, BASE_STAGE_LABEL).otherwise(
        F.concat(F.lit(STAGE_PREFIX), "cohorte"))
    names = cohorts.select("*", F.posexplode(F.array("cohorte", stage)).alias("_orden", "archivo"))
    return names.join(both, "archivo").groupBy(*cohorts.columns).agg(
        F.min_by("archivo", "_orden").alias("archivo"))


def named_cohorts(spark: SparkSession, labels: list[str], dense: Iterable[str] = ()) -> DataFrame:
    """Cohorts to read from exports: ``cohorte``, and ``densa`` if its logs hold absences too."""
    return literal_rows(spark, [(label, label in dense) for label in labels],
                        [("cohorte", "string"), ("densa", "boolean")])


def read_cohort_logs(spark: SparkSession, folder: str, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Session and assignment logs of cohorts from an export folder.

    ``files`` are :func:`cohort_files` of :func:`named_cohorts`; each row gets
    ``cohorte`` from the file it came from, and the result has the sparse-log
    schemas. Stage files and those of dense cohorts hold a row per student and
    item, so their absences and non-deliveries are left out.
    """
    sparse = (F.col("archivo") == F.col("cohorte")) & ~F.col("densa")
    found = []
    for stem, schema, positive in ((SESSION_STEM, schemas.SESSION_LOG, F.col("tipo_asistencia") != X.ABSENT),
                                   (ASSIGNMENT_STEM, schemas.ASSIGNMENT_LOG, F.col("entregado"))):
        log = _labelled_log(spark, folder, stem, schema).join(F.broadcast(files), "archivo")
        found.append(log.where(sparse | positive).select(*schema.fieldNames()))
    return tuple(found)


def write_csv_exports(spark: SparkSession, base_dir: str, folder: str) -> None:
    """Write a table folder as CSV exports: the roster, and two logs per cohort of the calendar.

    All cohorts of a log are written in one pass. Each export is a folder of
    headed part files, named after its cohort. A log without rows of a cohort
    gives none.
    """
    T.read_table(spark, base_dir, "estudiantes").write.options(**WRITE_OPTIONS).csv(
        f"{folder}/estudiantes.csv")
    for convention, names in ((schemas.SPARSE, ("sesiones", "trabajos")),
                              (schemas.DENSE, ("sesiones_densas", "trabajos_densos"))):
        cohorts = T.listed_cohorts(spark, base_dir, convention)
        for stem, name in zip((SESSION_STEM, ASSIGNMENT_STEM), names):
            log = T.in_cohorts(T.read_table(spark, base_dir, name), cohorts)
            (log.withColumn(FILE_COLUMN, F.concat(F.lit(f"{stem}_"), "cohorte", F.lit(".csv")))
             .write.mode("append").partitionBy(FILE_COLUMN).options(**WRITE_OPTIONS).csv(folder))


def csv_export_to_tables(spark: SparkSession, folder: str, calendar: DataFrame, out_dir: str) -> None:
    """Convert an export folder into a table folder (``<table>.parquet``) for the batch jobs.

    ``calendar`` lists the cohorts, with the columns of the table
    ``cohortes``; exports don't hold it. Dense cohorts keep their absences.
    Cohorts that lack a log are left out of both. There is no receipt log.
    """
    def written(table: DataFrame, name: str) -> None:
        table.write.mode("errorifexists").parquet(T.table_path(out_dir, name))

    def files(convention: str) -> DataFrame:
        return cohort_files(spark, folder, T.calendar_cohorts(calendar, convention).withColumn("densa", F.lit(False)))

    written(read_roster_csv(spark, folder), "estudiantes")
    written(calendar.select(*schemas.COHORTS.fieldNames()), "cohortes")
    for log, name in zip(read_cohort_logs(spark, folder, files(schemas.SPARSE)), ("sesiones", "trabajos")):
        written(log, name)
    dense = F.broadcast(files(schemas.DENSE))
    for stem, name in ((SESSION_STEM, "sesiones_densas"), (ASSIGNMENT_STEM, "trabajos_densos")):
        schema = T.TABLE_SCHEMAS[name]
        written(_labelled_log(spark, folder, stem, schema).join(dense, "archivo").select(*schema.fieldNames()), name)
