"""Loading the course tables from a folder.

A table folder holds one dataset per table, named ``<table>.parquet`` (a
file or a folder of part files). Every loader applies the declared schema of
:mod:`cohortlens.sources.schemas`; the scans stay lazy so Catalyst can push
filters (cohort, cutoff) and column pruning into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources import schemas

TABLE_SCHEMAS = {
    "estudiantes": schemas.ROSTER,
    "cohortes": schemas.COHORTS,
    "sesiones": schemas.SESSION_LOG,
    "trabajos": schemas.ASSIGNMENT_LOG,
    "sesiones_densas": schemas.DENSE_SESSION_LOG,
    "trabajos_densos": schemas.DENSE_ASSIGNMENT_LOG,
    "recepciones": schemas.RECEIPT_LOG,
}


class RosterError(ValueError):
    """The roster has a null or repeated student id."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def check_roster_ids(roster: DataFrame) -> DataFrame:
    """Fail when a roster id is null or repeated; return the roster.

    One aggregate over the id column only; ids are the join key of every
    monitoring table, so a repeated id would silently duplicate rows.
    """
    problems = (roster.groupBy("id").count()
                .where(F.col("id").isNull() | (F.col("count") > 1))
                .limit(1).collect())
    if problems:
        row = problems[0]
        if row["id"] is None:
            raise RosterError("roster has a null id")
        raise RosterError(f"roster id {row['id']} appears {row['count']} times")
    return roster


def read_roster(spark: SparkSession, base_dir: str, check: bool = True) -> DataFrame:
    """The roster; its ids are checked on every load, as the table may have changed."""
    roster = read_table(spark, base_dir, "estudiantes")
    return check_roster_ids(roster) if check else roster


def read_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cohortes")


def read_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sesiones")


def read_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trabajos")


def read_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "recepciones")


def read_dense_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy dense session log, without its always-null export column."""
    return read_table(spark, base_dir, "sesiones_densas").drop("columna_extra")


def read_dense_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trabajos_densos")


def calendar_cohorts(cohorts: DataFrame, convention: str | None = None) -> DataFrame:
    """The labels of a cohort calendar (``cohorte``), optionally of one convention, each once."""
    if convention is not None:
        cohorts = cohorts.where(F.col("convencion") == convention)
    return cohorts.where(F.col("cohorte").isNotNull()).select("cohorte").distinct()


def listed_cohorts(spark: SparkSession, base_dir: str, convention: str | None = None) -> DataFrame:
    """:func:`calendar_cohorts` of a folder's calendar."""
    return calendar_cohorts(read_cohorts(spark, base_dir), convention)


def in_cohorts(log: DataFrame, cohorts: DataFrame) -> DataFrame:
    """The rows of a log that belong to the cohorts.

    The labels are broadcast, one row per cohort of the calendar. Where a log
    is partitioned by cohort, the scan leaves out the others' files.
    """
    return log.join(F.broadcast(cohorts.select("cohorte")), "cohorte", "left_semi").select(log.columns)
