"""Replaceable job outputs without deleting files.

A job writes each run of an output into a fresh version folder under the
output's folder, then appends the version name to the output's commit log
(``_commits``, a JSON dataset that only ever grows). Readers take the
latest committed version, so a rerun replaces the previous result for every
reader, nothing half-written is ever visible, and no earlier file is
removed. Everything goes through the DataFrame writer, so any file system
Spark can write to works.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.functions.frames import literal_rows
from cohortlens.session import job_folder

COMMITS = "_commits"
PARTS = "_parts"


def new_version() -> str:
    """A version name that sorts by creation time."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, table_dir: str, version: str) -> None:
    literal_rows(spark, [(version,)], [("version", "string")]).coalesce(1).write.mode(
        "append").json(f"{table_dir}/{COMMITS}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table once and read it back, for plans that use it several times."""
    path = f"{job_folder(df.sparkSession, 'intermedias')}/{name}-{new_version()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_version(df: DataFrame, table_dir: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None, **options) -> str:
    """Write ``df`` as a new version of the output at ``table_dir``; return its path."""
    return write_layouts(df.sparkSession, [df], table_dir, fmt, partition_by, **options)


def write_layouts(spark: SparkSession, tables: list[DataFrame], table_dir: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None, **options) -> str:
    """Write tables of different columns as one new version; return its path.

    They must differ in their partitions, so that every file is of one layout.
    """
    version = new_version()
    path = f"{table_dir}/{version}"
    for table in tables:
        writer = table.write.mode("append").format(fmt).options(**options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
    commit(spark, table_dir, version)
    return path


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the latest committed version, or None when nothing is committed."""
    try:
        log = spark.read.schema("version string").json(f"{table_dir}/{COMMITS}")
        row = log.agg(F.max("version").alias("v")).first()
    except Exception as exc:  # no commit log yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return None if row is None or row["v"] is None else f"{table_dir}/{row['v']}"


def read_latest(spark: SparkSession, table_dir: str, fmt: str = "parquet",
                schema=None, **options) -> DataFrame:
    path = latest_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_parts(df: DataFrame, table_dir: str, column: str, values: list, batch: int = 0) -> None:
    """Replace the parts of a table that hold ``values`` in ``column``; other parts stay.

    ``df`` has all rows of those parts, and may have none for some. A stream
    passes its batch id, so that a replayed batch can start from what
    :func:`read_parts` gave before it.
    """
    version = new_version()
    (df.withColumn("parte", _part(F.col(column))).write.mode("errorifexists")
     .partitionBy("parte").parquet(f"{table_dir}/version={version}"))
    rows = df.sparkSession.createDataFrame([(value,) for value in values], df.select(column).schema)
    rows.select(_part(F.col(column)).alias("parte"), F.lit(batch).cast("long").alias("lote"),
                F.lit(version).alias("version")).coalesce(1).write.mode("append").json(
        f"{table_dir}/{PARTS}")


def _part(value: Column) -> Column:
    return F.concat(F.lit("p-"), value.cast("string"))


def part_versions(spark: SparkSession, table_dir: str, before: int | None = None) -> dict[str, str]:
    """The latest version of each part, of batches below ``before`` if it is given."""
    try:
        log = spark.read.schema("parte string, lote long, version string").json(f"{table_dir}/{PARTS}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    if before is not None:
        log = log.where(F.col("lote") < before)
    return dict(log.groupBy("parte").agg(F.max("version")).collect())


def read_parts(spark: SparkSession, table_dir: str, schema: StructType | str,
               before: int | None = None) -> DataFrame:
    """The table of :func:`write_parts`, each part from its latest version, in one scan."""
    empty = spark.createDataFrame([], schema)
    latest = part_versions(spark, table_dir, before)
    if not latest:
        return empty
    paths = [f"{table_dir}/version={version}" for version in sorted(set(latest.values()))]
    stored = StructType([*empty.schema.fields]).add("parte", "string").add("version", "string")
    chosen = F.concat_ws("/", "version", "parte").isin([f"{v}/{part}" for part, v in latest.items()])
    return (spark.read.schema(stored).option("basePath", table_dir).parquet(*paths)
            .where(chosen).select(empty.columns))
