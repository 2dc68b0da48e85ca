"""Shared helpers: reading documents, storing steps, choosing training rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from cohortlens.session import job_folder

# A document is kept away from training when this checksum of its id is 0.
FOLDS = 5
# A set of ids is marked in so many bits (4 MB), written in blocks of the size that Spark's bitmaps have.
MARKS, BLOCK = 1 << 25, 1 << 15


def read_documents(spark: SparkSession, table_folder: str) -> DataFrame:
    return spark.read.parquet(f"{table_folder}/documents.parquet")


def stored(df: DataFrame, name: str, *parts: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks it was
    running, and steps that read the table twice see the same rows. ``parts``
    are columns by which the files are parted, so that a filter on them reads
    no others.
    """
    path = f"{job_folder(df.sparkSession, 'llm')}/{name}-{uuid.uuid4().hex}"
    df.write.partitionBy(*parts).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def marked(rows: DataFrame, ids: DataFrame, how: str = "left_semi", id_col: str = "doc_id") -> DataFrame:
    """The rows whose id may be in ``ids``; with ``left_anti``, the others, whose id surely isn't.

    Each of the ``ids`` sets one bit, and every task gets the bits, whose size
    is fixed. So a join of long rows with few ids needs to shuffle little more
    than the rows that it finds.
    """
    def place(df: DataFrame) -> Column:
        return F.pmod(F.xxhash64(df[id_col].cast("long")), F.lit(MARKS))

    bits = (ids.select(place(ids).alias("place"))
            .groupBy(F.floor(F.col("place") / BLOCK).alias("block"))
            .agg(F.bitmap_construct_agg(F.col("place") % BLOCK).alias("bits")))
    at = place(rows) % BLOCK
    byte = F.conv(F.hex(F.substring(bits["bits"], F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10)
    found = (F.floor(place(rows) / BLOCK) == bits["block"]) & (F.getbit(byte.cast("int"), (at % 8).cast("int")) == 1)
    return rows.join(F.broadcast(bits), found, how)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(False))


def sampled(rows: DataFrame, id_col: str, most: int, label_col: str | None = None) -> DataFrame:
    """About ``most`` rows, or of each label if one is named; all of them if there are no more.

    A row is chosen by a hash of its id and the share that is needed, so the
    choice doesn't depend on the files and no task has to gather candidates.
    """
    place = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / (1 << 30)
    if label_col is None:
        return rows.where(place * max(rows.count(), 1) < most)
    counts = rows.groupBy(label_col).agg(F.count(F.lit(1)).alias("label_rows"))
    return rows.join(counts, label_col).where(place * F.col("label_rows") < most).drop("label_rows")


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once even where a lambda in ``use`` needs it often."""
    return F.element_at(F.transform(F.array(value), use), 1)


def with_fields(df: DataFrame, **kinds: str) -> StructType:
    """The schema of ``df`` and further fields, as a function over its batches returns it."""
    schema = StructType(list(df.schema.fields))
    for name, kind in kinds.items():
        schema.add(name, kind)
    return schema
