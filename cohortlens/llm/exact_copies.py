"""Exact copies: documents whose texts are equal but for white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cohortlens.llm.tables import read_documents

# Runs of ASCII white space other than one plain space, which stays as it is.
WHITE_SPACE = r"[\t\n\x0B\f\r][ \t\n\x0B\f\r]*| [ \t\n\x0B\f\r]+"


def one_space(text: Column) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the smallest id among its exact copies.

    Texts are grouped by a 128-bit hash *and* their bytes, so two texts with
    one hash stay apart. Equal texts fold together in each map task before the
    shuffle, which keeps a group of any size small; only groups with copies
    are then joined to the documents' digests.

    Null texts are equal to empty ones. Repeated rows of one id count as
    copies of each other. Other columns are ignored. Returns ``doc_id,
    keep_id, group_size, kept, text_sha256``.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), one_space(F.col(text_col)).alias("body"))
    hashed = texts.withColumn("hash", F.unhex(F.md5("body")))
    digest = F.unhex(F.sha2("body", 256)).alias("digest")
    copies = (hashed.groupBy("hash", "body")
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1")
              .select("hash", digest, "keep_id", "group_size"))
    keep_id = F.coalesce("keep_id", "doc_id")
    return (hashed.select("doc_id", "hash", digest)
            .join(copies, ["hash", "digest"], "left")
            .select("doc_id", keep_id.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def document_copies(spark: SparkSession, table_folder: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(read_documents(spark, table_folder))
