"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, written as
Parquet. All but the last return documents with the same columns, whatever
further ones there are. Documents without a letter go in the first stage, null
and empty texts among them; repeated rows stay repeated. An empty table gives
an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortlens.llm import languages, packing, repeated_lines, secrets, similar_texts
from cohortlens.llm.tables import marked, read_documents, stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language, those without a letter, and name the language of the others.

    Documents without a ``lang`` get the one that their text is found to be in,
    so all that stay have one. Without labels to learn from, it stays as it is.
    """
    model = languages.learned_languages(docs)
    found = languages.identify(docs, model or languages.any_language()).where("lang <> 'und'")
    if model is None:
        return found.select("row.*")
    return found.select(*[F.coalesce(F.col("row.lang"), "lang").alias(name) if name == "lang"
                          else F.col("row")[name].alias(name) for name in docs.columns])


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents hold, and documents that have no other lines."""
    lines = repeated_lines.drop_repeated_lines(_texts(docs), keep=("rest",))
    left = F.btrim("text", F.lit(repeated_lines.STRIPPED)) != ""
    return _documents(lines.where((F.col("n_dropped") == 0) | left), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id."""
    groups = similar_texts.similar_documents(docs)
    # Few documents go, so the texts of the others needn't be shuffled.
    copies = stored(groups.groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"))
                    .where("NOT stays").select("doc_id"), "copies")
    known = docs.where("doc_id IS NOT NULL")
    return marked(known, copies, "left_anti").unionByName(
        marked(known, copies).join(copies, "doc_id", "left_anti"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in the place of every secret."""
    # Few documents hold any, so once their number is known the texts needn't be shuffled again.
    found = stored(secrets.find_secrets(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id"]),
                   "secrets")
    clean = F.when(F.col("spans").isNull(), F.col("text")).otherwise(
        secrets.masked(F.col("text"), F.col("spans")))
    return _documents(_texts(docs).join(found, "doc_id", "left").withColumn("text", clean), docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's tokens in sequences of one size."""
    return packing.pack_texts(docs)


def _texts(docs: DataFrame) -> DataFrame:
    """``doc_id, text, rest``: the other columns are put away, as their names may be in use."""
    rest = F.struct(*[name for name in docs.columns if name != "text"])
    return docs.select("doc_id", "text", rest.alias("rest"))


def _documents(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with the texts as they are now and their lengths."""
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType)}
    return texts.select(*[new.get(name, F.col("rest")[name]).alias(name) for name in docs.columns])


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_repeated_lines),
    ("n-gram Jaccard join", one_of_each_group),
    ("secret scans", without_secrets),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
