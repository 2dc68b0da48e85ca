"""The corpus pipeline on small rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from cohortlens.llm.tables import marked, stored

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, "
          # Further columns with names that the stages use themselves.
          "body string, n_dropped int, spans string, row int, rest string, component_id int")
FOOTER = "All rights reserved by the made-up press"
STORY = " ".join(f"the {a} {b} walked home" for a in ("old", "young", "quiet") for b in ("fox", "owl", "hare", "bear"))


def documents(spark, texts: dict[int, str | None]):
    return spark.createDataFrame(
        [(i, text, "en", None, len(text or ""), "b", 7, "s", i, None, 3) for i, text in texts.items()], SCHEMA)


def test_stages_keep_columns_and_clean_documents(spark, scratch):
    texts = {1: None, 2: "", 3: "12 + 34", 4: STORY, 5: STORY + " again",
             6: f"a garden in the rain\n{FOOTER}", 7: f"boats on the green river\n{FOOTER}",
             8: f"snow fell on the hills\n{FOOTER}", 9: FOOTER,
             # A made-up credential.
             10: 'the login has password = "abcdefgh1234" in it'}
    docs = documents(spark, texts)
    docs = docs.unionAll(docs.where("doc_id = 10"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, scratch), "stage")
        assert kept.columns == docs.columns
        docs = kept
    rows = docs.collect()
    assert sorted((row.doc_id, row.text) for row in rows) == [
        (4, STORY), (6, "a garden in the rain"), (7, "boats on the green river"),
        (8, "snow fell on the hills"), (9, FOOTER)] + [(10, "the login has [secret]\" in it")] * 2
    for row in rows:
        assert row.n_chars == len(row.text)
        assert tuple(row)[2:4] + tuple(row)[5:] == ("en", None, "b", 7, "s", row.doc_id, None, 3)


def test_documents_without_a_language_get_one(spark, scratch):
    docs = documents(spark, {i: f"{STORY} {i}" for i in range(40)} | {50: STORY, 51: "12 + 34"})
    docs = docs.withColumn("lang", F.when(F.col("doc_id") < 50, F.col("lang")))
    kept = corpus_pipeline.known_language(spark, docs, scratch)
    assert kept.schema == docs.schema and kept.count() == 41
    assert kept.where("lang = 'en'").count() == 41


def test_documents_without_labels_stay(spark, scratch):
    docs = documents(spark, {1: None, 2: "", 3: "12 + 34", 4: STORY, 5: "ж", 6: "7 owls"})
    docs = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, scratch)
    assert kept.schema == docs.schema
    assert sorted(kept.collect()) == sorted(docs.where("doc_id > 3").collect())


def test_marked_rows_hold_all_ids(spark):
    """Every bit of a byte and every block is found again, for negative and null ids too."""
    rows = spark.range(-500, 500).select(F.col("id").alias("doc_id")).unionByName(
        spark.sql("SELECT CAST(NULL AS BIGINT) AS doc_id"))
    ids = rows.where("doc_id % 3 = 0")
    chosen = {row.doc_id for row in ids.collect()}
    assert {row.doc_id for row in marked(rows, ids).collect()} == chosen
    others = [row.doc_id for row in marked(rows, ids, "left_anti").collect()]
    assert len(others) == 1001 - len(chosen) and None in others and not chosen & set(others)


def test_texts_that_stay_are_not_shuffled(spark, scratch):
    """Only documents that may be copies go through the shuffled join."""
    docs = documents(spark, {1: STORY, 2: STORY, 3: "an owl", 4: None})
    docs = docs.unionAll(docs.where("doc_id = 3"))
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = corpus_pipeline.one_of_each_group(spark, docs, scratch)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(row.doc_id for row in kept.collect()) == [1, 3, 3, 4]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert "BroadcastHashJoin" in plan


def test_run_packs_what_is_left(spark, scratch):
    documents(spark, {1: STORY, 2: STORY, 3: "an owl", 4: None}).write.parquet(f"{scratch}/documents.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert {row.doc_id for row in rows} == {1, 3} and len({row.sequence_id for row in rows}) == 1


def test_run_without_documents(spark, scratch):
    documents(spark, {1: None}).where("false").write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
