"""Line dedup: an index of line hashes, kept as levelled sorted runs."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cohortlens.llm.tables import read_documents, stored, with_value

STRIPPED = " \t\n\x0b\f\r"
LEAST_CHARS = 20
LEAST_DOCS = 3
# Documents are indexed in at least so many batches, and in more if one would be larger than this.
BATCHES = 5
BATCH_DOCS = 100_000_000


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case.

    ``lower`` is the same as that on ASCII text and much faster.
    """
    bare = F.btrim(line, F.lit(STRIPPED))
    return (F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare))
            .otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)))


def hashed_lines(docs: DataFrame) -> DataFrame:
    """The lines long enough to count: ``doc_id, body, nth, h1, h2``.

    ``h1, h2`` are 128 bits of hash; ``body`` tells repeated rows of one id apart.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("body"),
                        F.posexplode(F.split("text", "\n", -1)).alias("nth", "line"))
    return (lines.where(F.char_length(F.btrim("line", F.lit(STRIPPED))) >= LEAST_CHARS)
            .withColumn("line", line_key(F.col("line")))
            .select("doc_id", "body", "nth", F.xxhash64("line").alias("h1"),
                    F.xxhash64(F.lit(1), "line").alias("h2")))


class LineRuns:
    """Sorted runs of line hashes, each with how many documents hold it and the largest id.

    A new batch merge-anti-joins the runs: lines that are settled there (held
    by enough documents, one with a larger id than any of the batch) can't
    change and are left out; the others become a run of their own. When a
    level has ``fanout`` runs, they are merged into one run of the next level,
    so each line is rewritten a logarithmic number of times.
    """

    def __init__(self, least_docs: int = LEAST_DOCS, fanout: int = 4):
        self.least_docs, self.fanout = least_docs, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of documents' lines; a document belongs to one batch only."""
        own = (lines.groupBy("h1", "h2", "doc_id").agg(F.lit(1).alias("n"))
               .groupBy("h1", "h2").agg(F.sum("n").alias("docs"), F.max("doc_id").alias("last")))
        for run in self.runs():
            settled = (run.where(F.col("docs") >= self.least_docs)
                       .select("h1", "h2", F.col("last").alias("settled")).hint("merge"))
            own = own.join(settled, (own.h1 == settled.h1) & (own.h2 == settled.h2)
                           & (settled.settled >= own.last), "left_anti")
        self.levels[0].append(self._run(own))
        for depth, level in enumerate(self.levels):
            if len(level) >= self.fanout:
                self.levels[depth] = []
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(self._run(self._merged(level)))
                break

    def repeated(self) -> DataFrame:
        """The lines that enough documents hold, merged over all runs."""
        return self._run(self._merged(self.runs()).where(F.col("docs") >= self.least_docs))

    @staticmethod
    def _run(lines: DataFrame) -> DataFrame:
        return stored(lines.sortWithinPartitions("h1", "h2"), "line-run")

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.unionAll(run)
        return rows.groupBy("h1", "h2").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))


def indexed_lines(docs: DataFrame) -> DataFrame:
    """Lines that enough of the documents ``doc_id, text`` hold, by adding them to the runs in batches.

    The hashes are written once, a part for each batch. All rows of one id are
    in one batch, so they count as one document.
    """
    batches = max(BATCHES, -(-docs.count() // BATCH_DOCS))
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int").alias("batch")
    lines = stored(hashed_lines(docs).select("h1", "h2", "doc_id", batch), "lines", "batch")
    index = LineRuns()
    for i in range(batches):
        index.add(lines.where(F.col("batch") == i))
    return index.repeated()


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Drop lines that three or more documents hold, except in the one with the largest id.

    A line's key is the line stripped of white space, with A-Z in lower case,
    and counts from 20 characters on; every line with a dropped key goes. A
    null or empty text is one empty line. Repeated rows of one id count as one
    document. Returns ``doc_id, n_lines, n_dropped, text`` for every row, and
    the columns in ``keep`` as they are.
    """
    def plain(rows: DataFrame, *more: str) -> DataFrame:
        return rows.select(F.col(id_col).alias("doc_id"),
                           F.coalesce(F.col(text_col), F.lit("")).alias("text"), *more)

    texts, repeated = plain(docs, *keep), indexed_lines(plain(docs))
    places = (hashed_lines(texts).join(repeated, ["h1", "h2"])
              .where(F.col("doc_id") < F.col("last"))
              .groupBy("doc_id", "body")
              .agg(F.array_sort(F.collect_set("nth")).alias("dropped")))
    dropped = F.coalesce("dropped", F.array().cast("array<int>"))
    return (texts.withColumn("body", F.xxhash64("text"))
            .join(places, ["doc_id", "body"], "left")
            .select("doc_id", *keep, (F.regexp_count("text", F.lit("\n")) + 1).cast("long").alias("n_lines"),
                    F.size(dropped).cast("long").alias("n_dropped"),
                    F.when(F.col("dropped").isNull(), F.col("text"))
                    .otherwise(with_value(F.split("text", "\n", -1), _without)).alias("text")))


def _without(lines: Column) -> Column:
    """The lines joined again without those at ``dropped``: the stretches between them."""
    edges = F.concat(F.array(F.lit(-1)), "dropped", F.array(F.size(lines)))
    return with_value(edges, lambda edges: F.array_join(F.flatten(F.transform(
        F.slice(edges, 2, F.size(edges)), lambda end, i: F.slice(
            lines, F.element_at(edges, i + 1) + 2, end - F.element_at(edges, i + 1) - 1))), "\n"))


def document_lines(spark: SparkSession, table_folder: str) -> DataFrame:
    """Every document's line counts and the digest of the text that stays."""
    docs = read_documents(spark, table_folder)
    return (drop_repeated_lines(docs)
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))
