"""Quality classifier: logistic regression over hashed word n-grams."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortlens.llm.tables import held_out, read_documents, sampled

WORDS = re.compile(r"\w+|[^\w\s]+")
BITS = 18
TRAINING_ROWS = 10_000
THRESHOLD = 0.3


class WordHashes(dict):
    """Hashes of words, remembered up to a bounded number of them."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 100_000:
            self.clear()
        self[word] = code = zlib.crc32(word.encode())
        return code


word_hashes = WordHashes()


def features(text: str | None) -> np.ndarray:
    """The distinct hashed words and word pairs of a text, with one for every text (the bias).

    A word said twice in a row is the same pair, whatever the word.
    """
    words = WORDS.findall((text or "").lower())
    codes = np.fromiter(map(word_hashes.__getitem__, words), np.uint32, len(words))
    pairs = codes[:-1] * np.uint32(0x9E3779B1) ^ codes[1:] * np.uint32(0x85EBCA6B)
    pairs[codes[:-1] == codes[1:]] = 1 << 31
    hashed = np.concatenate([codes * np.uint32(0xC2B2AE35), pairs]) >> np.uint32(32 - BITS)
    return np.unique(np.append(hashed, np.uint32(0)))


class FollowTheLeader:
    """Logistic regression trained with follow-the-regularised-leader updates.

    Each weight has its own falling step size; the L1 term keeps the weights
    of uninformative features at exactly 0. A text's features share a fixed
    length, so long texts don't get surer scores for being long.
    """

    def __init__(self, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.3, l2: float = 1.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        step = (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / step

    def learn(self, at: np.ndarray, label: int) -> None:
        weights, value = self.weights(at), scale(at)
        gradient = (sigmoid(value * weights.sum()) - label) * value
        grown = self.n[at] + gradient * gradient
        self.z[at] += gradient - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.alpha * weights
        self.n[at] = grown


def scale(at: np.ndarray) -> float:
    return 8 / np.sqrt(len(at))


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS,
          passes: int = 4) -> np.ndarray:
    """Weights learned from the texts of about ``rows`` labelled documents.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, label`` (0 or
    1). The documents are picked by a hash of the id. Executors hash their
    words; only the bounded feature lists reach the driver, which makes the
    updates. Without labels all weights are 0, and so all scores 0.5.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.binary())],
                                             ["label", "features"])

    chosen = sampled(labels, "doc_id", rows)
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "label")), "doc_id")
              .select(F.col("label").cast("int").alias("label"), "text")
              .mapInArrow(run, "label int, features binary").toArrow().to_pylist())
    model = FollowTheLeader()
    order = np.random.default_rng(7)
    sample.sort(key=lambda row: (zlib.crc32(row["features"]), row["label"]))
    for _ in range(passes):
        for i in order.permutation(len(sample)):
            model.learn(np.frombuffer(sample[i]["features"], np.uint32), sample[i]["label"])
    return model.weights().astype(np.float32)


def score(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``doc_id, score``: how likely label 1 is, from 0 to 1.

    Null and empty texts get the score of a text without words. Each row is
    scored on its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1).to_pylist():
                at = features(text)
                found.append(sigmoid(scale(at) * float(shared.value[at].sum())))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())],
                                             ["doc_id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, table_folder: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones not held out."""
    docs = read_documents(spark, table_folder).select("doc_id", "text")
    labels = (spark.read.parquet(f"{table_folder}/labels.parquet")
              .where(F.col("quality").isin(0, 1) & ~held_out())
              .select("doc_id", F.col("quality").alias("label")))
    weights = train(docs, labels)
    return score(docs, weights).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

