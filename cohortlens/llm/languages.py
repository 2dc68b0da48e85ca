"""Language ID: spans of one language in texts that may mix several."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from cohortlens.llm.tables import held_out, read_documents, sampled

# Code points at which a script or group of scripts begins.
SCRIPTS = (0x41, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0x10A0, 0x1100, 0x1E00, 0x1F00,
           0x2C00, 0x3040, 0x3400, 0xA000, 0xAC00, 0xF900, 0x20000)
GRAMS = 1 << 15
TRAINING_TEXTS = 4_000
SWITCH = 12.0
CHARS = 4_000_000


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


class Words:
    """The words (runs of letters) of some texts, with the hashed trigrams of each.

    ``text`` says which text a word is from, ``size`` how many letters it has,
    ``script`` where its first letter falls in ``SCRIPTS``.
    """

    def __init__(self, texts: list[str | None]):
        lowered = [(text or "").lower() for text in texts]
        points = np.frombuffer((" " + " ".join(lowered) + " ").encode("utf-32-le"), np.uint32)
        is_letter = letters()[points]
        shown = np.where(is_letter, points, np.uint32(0))
        at = np.flatnonzero(is_letter)
        self.grams = ((shown[at - 1] * np.uint32(0x9E3779B1) ^ shown[at] * np.uint32(0x85EBCA6B)
                       ^ shown[at + 1] * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F)
                      >> np.uint32(32 - GRAMS.bit_length() + 1))
        self.starts = np.flatnonzero(~is_letter[at - 1])
        first = at[self.starts]
        self.size = np.diff(np.append(self.starts, len(at)))
        self.script = np.searchsorted(SCRIPTS, points[first], "right")
        ends = np.cumsum([len(text) + 1 for text in lowered])
        self.text = np.searchsorted(ends, first - 1, "right")


class LanguageModel:
    """Trigram log probabilities of each language, and the scripts it is written in."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        """``counts`` has a row per language: letters by trigram, then words by script."""
        self.languages = languages
        grams, scripts = counts[:, :GRAMS], counts[:, GRAMS:]
        shares = (grams + 0.2) / (grams.sum(1, keepdims=True) + 0.2 * GRAMS)
        self.scores = np.ascontiguousarray(np.log(shares).T.astype(np.float32))
        self.written = (scripts >= 0.01 * scripts.sum(1, keepdims=True)).T & (scripts.T > 0)

    def word_scores(self, words: Words) -> np.ndarray:
        """Log probability of each word in each language; languages of other scripts are out."""
        sums = np.add.reduceat(self.scores[words.grams], words.starts, axis=0)
        allowed = self.written[words.script]
        allowed |= ~allowed.any(1, keepdims=True)
        return np.where(allowed, sums, np.float32(-1e6))

    def labels(self, words: Words) -> np.ndarray:
        """The language of each word on its text's best path, where each switch costs ``SWITCH``.

        All texts move on together by one word at a time, the longest first, so
        that those still under way stay side by side.
        """
        scores = self.word_scores(words)
        begins = np.flatnonzero(np.diff(words.text, prepend=-1))
        lengths = np.diff(np.append(begins, len(scores)))
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = begins[order], lengths[order]
        # How many texts have a word at each place.
        under_way = np.searchsorted(-lengths, -np.arange(lengths[0]))
        came = np.empty(scores.shape, np.int16)
        stay = np.arange(scores.shape[1], dtype=np.int16)
        best = scores[begins]
        for i, n in enumerate(under_way[1:].tolist(), 1):
            at, behind = begins[:n] + i, best[:n]
            top = behind.argmax(1)[:, None]
            # Only differences matter, and they stay small however long the text is.
            behind = behind - np.take_along_axis(behind, top, 1)
            came[at] = np.where(behind >= -SWITCH, stay, top)
            best[:n] = np.maximum(behind, np.float32(-SWITCH)) + scores[at]
        path = np.empty(len(scores), np.int64)
        path[begins + lengths - 1] = best.argmax(1)
        for i in range(len(under_way) - 1, 0, -1):
            at = begins[:under_way[i]] + i
            path[at - 1] = came[at, path[at]]
        return path


def by_size(texts: list[str | None]) -> Iterator[slice]:
    """Slices of about ``CHARS`` characters, which bound the memory of the arrays."""
    start, chars = 0, 0
    for i, text in enumerate(texts):
        chars += len(text or "")
        if chars >= CHARS:
            yield slice(start, i + 1)
            start, chars = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def train(labelled: DataFrame, texts_each: int = TRAINING_TEXTS) -> LanguageModel | None:
    """Learn from about ``texts_each`` texts, or all there are, of each language in ``doc_id, text, lang``.

    Executors count trigrams and scripts; the driver gets one row per
    language and counter. ``None`` if there is nothing to learn from.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
            for lang in set(langs):
                own = [text for text, its in zip(texts, langs) if its == lang]
                for part in by_size(own):
                    words = Words(own[part])
                    total = counts.setdefault(lang, np.zeros(GRAMS + len(SCRIPTS) + 1, np.int64))
                    total[:GRAMS] += np.bincount(words.grams, minlength=GRAMS)
                    total[GRAMS:] += np.bincount(words.script, minlength=len(SCRIPTS) + 1)
        for lang, total in counts.items():
            feature = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(feature)), pa.array(feature.astype(np.int32)),
                 pa.array(total[feature])], ["lang", "feature", "n"])

    chosen = sampled(labelled.where("text is not null and lang is not null").select("doc_id", "lang"),
                     "doc_id", texts_each, "lang")
    rows = (labelled.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(run, "lang string, feature int, n long")
            .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(rows["lang"].to_pylist()))
    if not languages:
        return None
    counts = np.zeros((len(languages), GRAMS + len(SCRIPTS) + 1))
    row = np.searchsorted(languages, rows["lang"].to_numpy(zero_copy_only=False).astype(str))
    counts[row, rows["feature"].to_numpy()] = rows["n"].to_numpy()
    return LanguageModel(languages, counts)


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``row, lang, score, spans`` for every row; ``row`` holds the columns of ``docs``.

    ``spans`` lists ``(lang, words)`` in order. ``lang`` has the most letters,
    ``score`` their share. A text that is null or has no letter is ``und``
    with score 0 and no spans, and so is every text without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spans_type = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                rows = batch.column("row").slice(at, 2000)
                texts = rows.field(text_col).to_pylist()
                found = [x for part in by_size(texts) for x in found_in(texts[part], shared.value)]
                columns = [pa.array(column, kind) for column, kind in zip(
                    zip(*found), (pa.string(), pa.float64(), spans_type))]
                yield pa.RecordBatch.from_arrays([rows, *columns], ["row", "lang", "score", "spans"])

    rows = docs.select(F.struct(*docs.columns).alias("row"))
    found = StructType.fromDDL("lang string, score double, spans array<struct<lang:string,words:int>>")
    return rows.mapInArrow(run, StructType([*rows.schema.fields, *found.fields]))


def found_in(texts: list[str | None], model: LanguageModel | None) -> list[tuple]:
    """Language, score and spans of each text."""
    found = [("und", 0.0, [])] * len(texts)
    words = Words(texts)
    if model is None or not len(words.text):
        return found
    labels = model.labels(words)
    count = len(model.languages)
    sizes = np.bincount(words.text * count + labels, words.size, len(texts) * count)
    sizes = sizes.reshape(len(texts), count)
    # A span starts where the text or the label changes.
    begins = np.flatnonzero(np.diff(words.text * count + labels, prepend=-1))
    lengths = np.diff(np.append(begins, len(labels)))
    spans: dict[int, list] = {}
    for text, label, length in zip(words.text[begins].tolist(), labels[begins].tolist(),
                                   lengths.tolist()):
        spans.setdefault(text, []).append({"lang": model.languages[label], "words": length})
    for text, its in spans.items():
        top = int(sizes[text].argmax())
        found[text] = (model.languages[top], float(sizes[text, top] / sizes[text].sum()), its)
    return found


def learned_languages(docs: DataFrame) -> LanguageModel | None:
    """The model of the labelled documents that aren't held out."""
    return train(docs.where(~held_out()).select("doc_id", "text", "lang"))


def any_language() -> LanguageModel:
    """A model for texts without labels: it tells no languages apart, and calls all words ``mul``."""
    return LanguageModel(["mul"], np.zeros((1, GRAMS + len(SCRIPTS) + 1)))


def document_languages(spark: SparkSession, table_folder: str) -> DataFrame:
    """The language of every document."""
    docs = read_documents(spark, table_folder)
    found = identify(docs.select("doc_id", "text"), learned_languages(docs))
    return found.select("row.doc_id", F.col("lang").alias("lang_pred"), "score").select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
