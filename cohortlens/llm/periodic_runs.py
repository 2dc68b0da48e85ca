"""Periodic stretches of words: an enhanced suffix array finds them, and their repeats are dropped.

A run is a stretch of words that repeats its first ``period`` words for as long
as the text allows, such as a looping crawl or a stuck generator leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortlens.llm.tables import read_documents

LEAST_WORDS = 6
LEAST_PERIODS = 4
# Words of many short texts that share one suffix array; a longer text has its own.
GROUP_WORDS = 100_000
# Suffixes that are looked up at a time.
LOOKUPS = 1_000_000
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class SuffixArray:
    """The sorted suffixes of a row of numbers, the last of which occurs only once.

    ``levels[k]`` gives two places the same value if and only if the next
    ``2**k`` numbers are the same there; in the last one all values differ.
    They come from sorting by prefixes of doubled length, where only the
    suffixes that still tie with others are sorted again.
    """

    def __init__(self, numbers: np.ndarray):
        n = len(numbers)
        self.order = np.argsort(numbers, kind="stable")
        self.levels: list[np.ndarray] = []
        place, rank, width = np.arange(n), np.zeros(n, np.int32), 0
        key = numbers[self.order]
        while True:
            new = np.concatenate([[True], key[1:] != key[:-1]]) if len(key) else np.ones(0, bool)
            rank = rank.copy()
            rank[self.order[place]] = np.maximum.accumulate(np.where(new, place, 0))
            self.levels.append(rank)
            place = place[~(new & np.append(new[1:], True))]
            if not len(place):
                return
            width = 2 * width or 1
            tied = self.order[place]
            key = rank[tied].astype(np.int64) * n + rank[tied + width]
            by_key = np.argsort(key)
            self.order[place], key = tied[by_key], key[by_key]

    def shared_length(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers are the same from the places ``a`` and ``b`` on."""
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            length += (self.levels[k][a + length] == self.levels[k][b + length]).astype(np.int64) << k
        return length

    def shared_length_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers are the same up to the places ``a`` and ``b > a``, themselves excluded."""
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            at = a - length - (1 << k)
            same = (at >= 0) & (self.levels[k][np.maximum(at, 0)] == self.levels[k][np.maximum(at + b - a, 0)])
            length += same.astype(np.int64) << k
        return length

    def squares(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and period of every square (a stretch and its repeat) that can't move on by one number.

        The suffixes that share their first ``depth`` numbers form an interval
        of the sorted suffixes. Wherever it splits, each suffix ``i`` of the
        smaller part looks up whether suffix ``i + depth`` or ``i - depth`` is
        in the other part, by its place in the order.
        """
        depth = np.concatenate([[-1], self.shared_length(self.order[:-1], self.order[1:])])
        first, last = _interval_bounds(depth.tolist())
        split = np.flatnonzero(depth > 0)
        depth, first, last = depth[split], first[split], last[split]
        left = split - first <= last - split
        low, high = np.where(left, first, split), np.where(left, split, last)
        other_low, other_high = np.where(left, split, first), np.where(left, last, split)
        upto, starts, periods = np.cumsum(high - low), [], []
        at = 0
        while at < len(split):
            to = max(at + 1, np.searchsorted(upto, (upto[at - 1] if at else 0) + LOOKUPS, "right"))
            size = (high - low)[at:to]
            of = np.repeat(np.arange(at, to), size)
            suffix = self.order[np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size) + low[of]]
            for step in (depth[of], -depth[of]):
                place = self.levels[-1][np.maximum(suffix + step, 0)]
                hit = (suffix + step >= 0) & (place >= other_low[of]) & (place < other_high[of])
                starts.append(np.minimum(suffix, suffix + step)[hit])
                periods.append(depth[of][hit])
            at = to
        return (np.concatenate(starts), np.concatenate(periods)) if starts else (split, split)


def _interval_bounds(depth: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each split, where the suffixes before and after it that share its depth begin and end."""
    first, last, waiting = [0] * len(depth), [len(depth)] * len(depth), [0]
    for k in range(1, len(depth)):
        while depth[waiting[-1]] > depth[k]:
            last[waiting.pop()] = k
        first[k] = waiting[-1]
        waiting.append(k)
    return np.array(first), np.array(last)


def find_runs(numbers: np.ndarray, least_words: int, least_periods: int) -> tuple[np.ndarray, ...]:
    """Start, end and smallest period of the long runs, by start and period.

    Each square is moved to the left for as long as it stays one, which gives
    its run. Squares of several periods in one run are the same stretch, whose
    period is the smallest of theirs.
    """
    suffixes = SuffixArray(numbers)
    start, period = suffixes.squares()
    end = start + 2 * period
    start = start - suffixes.shared_length_before(start, start + period)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    keep = new & (end - start >= np.maximum(least_words, least_periods * period))
    start, end, period = start[keep], end[keep], period[keep]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _groups(texts: pa.Array) -> Iterator[tuple[int, list[list[bytes]]]]:
    """The words of the texts, in groups of about ``GROUP_WORDS``, with the place of the first text."""
    at, group, size = 0, [], 0
    for i, text in enumerate(texts):
        words = (text.as_py() or b"").split()
        if group and size + len(words) > GROUP_WORDS:
            yield at, group
            at, group, size = i, [], 0
        group.append(words)
        size += len(words)
    if group:
        yield at, group


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS,
                  least_periods: int = LEAST_PERIODS) -> DataFrame:
    """Find the runs of each text and drop their repeats.

    Words are what white space (space, tab, line ends) separates. A run has at
    least ``least_words`` words and ``least_periods`` periods. Returns for each
    row of ``docs`` its ``doc_id``, the ``runs`` (``start`` and ``length`` in
    words, ``period``) by start and then period, and the ``text`` without the
    words that any run repeats, the others joined by one space. A null or empty
    text has no runs and gives an empty text. Repeated rows stay; further
    columns aren't read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, group in _groups(batch.column("text").cast(pa.binary())):
                # Every text has numbers of its own, so suffixes of different texts never tie.
                numbers, begins = [], []
                for words in group:
                    begins.append(len(numbers))
                    seen, base = {}, len(numbers)
                    numbers += [seen.setdefault(word, base + len(seen)) for word in words]
                    numbers.append(base + len(seen))
                start, end, period = find_runs(np.array(numbers), least_words, least_periods)
                change = np.zeros(len(numbers) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, end, -1)
                repeated = np.cumsum(change) > 0
                offsets = np.append(np.searchsorted(start, begins), len(start))
                begins = np.array(begins)
                of = np.repeat(np.arange(len(group)), np.diff(offsets))
                runs = pa.StructArray.from_arrays(
                    [pa.array(column) for column in (start - begins[of], end - start, period)], fields=list(RUN))
                kept = []
                for words, begin in zip(group, begins.tolist()):
                    drop = repeated[begin:begin + len(words)]
                    if drop.any():
                        words = [words[i] for i in np.flatnonzero(~drop)]
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(group)),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs),
                     pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
             "runs array<struct<start: long, length: long, period: long>>, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document, its number of runs, the one with the most periods, and checksums.

    Ties go to the smallest start, then the smallest period. ``runs_sha256`` is
    over a line ``start,length,period`` for each run, ``collapsed_sha256`` over
    the text without repeats.
    """
    strongest = F.array_max(F.transform("runs", lambda run: F.struct(
        (run.length / run.period).alias("periods"), (-run.start).alias("before"),
        (-run.period).alias("shorter"), run.length.alias("length"))))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run.start, run.length, run.period))
    return (collapse_runs(docs).withColumn("strongest", strongest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("strongest.before")).alias("start"), F.col("strongest.length").alias("length"),
        (-F.col("strongest.shorter")).alias("period"),
        F.expr("1000 * strongest.length div -strongest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256)
        .alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256")))


def document_runs(spark: SparkSession, table_folder: str) -> DataFrame:
    """Runs of words in all documents."""
    return run_report(read_documents(spark, table_folder))
