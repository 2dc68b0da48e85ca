"""Substring dedup: content-defined chunks, cut by a gear hash, find the passages that documents share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortlens.llm.tables import read_documents, stored

# A passage counts from this many bytes on.
LEAST_BYTES = 128
# Bytes that the gear hash covers, and places of which at least one is a cut.
HASHED = 16
SPREAD = 40
# Fewer equal bytes beside a passage are taken for chance.
CHANCE_BYTES = 16
GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, np.uint32)
# Stands for the bytes beyond the ends of a text; UTF-8 has no such byte.
OUTSIDE = b"\xff"


def certain_bytes(least_bytes: int = LEAST_BYTES) -> int:
    """The length from which a shared passage is always found, wherever it stands."""
    return least_bytes + 4 * SPREAD + HASHED - 4


def chunk_cuts(data: np.ndarray) -> np.ndarray:
    """Where the chunks of a text's bytes begin, and its end.

    The text is cut where the hash of the next ``HASHED`` bytes is the lowest
    among ``SPREAD`` neighbouring places. So cuts depend on the nearby bytes
    only, and come back at the same bytes after an insertion.

    The gear hash adds up a random number for each byte, shifted left once
    per step, so a byte falls out after ``HASHED`` steps of two bits.
    """
    ends = [0, len(data)]
    if len(data) < SPREAD + HASHED:
        return np.array(ends)
    rolled, width = GEAR[data], 1
    while width < HASHED:
        older = np.zeros_like(rolled)
        older[width:] = rolled[:-width] << np.uint32(2 * width)
        rolled, width = rolled + older, 2 * width
    hashes = rolled[HASHED - 1:].astype(np.uint64)
    lowest, width = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64), 1
    while width < SPREAD:
        step = min(width, SPREAD - width)
        lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
    cuts = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return np.concatenate([ends[:1], cuts[(np.diff(cuts, prepend=0) != 0)], ends[1:]])


def chunk_groups(data: bytes, least_bytes: int = LEAST_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and digest of each chunk with the following ones that make ``least_bytes``."""
    cuts = chunk_cuts(np.frombuffer(data, np.uint8))
    last = np.searchsorted(cuts, cuts + least_bytes)
    starts = cuts[last < len(cuts)]
    ends = cuts[last[last < len(cuts)]]
    digests = np.array([xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())],
                       np.uint64).view(np.int64)
    # In a stretch that repeats itself, equal groups follow each other closely: one for each
    # length of a group covers it.
    fresh = np.append(True, digests[1:] != digests[:-1])[:len(digests)]
    nth = (starts - starts[fresh][np.cumsum(fresh) - 1]) // least_bytes
    kept = fresh | (np.diff(nth, prepend=0) != 0)
    return starts[kept], (ends - starts)[kept], digests[kept]


def text_chunks(docs: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """The chunk groups of each text: ``doc_id, start, length, digest``, and ``again`` if an earlier one is equal."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                row, columns = [], []
                for i, data in enumerate(part.column(1).to_pylist()):
                    starts, lengths, digests = chunk_groups(data, least_bytes)
                    repeated = np.ones(len(digests), bool)
                    repeated[np.unique(digests, return_index=True)[1]] = False
                    row.append(np.full(len(starts), i))
                    columns.append((starts.astype(np.int32), lengths.astype(np.int32), digests, repeated))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(np.concatenate(row))),
                     *(pa.array(np.concatenate(column)) for column in zip(*columns))],
                    ["doc_id", "start", "length", "digest", "again"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.where(F.octet_length("text") >= least_bytes)
            .select("doc_id", F.col("text").cast("binary"))
            .mapInArrow(run, f"doc_id {kind}, start int, length int, digest long, again boolean"))


def repeated_passages(docs: DataFrame, least_bytes: int = LEAST_BYTES, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Passages of a document that already stand in one with a smaller id.

    A row ``doc_id, start, length, first_doc_id`` says that these bytes of
    UTF-8, at least ``least_bytes``, stand in ``first_doc_id`` in one piece.
    Passages from several documents may overlap, but none lies within
    another; of documents that hold nearly the same one, the smallest id
    counts. Null and empty texts have none. Repeated rows of one id count once.

    Chunks are looked up by the digest of as many as make ``least_bytes``, in
    the smallest id that holds them. As each such group is a passage by itself,
    none is missed because a smaller id holds a part only. A passage of
    :func:`certain_bytes` has a whole group wherever it stands, so it is always
    found; a shorter one may lie between the cuts.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    groups = text_chunks(texts, least_bytes)
    shared = stored(groups.groupBy("digest")
                    .agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"),
                         F.min_by("start", F.when(~F.col("again"), F.col("doc_id"))).alias("first_start"))
                    .where("first_doc_id < last").drop("last"), "shared-chunks")
    later = groups.drop("again").join(shared, "digest").where(F.col("doc_id") > F.col("first_doc_id"))
    runs = stored(_joined(later, kind), "passage-runs")
    return (_joined(_extended(runs, texts, least_bytes), kind, least_bytes)
            .select("doc_id", "start", "length", "first_doc_id"))


def _joined(pieces: DataFrame, kind: str, least_bytes: int = 0) -> DataFrame:
    """Join pieces that touch or overlap in both documents, then drop those that are short or within others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = batch.column("pieces")
            fields = pieces.flatten()
            if not len(fields):
                continue
            row = np.repeat(np.arange(batch.num_rows), pieces.value_lengths().to_numpy())
            start, length, there = (fields.field(i).to_numpy().astype(np.int64) for i in (0, 1, 3))
            source = fields.field(2).dictionary_encode().indices.to_numpy()
            order = np.lexsort((start, there - start, source, row))
            row, start, length, there, source = (x[order] for x in (row, start, length, there, source))
            # Places are counted on from one pair of documents and shift to the next.
            new = np.diff(row, prepend=-1) != 0
            new |= (np.diff(source, prepend=-1) != 0) | (np.diff(there - start, prepend=0) != 0)
            base = np.cumsum(new) << 32
            ends = np.maximum.accumulate(base + start + length)
            begins = np.flatnonzero(np.append(True, (base + start)[1:] > ends[:-1]))
            lasts = np.append(begins[1:], len(row)) - 1
            length = (ends - base)[lasts] - start[begins]
            row, start, there, order = row[begins], start[begins], there[begins], order[begins]
            if least_bytes:
                long = np.flatnonzero(length >= least_bytes)
                long = long[np.lexsort((-length[long], start[long], row[long]))]
                ids = fields.field(2).take(pa.array(order[long])).to_pylist()
                long = long[_telling(row[long].tolist(), start[long].tolist(),
                                     (start + length)[long].tolist(), ids)]
                row, start, length, there, order = (x[long] for x in (row, start, length, there, order))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length),
                 fields.field(2).take(pa.array(order)), pa.array(there)],
                ["doc_id", "start", "length", "first_doc_id", "first_start"])

    piece = F.struct("start", "length", "first_doc_id", "first_start")
    return (pieces.groupBy("doc_id").agg(F.array_sort(F.collect_set(piece)).alias("pieces"))
            .mapInArrow(run, f"doc_id {kind}, start long, length long, first_doc_id {kind}, first_start long"))


def _telling(rows: list, starts: list, ends: list, ids: list) -> list[int]:
    """Which passages, sorted by row and start, aren't already told by the ones beside them.

    Next to a passage a few bytes more may be equal by chance. So of two
    documents that hold the same passage but for a few bytes, the smaller id counts.
    """
    kept: list[int] = []
    for i, (row, start, end, source) in enumerate(zip(rows, starts, ends, ids)):
        while kept and rows[kept[-1]] == row:
            last = kept[-1]
            few = 1 if ids[last] == source else CHANCE_BYTES
            more = end - max(ends[last], start)
            less = min(start, ends[last]) - starts[last] + max(ends[last] - end, 0)
            if more < few and (less >= few or ids[last] <= source):
                break
            if less >= few:
                kept.append(i)
                break
            kept.pop()
        else:
            kept.append(i)
    return kept


def _extended(runs: DataFrame, texts: DataFrame, reach: int) -> DataFrame:
    """Extend runs byte by byte in both documents, by up to ``reach`` bytes on each side."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data, places = batch.column("text")[i].as_py(), batch.column("places").slice(i, 1).flatten()
                start, length = places.field(0), places.field(1)
                sides = [(data[max(a - reach, 0):a][::-1].ljust(reach, OUTSIDE),
                          data[a + n:a + n + reach].ljust(reach, OUTSIDE))
                         for a, n in zip(start.to_pylist(), length.to_pylist())]
                before, after = zip(*sides)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array([i] * len(places))), start, length,
                     pa.array(before, pa.binary()), pa.array(after, pa.binary())],
                    ["doc_id", "start", "length", "before", "after"])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            more = []
            for side in ("before", "after"):
                here, there = (np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint8)
                               .reshape(-1, reach) for name in (side, f"first_{side}"))
                same = (here == there) & (here != OUTSIDE[0])
                more.append(np.where(same.all(1), reach, same.argmin(1)))
            start, length, there = (batch.column(name).to_numpy()
                                    for name in ("start", "length", "first_start"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(start - more[0]), pa.array(length + more[0] + more[1]),
                 batch.column("first_doc_id"), pa.array(there - more[0])], names)

    names, kind = runs.columns, runs.schema["doc_id"].dataType.simpleString()
    places = (runs.select("doc_id", "start", "length")
              .unionAll(runs.select("first_doc_id", "first_start", "length"))
              .groupBy("doc_id").agg(F.collect_set(F.struct("start", "length")).alias("places")))
    sides = stored(texts.select("doc_id", F.col("text").cast("binary").alias("text")).join(places, "doc_id")
                   .mapInArrow(cut, f"doc_id {kind}, start long, length long, before binary, after binary"),
                   "passage-sides")
    first = sides.toDF("first_doc_id", "first_start", "length", "first_before", "first_after")
    return (runs.join(sides, ["doc_id", "start", "length"])
            .join(first, ["first_doc_id", "first_start", "length"]).mapInArrow(extend, runs.schema))


def document_passages(spark: SparkSession, table_folder: str) -> DataFrame:
    """Long passages that documents repeat from earlier ones."""
    return repeated_passages(read_documents(spark, table_folder))
