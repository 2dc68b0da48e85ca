"""Best-fit packing: documents' token pieces into as few fixed-size sequences as possible."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortlens.llm.byte_pairs import byte_pairs, tokenizer_file
from cohortlens.llm.tables import read_documents, stored, with_fields

# The ranks hold the same vocabulary as byte_bpe_50k.json, and give the same ids.
RANKS = "byte_bpe_50k.tiktoken"
CAPACITY = 2048
END = 0


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's token ids and the id ``END``, in pieces of at most ``capacity``.

    Only longer documents are cut, and only their first piece may be shorter
    than ``capacity``. Null and empty texts are the one id ``END``. Returns
    ``doc_id, piece, start, length, ids``; ``ids`` holds little-endian
    unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_pairs(ranks_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                row, piece, start, ids = [], [], [], []
                for i, text in enumerate(part.column(1).to_pylist()):
                    tokens = np.append(codec.encode(text or ""), np.uint32(END)).astype("<u4")
                    first = (len(tokens) - 1) % capacity + 1
                    cuts = [0, *range(first, len(tokens) + 1, capacity)]
                    row += [i] * (len(cuts) - 1)
                    piece += range(len(cuts) - 1)
                    start += cuts[:-1]
                    ids += [tokens[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row, pa.int32())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids binary")


def best_pattern(values: np.ndarray, capacity: int) -> Counter:
    """The lengths that fill one sequence with the highest total value (an unbounded knapsack)."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        totals = values[1:room + 1] + best[room - 1::-1][:room]
        pick = int(totals.argmax())
        best[room], last[room] = totals[pick], pick + 1
        if best[room - 1] >= best[room]:
            best[room], last[room] = best[room - 1], 0
    pattern, room = Counter(), capacity
    while room:
        pattern[int(last[room])] += 1
        room -= int(last[room]) or 1
    del pattern[0]
    return pattern


def fractional_patterns(counts: np.ndarray, capacity: int, step: float = 1.0) -> list:
    """Patterns and how often to use each, from the linear program over all patterns.

    Every length has a price. The pattern worth most at these prices is used
    for a while, and the prices of its lengths fall by a factor, the more the
    larger the part of their pieces it takes (multiplicative weights). A round
    for every four lengths covers most pieces.
    """
    present = counts > 0
    prices = np.where(present, np.arange(capacity + 1) / capacity, 0.0)
    use: dict[tuple, float] = {}
    covered = np.zeros(capacity + 1)
    for _ in range(max(100, int(present.sum()) // 4)):
        pattern = best_pattern(prices, capacity)
        lengths = np.fromiter(pattern, int)
        times = np.fromiter(pattern.values(), float)
        amount = float((counts[lengths] / times).min())
        key = tuple(sorted(pattern.items()))
        use[key] = use.get(key, 0.0) + amount
        covered[lengths] += amount * times
        prices[lengths] *= np.exp(-step * amount * times / counts[lengths])
    scale = float(np.median(covered[present] / counts[present])) or 1.0
    return sorted(((amount / scale, key) for key, amount in use.items()), reverse=True)


def packing_plan(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[tuple, int]]:
    """Patterns ``((length, times), ...)`` and whole numbers of sequences that hold all pieces.

    ``counts[n]`` is the number of pieces of length ``n``. The fractional
    patterns are rounded down and the program is solved again for what is
    left, while that places more; best fit, longest first, places the rest,
    whose size depends on the number of patterns and not of pieces.
    """
    left, plan = counts.astype(np.int64).copy(), []
    if left[capacity]:
        plan.append((((capacity, 1),), int(left[capacity])))
        left[capacity] = 0
    while left.any():
        before = left.sum()
        for amount, pattern in fractional_patterns(left, capacity):
            times = min(int(amount), *(int(left[length]) // n for length, n in pattern))
            if times > 0:
                plan.append((pattern, times))
                for length, n in pattern:
                    left[length] -= n * times
        if left.sum() > 0.5 * before:
            break
    return plan + best_fit(left, capacity)


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple, int]]:
    """Place pieces, longest first, where they leave the least room; equal steps are made at once."""
    rooms: list[int] = []
    open_at: dict[int, Counter] = {}

    def put(room: int, pattern: tuple, n: int) -> None:
        if room not in open_at:
            insort(rooms, room)
            open_at[room] = Counter()
        open_at[room][pattern] += n

    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                put(capacity - each * length, ((length, each),), left // each)
                if left % each:
                    put(capacity - left % each * length, ((length, left % each),), 1)
                break
            room = rooms[at]
            pattern, n = next(iter(open_at[room].items()))
            each = min(room // length, left)
            times = min(n, left // each)
            open_at[room][pattern] -= times
            if not open_at[room][pattern]:
                del open_at[room][pattern]
            if not open_at[room]:
                del open_at[room]
                rooms.pop(at)
            put(room - each * length, (*pattern, (length, each)), times)
            left -= each * times
    return [(pattern, n) for patterns in open_at.values() for pattern, n in patterns.items() if n]


def slots(plan: list[tuple[tuple, int]]) -> np.ndarray:
    """Where the pieces of a length go: ``length, first, sequence, each, offset``, sorted.

    The pieces of a length are numbered from 0; those from ``first`` on fill
    ``each`` places from ``offset`` in sequences from ``sequence`` on.
    """
    rows, taken, sequence = [], Counter(), 0
    for pattern, times in plan:
        offset = 0
        for length, each in pattern:
            rows.append((length, taken[length], sequence, each, offset))
            taken[length] += each * times
            offset += each * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY, order: str = "doc_id") -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, each sequence gapless from 0.

    ``pieces`` has a ``length`` from 1 to ``capacity``; its other columns stay
    as they are. The driver sees only the histogram of lengths. Pieces are
    numbered within their length by sorting them over all tasks, so a length
    that many pieces share is spread over many tasks. Without pieces the
    result is empty.
    """
    # Sorting over all tasks reads its input twice, so the pieces are written first.
    pieces = stored(pieces, "pieces")
    # The table fixes each piece's place, whichever executor computes it again.
    placed = stored(pieces.repartitionByRange("length", order).sortWithinPartitions("length", order)
                    .withColumn("at", F.monotonically_increasing_id()), "sorted-pieces")
    part = F.shiftright("at", 33)
    # A row for each task and length: as the tasks share out the lengths in
    # order, there are at most as many rows as tasks and lengths together.
    firsts = (placed.groupBy("length", part.alias("part"))
              .agg(F.min("at").alias("at"), F.count(F.lit(1)).alias("n")).toArrow().to_pandas()
              .sort_values(["length", "part"], ignore_index=True))
    counts = np.bincount(firsts["length"], firsts["n"], capacity + 1).astype(np.int64)
    before = (firsts.groupby("length")["n"].cumsum() - firsts["n"]).to_numpy()
    keys = firsts["length"].to_numpy() << 48 | firsts["part"].to_numpy()
    shared = pieces.sparkSession.sparkContext.broadcast(
        (keys, firsts["at"].to_numpy(), before, slots(packing_plan(counts, capacity))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, first_at, before, table = shared.value
        starts = table[:, 0] << 40 | table[:, 1]
        for batch in batches:
            length, at = (batch.column(name).to_numpy() for name in ("length", "at"))
            task = np.searchsorted(keys, length << 48 | at >> 33)
            number = at - first_at[task] + before[task]
            slot = table[np.searchsorted(starts, length << 40 | number, "right") - 1]
            nth = number - slot[:, 1]
            columns = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array(slot[:, 2] + nth // slot[:, 3]),
                           pa.array(slot[:, 4] + nth % slot[:, 3] * length)],
                names + ["sequence_id", "offset"])

    names = pieces.columns
    return placed.mapInArrow(run, with_fields(pieces, sequence_id="long", offset="long"))


def packed_documents(spark: SparkSession, table_folder: str) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids."""
    return pack_texts(read_documents(spark, table_folder))


def pack_texts(docs: DataFrame) -> DataFrame:
    """Token pieces of ``docs`` and their places, with checksums instead of the ids."""
    pieces = token_pieces(docs, tokenizer_file(RANKS))
    return pack(pieces.select("doc_id", "piece", "start", "length",
                              F.crc32("ids").alias("ids_crc32")))
