"""Near-duplicate vectors: an inverted multi-index over vector halves, then exact cosines."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cohortlens.llm.components import components
from cohortlens.llm.tables import sampled, stored, with_fields

LEAST_COSINE = 0.98
TARGET_RECALL = 0.999
SAMPLE_ROWS = 5_000
CELL_ROWS = 800
MOST_CODEWORDS = 512
CHUNK_ROWS = 500
# Vectors whose real neighbours are all found, to see how far the index must search.
PROBES = 500
# Steps of the search distance up to the greatest there can be: that of two unit vectors just similar enough.
STEPS = np.append(0.0, np.geomspace(1e-6, 2 * (1 - LEAST_COSINE) + 1e-9, 200))


def codebook(points: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """``size`` codewords of the points, by k-means from evenly spaced ones."""
    words = points[np.linspace(0, len(points) - 1, size).astype(int)]
    for _ in range(rounds):
        nearest = ((words ** 2).sum(1) - 2 * points @ words.T).argmin(1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(words)
        np.add.at(sums, nearest, points)
        words = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], words)
    return words


class MultiIndex:
    """A grid of cells: one codebook for each half of the vectors.

    A neighbour lies in another cell than a vector only if it is on the far
    side of the border between their codewords, so cells are visited in order
    of the squared distance to their borders. How far to go (``reach``) starts
    from the sample: each vector is moved towards another one until it is just
    similar enough, and ``TARGET_RECALL`` of these neighbours must be met.
    :func:`measured_reach` raises it where real neighbours lie farther.
    """

    def __init__(self, sample: np.ndarray, size: int):
        half = sample.shape[1] // 2
        self.half, self.size = half, min(size, len(sample))
        self.books = codebook(sample[:, :half], self.size), codebook(sample[:, half:], self.size)
        # Directions between vectors are those in which the data spread.
        towards = np.random.default_rng(3).permutation(sample)
        towards -= (towards * sample).sum(1, keepdims=True) * sample
        towards /= np.maximum(np.linalg.norm(towards, axis=1, keepdims=True), 1e-12)
        near = LEAST_COSINE * sample + np.sqrt(1 - LEAST_COSINE ** 2) * towards
        rows = np.arange(len(sample))
        self.reach = float(np.quantile(self.search_distance(sample, near, rows, rows), TARGET_RECALL))

    def search_distance(self, these: np.ndarray, those: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How far the index must search for ``these[i]`` and ``those[j]`` to meet."""
        ((a, a_far), (b, b_far)), ((c, c_far), (d, d_far)) = self.borders(these), self.borders(those)
        here, there = (a * self.size + b)[i], (c * self.size + d)[j]
        # The one whose home comes first visits the other.
        return np.where(here <= there, a_far[i, c[j]] + b_far[i, d[j]], c_far[j, a[i]] + d_far[j, b[i]])

    def borders(self, vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each half, the own codeword and the squared distance to the border of every other."""
        found = []
        for part, words in zip((vectors[:, :self.half], vectors[:, self.half:]), self.books):
            far = (words ** 2).sum(1) - 2 * part @ words.T
            own = far.argmin(1)
            gap = np.linalg.norm(words[:, None] - words[None], axis=2)[own]
            beyond = far - far[np.arange(len(part)), own][:, None]
            found.append((own, (beyond / (2 * np.maximum(gap, 1e-12))) ** 2))
        return found

    def cells(self, vectors: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """The home cell of each vector and the later cells to visit.

        Only one of two vectors needs to visit the other: the one whose home
        comes first.
        """
        (a, first), (b, second) = self.borders(vectors)
        orders = np.argsort(first, 1), np.argsort(second, 1)
        for i, home in enumerate((a * self.size + b).tolist()):
            near = self._traverse(first[i], second[i], orders[0][i], orders[1][i])
            yield home, [cell for cell in near if cell > home]

    def _traverse(self, first, second, order1, order2) -> Iterator[int]:
        """Multi-sequence traversal: cells by rising sum of two sorted lists, up to ``reach``."""
        waiting, seen = [(0.0, 0, 0)], {(0, 0)}
        while waiting:
            far, i, j = heappop(waiting)
            if far > self.reach:
                return
            yield int(order1[i]) * self.size + int(order2[j])
            for x, y in ((i + 1, j), (i, j + 1)):
                if x < self.size and y < self.size and (x, y) not in seen:
                    seen.add((x, y))
                    heappush(waiting, (float(first[order1[x]] + second[order2[y]]), x, y))


def usable(embedding: Column) -> Column:
    """True for vectors with only finite components, not all of them 0."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of length 1 as rows in double precision, filled up with zeros to ``width``."""
    rows = np.zeros((len(column), width))
    lengths = column.value_lengths().to_numpy()
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def in_cells(vectors: DataFrame, index: MultiIndex, width: int) -> DataFrame:
    """Each vector in its home cell and in those that it visits."""
    shared = vectors.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                row, cell, home = [], [], []
                for i, (own, visited) in enumerate(
                        shared.value.cells(unit_rows(part.column("embedding"), width))):
                    row += [i] * (1 + len(visited))
                    cell += [own, *visited]
                    home += [True] + [False] * len(visited)
                taken = part.take(pa.array(row, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(cell, pa.int32()), pa.array(home)],
                    [*part.schema.names, "cell", "home"])

    return vectors.mapInArrow(run, with_fields(vectors, cell="integer", home="boolean"))


def measured_reach(vectors: DataFrame, index: MultiIndex, probes: pa.Table, width: int) -> float:
    """How far to search so that ``TARGET_RECALL`` of the probes' real neighbours are met.

    The probes are compared with all vectors of their label. Tasks count the
    pairs by distance, so their number doesn't matter.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(
        (index, probes["vec_id"].to_numpy(), probes["label_hash"].to_numpy(),
         unit_rows(probes["embedding"].combine_chunks(), width)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, probe_ids, probe_labels, probe_rows = shared.value
        counts = np.zeros(len(STEPS), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                rows = unit_rows(part.column("embedding"), width)
                near = probe_rows @ rows.T >= LEAST_COSINE
                near &= probe_labels[:, None] == part.column("label_hash").to_numpy()
                near &= probe_ids[:, None] != part.column("vec_id").to_numpy()
                i, j = np.nonzero(near)
                if len(i):
                    # Only vectors with a neighbour are placed.
                    (i_used, i), (j_used, j) = (np.unique(x, return_inverse=True) for x in (i, j))
                    far = index.search_distance(probe_rows[i_used], rows[j_used], i, j)
                    counts += np.bincount(np.searchsorted(STEPS, far), minlength=len(STEPS) + 1)[:len(STEPS)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(STEPS))), pa.array(counts)], ["step", "n"])

    counts = np.zeros(len(STEPS))
    for step, n in (vectors.select("vec_id", "label_hash", "embedding").mapInArrow(run, "step long, n long")
                    .groupBy("step").agg(F.sum("n")).collect()):
        counts[step] = n
    met = np.cumsum(counts)
    return float(STEPS[np.searchsorted(met, TARGET_RECALL * met[-1])]) if met[-1] else 0.0


def chunk_links(pairs: DataFrame, width: int) -> DataFrame:
    """``vec_id, n, least`` for each linked vector of each pair of chunks.

    ``n`` counts the vectors linked with it there, copies included, and
    ``least`` is the smallest id that links within the pair reach.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sides = []
                for name in ("here", "there"):
                    rows = batch.column(name).slice(i, 1).flatten()
                    sides.append((rows.field("vec_id").to_numpy(), rows.field("copies").to_numpy(),
                                  unit_rows(rows.field("embedding"), width)))
                (a, a_copies, a_rows), (b, b_copies, b_rows) = sides
                near = a_rows @ b_rows.T >= LEAST_COSINE
                same = batch.column("same")[i].as_py()
                if same:
                    np.fill_diagonal(near, False)
                if not near.any():
                    continue
                far, least_a, least_b = np.iinfo(np.int64).max, a, b
                while True:
                    new_a = np.minimum(least_a, np.where(near, least_b, far).min(1))
                    new_b = np.minimum(least_b, np.where(near, new_a[:, None], far).min(0))
                    if (new_a == least_a).all() and (new_b == least_b).all():
                        break
                    least_a, least_b = new_a, new_b
                ids, n, least = [a], [near @ b_copies], [least_a]
                if not same:
                    ids, n, least = ids + [b], n + [a_copies @ near], least + [least_b]
                ids, n, least = map(np.concatenate, (ids, n, least))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column[n > 0]) for column in (ids, n, least)], ["vec_id", "n", "least"])

    return pairs.mapInArrow(run, "vec_id long, n long, least long")


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """Link the vectors of one label whose cosine is at least 0.98.

    ``vectors`` has ``vec_id, embedding, label``. Equal vectors of a label
    fold into the smallest id first. The rest go to the cells of a
    multi-index, whose codebooks come from about ``SAMPLE_ROWS`` vectors and
    grow in number with the table; every vector is indexed. Cells are compared
    in chunks of a bounded size.

    Returns ``vec_id, n_links, component_id, kept`` for every row. Vectors
    that are null, zero or hold null or infinite components, and those
    without a label, link with nothing. Vectors of different lengths are
    compared as if the shorter one ended in zeros.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"),
        "label").withColumn("usable", usable(F.col("embedding")) & F.col("label").isNotNull())
    rows = rows.select("*", F.xxhash64("embedding").alias("h1"),
                       F.xxhash64(F.lit(1), "embedding").alias("h2"))
    distinct = stored(rows.where("usable").groupBy("label", "h1", "h2")
                      .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"),
                           F.any_value("embedding").alias("embedding")), "vectors")
    count, width = distinct.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    links = _links(distinct, count, width + width % 2) if count else None
    if links is None:
        found = distinct.select("label", "h1", "h2", "copies", F.lit(0).cast("long").alias("n"),
                                F.col("vec_id").alias("component"))
    else:
        linked = links.groupBy("vec_id").agg(F.sum("n").alias("n"))
        joined = components(links.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
        found = (distinct.select("label", "h1", "h2", "vec_id", "copies").join(linked, "vec_id", "left")
                 .join(joined.withColumnRenamed("node", "vec_id"), "vec_id", "left")
                 .withColumn("component", F.coalesce("component", "vec_id")).drop("vec_id"))
    found = stored(found.withColumn("usable", F.lit(True)), "vector-components")
    component = F.coalesce("component", "vec_id")
    return (rows.drop("embedding").join(found, ["label", "h1", "h2", "usable"], "left")
            .select("vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("n", F.lit(0)), F.lit(0))
                    .cast("long").alias("n_links"), component.alias("component_id"),
                    (component == F.col("vec_id")).alias("kept")))


def _links(distinct: DataFrame, count: int, width: int) -> DataFrame:
    sample = (sampled(distinct.select("vec_id", "embedding"), "vec_id", SAMPLE_ROWS)
              .toArrow()["embedding"].combine_chunks())
    size = int(np.clip(round((count / CELL_ROWS) ** 0.5), 1, MOST_CODEWORDS))
    index = MultiIndex(unit_rows(sample, width), size)
    if size > 1:
        hashed = distinct.withColumn("label_hash", F.xxhash64("label"))
        probes = sampled(hashed.select("vec_id", "label_hash", "embedding"), "vec_id", PROBES).toArrow()
        index.reach = max(index.reach, measured_reach(hashed, index, probes, width))
    placed = stored(in_cells(distinct.select("vec_id", "copies", "label", "embedding"), index, width),
                    "vector-cells")
    cell = ["label", "cell", "home"]
    chunks = placed.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / CHUNK_ROWS).alias("chunks"))
    chunks = stored(placed.join(chunks, cell)
                    .groupBy(*cell, F.pmod(F.xxhash64("vec_id"), "chunks").alias("chunk"))
                    .agg(F.collect_list(F.struct("vec_id", "copies", "embedding")).alias("rows")),
                    "vector-chunks")
    here = chunks.where("home").select("label", "cell", "chunk", F.col("rows").alias("here"))
    there = chunks.select("label", "cell", "home", F.col("chunk").alias("other"),
                          F.col("rows").alias("there"))
    pairs = (here.join(there, ["label", "cell"]).where("not home or other >= chunk")
             .select("here", "there", (F.col("home") & (F.col("other") == F.col("chunk"))).alias("same")))
    return stored(chunk_links(pairs, width), "vector-links")


def embedding_links(spark: SparkSession, table_folder: str) -> DataFrame:
    """Near-duplicates among all embeddings."""
    return similar_vectors(spark.read.parquet(f"{table_folder}/embeddings.parquet"))
