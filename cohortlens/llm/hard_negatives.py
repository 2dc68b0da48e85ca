"""Hard negatives for contrastive training: a packed R-tree finds rows of other labels in a score window."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cohortlens.llm.tables import stored
from cohortlens.session import job_folder

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# Scores of negatives, in hundredths of the positive's score.
WINDOW = 30, 90
LEAF_ROWS = 128
FANOUT = 8
# Anchors that are sent to all tasks at a time, and that a tree is searched for at a time.
BLOCK_ANCHORS = 10_000
SEARCH_ROWS = 1_000
RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
          "negative_score long")


def tiled(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The rows in sort-tile-recursive order: sorted by the widest coordinate, cut in two, and again."""
    if len(rows) <= LEAF_ROWS:
        return rows
    part = points[rows]
    rows = rows[np.argsort(part[:, np.ptp(part, axis=0).argmax()], kind="stable")]
    # Whole leaves on the left, so all leaves but the last are full.
    middle = LEAF_ROWS * (-(-len(rows) // LEAF_ROWS) // 2)
    return np.concatenate([tiled(points, rows[:middle]), tiled(points, rows[middle:])])


class PackedTree:
    """An R-tree over points, packed full: each node has the bounding box of its neighbours in tile order."""

    def __init__(self, points: np.ndarray):
        self.rows = tiled(points, np.arange(len(points)))
        self.points = points[self.rows]
        low, high, size = self.points, self.points, LEAF_ROWS
        # From the leaves up: first and last corner of each box.
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        while not self.levels or len(low) > 1:
            starts = np.arange(0, len(low), size)
            low, high, size = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts), FANOUT
            self.levels.append((low, high))

    def search(self, queries: np.ndarray, window: np.ndarray, kth: np.ndarray) -> Iterator[tuple]:
        """Best-first search for many queries at a time.

        ``window`` has the least and greatest allowed score of each query, and
        ``kth`` its worst score that still counts, which the caller raises
        between steps. A box bounds each coordinate and so the product with
        the query; the node that promises most is next. A query skips boxes
        outside its window, and those strictly below its ``kth``, so ties are
        met. Yields query numbers, row numbers and their scores as a matrix.
        """
        plus, minus = np.maximum(queries, 0), np.minimum(queries, 0)
        bounds = [(plus @ low.T + minus @ high.T, plus @ high.T + minus @ low.T) for low, high in self.levels]
        waiting = [(-np.inf, len(self.levels) - 1, 0)]
        while waiting:
            _, level, node = heappop(waiting)
            least, most = (side[:, node] for side in bounds[level])
            wanted = np.flatnonzero((most >= np.maximum(kth, window[:, 0])) & (least <= window[:, 1]))
            if not len(wanted):
                continue
            if level == 0:
                at = slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS)
                yield wanted, self.rows[at], queries[wanted] @ self.points[at].T
                continue
            for child in range(node * FANOUT, min((node + 1) * FANOUT, len(self.levels[level - 1][0]))):
                heappush(waiting, (-bounds[level - 1][1][wanted, child].max(), level - 1, child))


class BestRows:
    """The ``k`` best rows of each query so far: higher scores first, ties by smaller id."""

    def __init__(self, queries: int, k: int):
        self.k, self.kth = k, np.full(queries, -np.inf)
        self.query, self.score, self.id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        mixed = np.isin(self.query, query)
        query = np.concatenate([self.query[mixed], query])
        score, ids = np.concatenate([self.score[mixed], score]), np.concatenate([self.id[mixed], ids])
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.kth[query[place == self.k - 1]] = score[place == self.k - 1]
        best = place < self.k
        self.query = np.concatenate([self.query[~mixed], query[best]])
        self.score = np.concatenate([self.score[~mixed], score[best]])
        self.id = np.concatenate([self.id[~mixed], ids[best]])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, the shorter ones filled up with zeros."""
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < column.value_lengths().to_numpy()[:, None]] = column.flatten().to_numpy()
    return rows


def _best(rows: DataFrame, queries: pa.Table, width: int, k: int, same_label: bool) -> DataFrame:
    """``query, score, id``: the ``k`` best rows of each query among those of its own or all other labels.

    ``queries`` has ``anchor_id, label, vector, least, most``, the last two
    being the window of allowed scores. Each task keeps the best of its rows.
    """
    columns = {name: queries[name].to_numpy() for name in ("anchor_id", "label")}
    columns["window"] = np.column_stack([queries[name].to_numpy() for name in ("least", "most")])
    columns["vector"] = _matrix(queries["vector"].combine_chunks(), width)
    shared = rows.sparkSession.sparkContext.broadcast(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, label, window, vector = (shared.value[name] for name in ("anchor_id", "label", "window", "vector"))
        parts = [slice(at, at + SEARCH_ROWS) for at in range(0, len(anchor), SEARCH_ROWS)]
        found = [BestRows(len(anchor[part]), k) for part in parts]
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, labels = (batch.column(name).to_numpy() for name in ("vec_id", "label"))
            tree = PackedTree(_matrix(batch.column("vector"), width))
            for part, best in zip(parts, found):
                for query, row, score in tree.search(vector[part], window[part], best.kth):
                    fits = (label[part][query][:, None] == labels[row]) == same_label
                    fits &= (score >= np.maximum(best.kth, window[part][:, 0])[query][:, None])
                    fits &= score <= window[part][query, 1][:, None]
                    fits &= ids[row] != anchor[part][query][:, None]
                    a, b = np.nonzero(fits)
                    if len(a):
                        best.add(query[a], score[a, b], ids[row[b]])
        for part, best in zip(parts, found):
            yield pa.RecordBatch.from_arrays(
                [pa.array(best.query + part.start), pa.array(best.score.astype(np.int64)), pa.array(best.id)],
                ["query", "score", "id"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (rows.mapInArrow(run, "query long, score long, id long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def usable(embedding: Column) -> Column:
    """True for vectors without null, infinite or undefined components."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def tile_order(rows: DataFrame) -> DataFrame:
    """The rows in slabs of the first coordinate, each sorted by the second one, over all tasks."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first, second = (F.coalesce(F.get("vector", F.lit(i)), F.lit(0.0)) for i in (0, 1))
    slabs = max(round(tasks ** 0.5), 1)
    cuts = rows.select(first.alias("x")).approxQuantile("x", [i / slabs for i in range(1, slabs)], 0.01)
    slab = sum(((first >= cut).cast("int") for cut in cuts), F.lit(0))
    # The id splits rows that are alike.
    return (rows.withColumns({"slab": slab, "second": second})
            .repartitionByRange(tasks, "slab", "second", "vec_id")
            .sortWithinPartitions("slab", "second", "vec_id").drop("slab", "second"))


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and each of its positives, rows of other labels that are nearly as similar.

    ``vectors`` has ``vec_id, embedding, label``; further columns aren't read.
    Scores are inner products of the components times ``SCALE``, rounded down,
    so they are whole numbers and the same on every machine (exact up to
    2**53). Positives are the ``POSITIVES`` best other rows of the anchor's
    label, negatives the ``NEGATIVES`` best of all other labels with ``WINDOW``
    hundredths of the positive's score. Ties go to the smaller id.

    Rows with a null label, a null vector, or any component that is null or not
    finite take no part. Shorter vectors count as if they ended in zeros. An
    anchor without positives, and a positive without rows in its window, give
    no rows, and so does an empty table.

    Anchors go to all tasks in blocks of a bounded size. Each task packs the
    rows of each batch into a tree, so its memory doesn't grow with the table.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(F.col("embedding")) & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64("label").alias("label"),
        F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")).cast("double")).alias("vector"))
    rows = stored(tile_order(rows), "packed-vectors")
    anchors = rows.where(is_anchor).withColumnRenamed("vec_id", "anchor_id")
    count, width = anchors.count(), rows.agg(F.max(F.size("vector"))).first()[0]
    if not count:
        return spark.createDataFrame([], RESULT)
    blocks, path = -(-count // BLOCK_ANCHORS), f"{job_folder(spark, 'llm')}/hard-negatives-{uuid.uuid4().hex}"
    for block in range(blocks):
        queries = anchors.where(F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)) == block).toArrow()
        anywhere = np.full(len(queries), np.inf)
        positives = _best(rows, queries.append_column("least", pa.array(-anywhere))
                          .append_column("most", pa.array(anywhere)), width, POSITIVES, True).toArrow()
        score = positives["score"].to_numpy()
        pairs = (queries.take(positives["query"])
                 .append_column("least", pa.array(-(-WINDOW[0] * score // 100)))
                 .append_column("most", pa.array(WINDOW[1] * score // 100)))
        found = _best(rows, pairs, width, NEGATIVES, False)
        names = pa.table({"query": np.arange(len(pairs)), "anchor_id": pairs["anchor_id"],
                          "positive_id": positives["id"], "positive_score": positives["score"]})
        (found.join(F.broadcast(spark.createDataFrame(names)), "query")
         .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.mode("append").parquet(path))
    return spark.read.schema(RESULT).parquet(path)


def embedding_negatives(spark: SparkSession, table_folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector, among all embeddings."""
    return hard_negatives(spark.read.parquet(f"{table_folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
