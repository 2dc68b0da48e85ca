"""N-gram Jaccard join: documents whose sets of word shingles overlap, by signature trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cohortlens.llm.components import components
from cohortlens.llm.tables import marked, read_documents, stored

WORDS = 5
# Similarity in hundredths.
LEAST = 75
# Two sets of similarity s agree in one of the BANDS with 1 - (1 - s**ROWS)**BANDS:
# all but 2 in 100,000 pairs at 0.75, and fewer than 1 in 100,000 at 0.05.
BANDS, ROWS = 40, 5
# A task joins two blocks of about so many shingles.
BLOCK_SHINGLES = 100_000
# About so many sets of a large component are compared with all its others first.
PIVOTS = 8
MOST_BITS = 1 << 17
MIX = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(8)
FACTORS = _random.integers(1, 1 << 32, (BANDS * ROWS, 1), np.uint32) | np.uint32(1)
TERMS = _random.integers(0, 1 << 32, (BANDS * ROWS, 1), np.uint32)


class WordCodes(dict):
    """64-bit hashes of words, remembered up to a bounded number of them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 100_000:
            self.clear()
        self[word] = code = xxhash.xxh3_64_intdigest(word)
        return code


word_codes = WordCodes()


def shingles(text: bytes | None) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of ``WORDS`` words.

    Words are split at ASCII white space and A-Z is lower-cased, as ``bytes``
    does it. A shorter text is one shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    width = min(WORDS, len(words))
    if not width:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(word_codes.__getitem__, words), np.uint64, len(words))
    count = len(words) - width + 1
    mixed = np.full(count, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ codes[i:i + count]) * MIX
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One key per band, from the least of the hashes under ``ROWS`` random orders each."""
    high = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(high), 4096):
        np.minimum(least, (high[at:at + 4096] * FACTORS + TERMS).min(1), out=least)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = (keys ^ row) * MIX
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


class SignatureTree:
    """Sets under nodes that hold their size range and the OR of their bitmaps.

    ``spare`` is the most elements that share a bit with another in one set.
    Two sets under a pair of nodes have at most as many elements in common as
    the bitmaps have bits, plus the smaller ``spare``.
    """

    __slots__ = ("item", "parts", "bits", "least", "most", "spare")

    def __init__(self, item: int | None, parts: tuple, bits: int, least: int, most: int, spare: int):
        self.item, self.parts, self.bits = item, parts, bits
        self.least, self.most, self.spare = least, most, spare

    @classmethod
    def of(cls, sets: list[np.ndarray], width: int, first: int = 0) -> SignatureTree:
        """A tree over the sets, numbered from ``first``; neighbours start with like hashes."""
        nodes = []
        for i in sorted(range(len(sets)), key=lambda i: tuple(sets[i][:2].tolist())):
            marks = np.zeros(width, bool)
            marks[(sets[i] & np.uint64(width - 1)).astype(np.int64)] = True
            size, bits = len(sets[i]), int.from_bytes(np.packbits(marks).tobytes())
            nodes.append(cls(first + i, (), bits, size, size, size - bits.bit_count()))
        while len(nodes) > 1:
            nodes = [cls._over(nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        return nodes[0]

    @classmethod
    def _over(cls, parts: list[SignatureTree]) -> SignatureTree:
        if len(parts) == 1:
            return parts[0]
        a, b = parts
        return cls(None, (a, b), a.bits | b.bits, min(a.least, b.least), max(a.most, b.most),
                   max(a.spare, b.spare))

    def near(self, other: SignatureTree) -> Iterator[tuple[int, int]]:
        """Pairs of sets, one under each node, that may be similar; within a tree, each pair once."""
        waiting = [(self, other)]
        while waiting:
            a, b = waiting.pop()
            if a is b:
                if a.parts:
                    left, right = a.parts
                    waiting += [(left, left), (left, right), (right, right)]
                continue
            common = min((a.bits & b.bits).bit_count() + min(a.spare, b.spare), a.most, b.most)
            if (100 + LEAST) * common < LEAST * (a.least + b.least):
                continue
            if not a.parts and not b.parts:
                yield a.item, b.item
            elif not b.parts or a.parts and a.most >= b.most:
                waiting += [(part, b) for part in a.parts]
            else:
                waiting += [(a, part) for part in b.parts]


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= LEAST * (len(a) + len(b) - common)


def links_in(left: list[np.ndarray], right: list[np.ndarray] | None) -> list[tuple[int, int]]:
    """Links that connect all similar sets among ``left``, or between ``left`` and ``right``.

    Sets are numbered through both lists. Pairs that other links already
    connect are not compared, so there are fewer links than sets.
    """
    sets = left + (right or [])
    width = min(MOST_BITS, 1 << (16 * max(map(len, sets))).bit_length())
    tree = SignatureTree.of(left, width)
    other = SignatureTree.of(right, width, len(left)) if right else tree
    root, found = list(range(len(sets))), []
    for a, b in tree.near(other):
        x, y = a, b
        while root[x] != x:
            root[x] = x = root[root[x]]
        while root[y] != y:
            root[y] = y = root[root[y]]
        if x != y and similar(sets[a], sets[b]):
            root[max(x, y)] = min(x, y)
            found.append((a, b))
    return found


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, k1, k2, n_shingles, bands``; ``k1, k2`` are 128 bits that stand for the set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = [shingles(text) for text in part.column(1).to_pylist()]
                keys = np.array([np.frombuffer(xxhash.xxh3_128_digest(x.tobytes()), np.int64)
                                 for x in sets])
                bands = [band_keys(x) if len(x) else None for x in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(keys[:, 0]), pa.array(keys[:, 1]),
                     pa.array([len(x) for x in sets], pa.int64()),
                     pa.array(bands, pa.list_(pa.int64()))],
                    ["doc_id", "k1", "k2", "n_shingles", "bands"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, k1 long, k2 long, n_shingles long, bands array<long>")


def verified_links(members: DataFrame) -> DataFrame:
    """Links ``a, b`` within each group of ``doc_id, text, component, i, j, block``.

    A group holds block ``i`` of a candidate component, and block ``j`` if
    that is another; links are sought within the one or between the two.
    Groups arrive one after the other, so a task holds one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(key: tuple, rows: list) -> pa.RecordBatch:
            left = [row for row in rows if row[1] == key[1]]
            right = [row for row in rows if row[1] != key[1]]
            links = []
            if left and (right or key[1] == key[2]):
                links = links_in([row[2] for row in left], [row[2] for row in right] or None)
            ids = [row[0] for row in left + right]
            return pa.RecordBatch.from_arrays(
                [pa.array([ids[a] for a, _ in links], pa.int64()),
                 pa.array([ids[b] for _, b in links], pa.int64())], ["a", "b"])

        now, rows = None, []
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                for doc_id, text, component, i, j, block in zip(
                        *(column.to_pylist() for column in part.columns)):
                    if (component, i, j) != now:
                        if rows:
                            yield found(now, rows)
                        now, rows = (component, i, j), []
                    rows.append((doc_id, block, shingles(text)))
        if rows:
            yield found(now, rows)

    keys = ["component", "i", "j"]
    return (members.select("doc_id", F.col("text").cast("binary"), *keys, "block")
            .repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long"))


def _number(size: str, block: int) -> Column:
    return F.ceil(F.col(size) / block).cast("int")


def linked_sets(texts: DataFrame, candidates: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``node, component`` of the similar documents within each group of candidates.

    ``candidates`` are ``doc_id, component, n_shingles``. A group is joined in
    blocks. First each block is joined with itself and a few pivots, random
    members that all blocks get: copies of one text, however many, are then
    linked through them. What isn't linked to the largest part of its group
    yet is compared with everything else there, block by block.
    """
    groups = (candidates.groupBy("component")
              .agg(F.sum("n_shingles").alias("size"), F.count(F.lit(1)).alias("sets"))
              .withColumn("blocks", _number("size", block_shingles)))
    place = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("pivot")), F.lit(1 << 30)) / (1 << 30)
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    first = candidates.join(groups, "component").select(
        "doc_id", "component", F.explode(F.when(draw * F.col("sets") < PIVOTS, every).otherwise(F.array(place)))
        .alias("block")).withColumns({"i": F.col("block"), "j": F.col("block")})
    links = stored(verified_links(texts.join(first, "doc_id")), "links-in-blocks")
    found = components(links)

    parts = (candidates.join(groups.where("blocks > 1").select("component"), "component")
             .join(found.toDF("doc_id", "part"), "doc_id", "left")
             .withColumn("part", F.coalesce("part", "doc_id")))
    split = stored(parts.groupBy("component", "part").agg(F.sum("n_shingles").alias("size"))
                   .groupBy("component").agg(F.max_by("part", "size").alias("main"), F.max("size").alias("main_size"),
                                             (F.sum("size") - F.max("size")).alias("rest_size"))
                   .where("rest_size > 0"), "split-groups")
    if split.isEmpty():
        return found
    # The blocks of the main part have negative numbers.
    blocks, mains = _number("rest_size", block_shingles), _number("main_size", block_shingles)
    in_rest, in_main = (F.pmod(F.xxhash64("doc_id"), n).cast("int") for n in (blocks, mains))
    rests = F.sequence(F.lit(0), blocks - 1)

    def pair(i: Column, j: Column, block: Column) -> Column:
        return F.struct(i.alias("i"), j.alias("j"), block.alias("block"))

    of_main = F.transform(rests, lambda other: pair(other, -1 - in_main, -1 - in_main))
    of_rest = F.concat(
        F.transform(rests, lambda other: pair(F.least(in_rest, other), F.greatest(in_rest, other), in_rest)),
        F.transform(F.sequence(-mains, F.lit(-1)), lambda other: pair(in_rest, other, in_rest)))
    second = parts.join(split, "component").select(
        "doc_id", "component", F.inline(F.when(F.col("part") == F.col("main"), of_main).otherwise(of_rest)))
    return components(links.unionAll(verified_links(texts.join(second, "doc_id"))))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id``: documents linked by a Jaccard similarity of 0.75 or more.

    1. Documents with one set of shingles fold into the smallest id.
    2. Sets that agree in a band of min-hashes are candidates. Their connected
       components split the work: signature trees over everything would
       compare nearly all pairs, as high nodes hold every bit.
    3. Each component is joined with itself by signature trees, in blocks of
       a bounded size (:func:`linked_sets`), and every link is checked on the
       whole sets.

    ``component_id`` is the smallest id reachable by links. A document without
    words or text has no shingles and only itself. Repeated rows of one id are
    linked if their texts are. Ids are integers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = stored(sketches(texts), "sketches")
    sets = stored(rows.where("n_shingles > 0").groupBy("k1", "k2")
                  .agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"),
                       F.any_value("bands").alias("bands")), "shingle-sets")
    keys = sets.select("doc_id", F.explode("bands").alias("band"))
    shared = (keys.groupBy("band").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    candidates = components(keys.join(shared, "band").select(F.col("doc_id").alias("a"), "b"))
    candidates = stored(candidates.withColumnRenamed("node", "doc_id")
                        .join(sets.select("doc_id", "n_shingles"), "doc_id"), "candidates")
    # Most texts have no candidate, so they are left out before the rest is shuffled.
    linked = linked_sets(marked(texts, candidates), candidates).withColumnRenamed("node", "doc_id")
    moved = stored(sets.select("k1", "k2", "doc_id").join(linked, "doc_id", "left")
                   .select("k1", "k2", F.coalesce("component", "doc_id").alias("component_id")),
                   "set-components")
    return (rows.select("doc_id", "n_shingles", "k1", "k2").join(moved, ["k1", "k2"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_similarity(spark: SparkSession, table_folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return similar_documents(read_documents(spark, table_folder))
