"""Byte-level BPE: texts to token ids and back, with a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortlens.llm.tables import read_documents

RANKS = "byte_bpe_multi_50k.tiktoken"
# The vocabulary's split pattern: each match is encoded on its own.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")
# Unicode white space, as \s in the pattern means it.
SPACE = "\t-\r \x85\xa0" + "".join(map(chr, (
    0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
SPACE_STARTS = re.compile(f"[^{SPACE}][{SPACE}]")
# Never allowed, so it is encoded as plain text. Without any special token the
# library searches for the empty one at every character, which takes as long as the encoding.
UNUSED = "<|unused|>"
LONG_SPACE = re.compile(f"[{SPACE}]{{4096,}}")
BLOCK = 1 << 16


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class BytePairs:
    """Encodes and decodes with the ranks of one file.

    Long texts are cut where white space follows another character: no match
    of the pattern spans such a place, so the ids don't change. Very long runs
    of white space, on which the pattern's look-ahead overflows its stack,
    are encoded as the single match that they are.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {UNUSED: max(ranks.values()) + 1}
        self._split = tiktoken.Encoding("split", pat_str=PATTERN, mergeable_ranks=ranks,
                                        special_tokens=special)
        self._whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks,
                                        special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= 4096:
            return self._ids(self._split, text)
        parts, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # The last space of a run belongs to what follows it.
            end = run.end() - (run.end() < len(text))
            parts += self._blocks(text[at:run.start()])
            parts.append(self._ids(self._whole, text[run.start():end]))
            at = end
        return np.concatenate(parts + self._blocks(text[at:]))

    def decode(self, ids: np.ndarray) -> bytes:
        """The exact bytes, also where an id ends inside a character."""
        return self._split.decode_bytes(ids.tolist())

    def _blocks(self, text: str) -> list[np.ndarray]:
        parts, at = [], 0
        while at < len(text):
            cut = SPACE_STARTS.search(text, at + BLOCK)
            end = cut.start() + 1 if cut else len(text)
            parts.append(self._ids(self._split, text[at:end]))
            at = end
        return parts

    @staticmethod
    def _ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
        return encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """One codec per file and Python worker."""
    return BytePairs(path)


def encode(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
           decoded: bool = False) -> DataFrame:
    """Each document's token ids: ``doc_id, ids``, and with ``decoded`` the bytes they stand for.

    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text
    has none. Each row is encoded on its own, so repeated rows stay repeated.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_pairs(ranks_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                ids = [codec.encode(text or "") for text in rows.column(1).to_pylist()]
                columns = [rows.column(0), pa.array([x.tobytes() for x in ids], pa.binary())]
                if decoded:
                    columns.append(pa.array(map(codec.decode, ids), pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "ids"] + ["decoded"] * decoded
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, ids binary" + ", decoded binary" * decoded
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks_file: str, id_col: str = "doc_id",
           ids_col: str = "ids") -> DataFrame:
    """The bytes that token ids stand for: ``doc_id, decoded``; null ids give none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_pairs(ranks_file)
        for batch in batches:
            found = [codec.decode(np.frombuffer(ids or b"", "<u4"))
                     for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())],
                                             ["doc_id", "decoded"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, ids_col).mapInArrow(run, f"doc_id {kind}, decoded binary")


def document_tokens(spark: SparkSession, table_folder: str) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes decoded from them."""
    docs = read_documents(spark, table_folder)
    return (encode(docs, tokenizer_file(RANKS), decoded=True)
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))
