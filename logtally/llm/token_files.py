"""Store documents as token ids in compact binary blocks, and read them back.

A block holds the ids of consecutive documents. Its ids are replaced by their
frequency rank in the block, so that the 256 most frequent take one byte, the
next 65,280 two. Two bits per id, kept apart from the data in control bytes of
four ids each, give the number of bytes; a table indexed by the control byte
puts the data bytes in place when reading. Blocks are rows of a Parquet table,
which Spark commits as a whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK_TOKENS = 500_000
REMEMBERED = 800_000
# Pieces encoded in one call, which bounds what the call holds.
JOINED = 10_000
# White space and the signs after it.
PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
# The same, with the punctuation that ends a word of Latin letters apart: so far fewer pieces differ.
SHORT_PIECE = re.compile(r"[ \n]?[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[!-/:-@\[-`{-~]*+\s)|" + PIECE.pattern)
BLOCKS = ("part int, block int, start long, n long, doc_ids array<long>, lengths array<long>, "
          "ranked binary, control binary, data binary")

_SIZES = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
#: For each control byte, which of the 16 bytes of its four ids are stored.
STORED = (np.arange(4) < _SIZES[:, :, None]).reshape(256, 16)


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The ids by falling frequency, the control bytes and the data bytes."""
    counts = np.bincount(ids)
    ranked = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank_of = np.zeros(len(counts), "<u4")
    rank_of[ranked] = np.arange(len(ranked))
    ranks = np.zeros(-(-len(ids) // 4) * 4, "<u4")
    ranks[:len(ids)] = rank_of[ids]
    more = np.searchsorted([1 << 8, 1 << 16, 1 << 24], ranks, "right").astype(np.uint8).reshape(-1, 4)
    control = more[:, 0] | more[:, 1] << 2 | more[:, 2] << 4 | more[:, 3] << 6
    return ranked.astype("<u4").tobytes(), control.tobytes(), ranks.view(np.uint8)[STORED[control].ravel()].tobytes()


def unpack(ranked: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` stored."""
    stored = STORED[np.frombuffer(control, np.uint8)].ravel()
    ranks = np.zeros(len(stored), np.uint8)
    ranks[stored] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ranked, "<u4")[ranks.view("<u4")[:n]]


class Encoder:
    """A byte-level tokenizer that remembers pieces, across whose borders nothing merges."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        added = {i: token.content.encode() for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        #: How many bytes of text each id stands for; a byte-level vocabulary has one sign a byte.
        self.sizes = np.zeros(max([*vocabulary.values(), *added]) + 1, np.int64)
        for token, i in [*vocabulary.items(), *((content, i) for i, content in added.items())]:
            self.sizes[i] = len(token)
        # An added token such as "User:" must stay in one piece.
        whole = all(len(SHORT_PIECE.findall(content.decode() + " ")) <= 2 for content in added.values())
        self.piece = SHORT_PIECE if whole else PIECE
        self.known: dict[str, bytes] = {}

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces that begin with a blank or line end as one text, and cut its ids at their borders.

        They must end with a sign.
        """
        found = self.tokenizer.encode_batch_fast(["".join(pieces)], add_special_tokens=False)[0]
        ids = np.array(found.ids, "<u4")
        ends = np.cumsum([len(piece.encode()) for piece in pieces])
        cuts = [0, *((np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1) * ids.itemsize).tolist()]
        data = ids.tobytes()
        self.known.update(zip(pieces, [data[start:end] for start, end in pairwise(cuts)], strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        pieces = [self.piece.findall(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        joined, single = [], []
        for piece in set(chain.from_iterable(pieces)).difference(self.known):
            (joined if piece[0] in " \n" and not piece[-1].isspace() else single).append(piece)
        for start in range(0, len(joined), JOINED):
            self.learn(joined[start:start + JOINED])
        for piece, found in zip(single, self.tokenizer.encode_batch_fast(single, add_special_tokens=False), strict=True):
            self.known[piece] = np.array(found.ids, "<u4").tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, own)), "<u4") for own in pieces]


@lru_cache(1)
def encoder(definition: str) -> Encoder:
    """One encoder per process, so that what it remembers serves later tasks."""
    return Encoder(definition)


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Write every document's ids, each followed by ``end_id``, in ascending doc_id order.

    A null text counts as empty. Null ids come first; rows that share a doc_id
    follow each other by text. ``path`` must not exist.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, start = TaskContext.get().partitionId(), 0, 0
        waiting: list[tuple[int | None, np.ndarray]] = []
        size = 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate([own for _, own in waiting])
            ranked, control, data = pack(ids)
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": number, "start": start, "n": len(ids), "doc_ids": [i for i, _ in waiting],
                "lengths": [len(own) for _, own in waiting], "ranked": ranked, "control": control, "data": data}],
                schema=layout)

        for batch in batches:
            for row in range(0, len(batch), 64):
                rows = batch.slice(row, 64)
                texts = [text or "" for text in rows.column("text").to_pylist()]
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoder(definition.value).encode(texts),
                                       strict=True):
                    waiting.append((doc_id, np.append(ids, np.uint32(end_id))))
                    size += len(ids) + 1
                    if size >= BLOCK_TOKENS:
                        yield block()
                        start, number, size, waiting = start + size, number + 1, 0, []
        if waiting:
            yield block()

    long, binary = pa.int64(), pa.binary()
    layout = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("start", long), ("n", long),
                        ("doc_ids", pa.list_(long)), ("lengths", pa.list_(long)), ("ranked", binary),
                        ("control", binary), ("data", binary)])
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``start`` counted over all parts; there is one total per part to broadcast."""
    stored = spark.read.schema(BLOCKS).parquet(path)
    totals = stored.groupBy("part").agg(F.sum("n").alias("total"))
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return stored.join(F.broadcast(offsets), "part").withColumn("start", F.col("start") + F.col("before"))


def documents_of(batch: pa.RecordBatch) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """doc_id, start and ids of each document in a batch of blocks."""
    for block in batch.to_pylist():
        ids = unpack(block["ranked"], block["control"], block["data"], block["n"])
        at = 0
        for doc_id, length in zip(block["doc_ids"], block["lengths"], strict=True):
            yield doc_id, block["start"] + at, ids[at:at + length]
            at += length


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start (ids of all documents before it) and its ids."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                doc_ids, starts, ids = zip(*documents_of(batch.slice(row, 1)), strict=True)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_ids, pa.int64()), "start": pa.array(starts, pa.int64()),
                    "ids": pa.array([own.astype(np.int32) for own in ids], pa.list_(pa.int32()))})

    return read_blocks(spark, path).mapInArrow(decoded, "doc_id long, start long, ids array<int>")


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens and the CRC-32 of its ids as 32-bit little-endian."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                rows = [(doc_id, start, len(ids), crc32(ids.astype("<u4").tobytes()))
                        for doc_id, start, ids in documents_of(batch.slice(row, 1))]
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows, strict=True)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_blocks(spark, path).mapInArrow(summed, "doc_id long, start long, n_tokens long, ids_crc32 long")
