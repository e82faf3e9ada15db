"""Byte-level BPE by a rank file, in two tiers.

A minimal perfect hash gives every token of the vocabulary a slot of its own, so
that all words of many documents are looked up at once; a word that is a token
needs no merging. The others are merged byte by byte: a heap holds the ranks of
neighbouring symbols, which are linked, and entries that a merge has outdated are
skipped.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from logtally.llm.bpe import SPLIT
from logtally.llm.texts import mix, span_hasher

# No match of the split goes on from a sign into white space, so long texts are read in parts that end there.
PART, PART_END = 1 << 19, regex.compile(r"(?<=\S)\s")
# A process remembers so many merged words of late and as many from before, which bounds its memory.
REMEMBERED = 500_000
# Documents encoded or decoded at a time.
GROUP = 64
_STEP = np.uint64(0x9E3779B97F4A7C15)


class PerfectHash:
    """A slot from 0 to n - 1 for each of n different 64-bit keys; other keys share these slots.

    Keys are dealt to n buckets. The fullest buckets choose first: each takes the
    least shift that puts its keys on free slots. Those with one key take what is left.
    """

    def __init__(self, keys: np.ndarray):
        self.size = size = np.uint64(len(keys))
        if len(np.unique(keys)) < size:
            raise ValueError("the keys must differ")
        bucket = keys % size
        order, held = np.argsort(bucket, kind="stable"), np.bincount(bucket.astype(np.int64), minlength=len(keys))
        first = np.cumsum(held) - held
        self.shift, free = np.zeros(len(keys), np.int64), np.ones(len(keys), bool)
        for b in np.argsort(-held, kind="stable")[:np.count_nonzero(held > 1)]:
            own = keys[order[first[b]:first[b] + held[b]], None]
            for start in count(0, 64):
                slots = np.sort(self._shifted(own, np.arange(start, start + 64)), axis=0)
                fits = free[slots].all(0) & (slots[1:] != slots[:-1]).all(0)
                if fits.any():
                    self.shift[b] = start + fits.argmax()
                    free[slots[:, fits.argmax()]] = False
                    break
        self.shift[held == 1] = -1 - np.flatnonzero(free)

    def _shifted(self, keys: np.ndarray, shift: np.ndarray) -> np.ndarray:
        return (mix(keys + (shift.astype(np.uint64) + np.uint64(1)) * _STEP) % self.size).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        shift = self.shift[(keys % self.size).astype(np.int64)]
        return np.where(shift < 0, -1 - shift, self._shifted(keys, shift))


def bounds(values: pa.Array) -> np.ndarray:
    """Where each value of a large binary array begins in its bytes, and where the last one ends."""
    return np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]


def hash_values(values: pa.Array) -> np.ndarray:
    ends = bounds(values)
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    return span_hasher(data)(ends[:-1] - ends[0], ends[1:] - ends[0])


class RankCoder:
    """Encodes and decodes by the ranks of a vocabulary, which are also its ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        tokens = pa.array(ranks, pa.large_binary())
        keys = hash_values(tokens)
        self.hash = PerfectHash(keys)
        by_slot = np.argsort(self.hash(keys))
        self.tokens, self.ids = tokens.take(pa.array(by_slot)), np.fromiter(ranks.values(), np.int32)[by_slot]
        named = {i: token for token, i in ranks.items()}
        self.by_id = pa.array([named.get(i) for i in range(max(named) + 1)], pa.large_binary())
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, data: bytes) -> array:
        """Merge the neighbours whose bytes together have the lowest rank, leftmost first among equals.

        ``end[i]`` is the end of the symbol that begins at byte i, where the next one
        begins; it is 0 once the symbol is part of another. ``entry[i]`` is the one
        valid heap entry of that symbol and the next: their rank, then i.
        """
        size, rank_of, shift = len(data), self.ranks.get, len(data).bit_length()
        end, before = list(range(1, size + 1)), list(range(-1, size - 1))
        entry = [(rank_of(data[i:i + 2], -1) << shift) + i for i in range(size - 1)]
        queue = [item for item in entry if item >= 0]
        entry.append(-1)
        heapify(queue)
        while queue:
            item = heappop(queue)
            i = item & ((1 << shift) - 1)
            if entry[i] != item:
                continue
            j = end[i]
            end[i] = k = end[j]
            end[j], entry[j], entry[i] = 0, -1, -1
            if k < size:
                before[k] = i
                if (rank := rank_of(data[i:end[k]])) is not None:
                    entry[i] = item = (rank << shift) + i
                    heappush(queue, item)
            if (h := before[i]) >= 0:
                entry[h] = -1
                if (rank := rank_of(data[h:k])) is not None:
                    entry[h] = item = (rank << shift) + h
                    heappush(queue, item)
        return array("i", [self.ranks[data[i:k]] for i, k in enumerate(end) if k])

    def remember(self, word: str) -> bytes:
        """The ids of a word that is not among the latest; those used again stay longer."""
        ids = self.older.get(word) or self.merge(word.encode()).tobytes()
        if len(self.known) >= REMEMBERED:
            self.older, self.known = self.known, {}
        self.known[word] = ids
        return ids

    def look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words one after another, and the number that each has."""
        texts = pa.array(words, pa.large_string()).cast(pa.large_binary())
        slots = self.hash(hash_values(texts))
        whole = pc.equal(self.tokens.take(pa.array(slots)), texts).to_numpy(zero_copy_only=False)
        missing = [words[i] for i in np.flatnonzero(~whole).tolist()]
        merged = [ids or self.remember(word) for word, ids in zip(missing, map(self.known.get, missing))]
        sizes = np.ones(len(words), np.int64)
        sizes[~whole] = np.fromiter(map(len, merged), np.int64, len(merged)) // 4
        ids, rest = np.empty(sizes.sum(), np.int32), np.ones(sizes.sum(), bool)
        single = (np.cumsum(sizes) - sizes)[whole]
        ids[single], rest[single] = self.ids[slots[whole]], False
        ids[rest] = np.frombuffer(b"".join(merged), np.int32)
        return ids, sizes

    def encode(self, texts: list[str]) -> pa.Array:
        """The ids of every text; all words of the texts are looked up together, a long text in parts."""
        found, words, numbers = [], [], np.zeros(len(texts), np.int64)
        waiting = [0] * len(texts)

        def flush():
            if words:
                ids, sizes = self.look_up(words)
                found.append(ids)
                numbers[:] += np.bincount(np.repeat(np.arange(len(texts)), waiting), sizes, len(texts)).astype(np.int64)
                words.clear()
                waiting[:] = [0] * len(texts)

        length = 0
        for i, text in enumerate(texts):
            for part in parts(text):
                matches = SPLIT.findall(part)
                words += matches
                waiting[i] += len(matches)
                length += len(part)
                if length >= PART:
                    flush()
                    length = 0
        flush()
        offsets = np.concatenate([[0], np.cumsum(numbers)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *found])))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each list of ids stands for."""
        tokens = self.by_id.take(ids.flatten())
        ends = bounds(tokens)[np.asarray(ids.offsets) - ids.offsets[0].as_py()]
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), tokens.buffers()[2]])


def parts(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > PART and (cut := PART_END.search(text, start + PART)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens and ranks of a .tiktoken file on the driver."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _with_column(frame: DataFrame, name: str, kind, source: str, convert) -> DataFrame:
    """All columns of the frame and a new one, made of the source column 64 rows at a time."""
    def converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), GROUP):
                rows = batch.slice(start, GROUP)
                yield rows.append_column(name, convert(rows.column(source)))

    others = frame.select(*[F.col(f"`{c}`") for c in frame.columns if c != name])
    return others.mapInArrow(converted, StructType([*others.schema, StructField(name, kind)]))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """All columns of the documents and ``ids``, the token ids of the text; a null text has none.

    Texts of any length are encoded whole; repeated rows give equal rows, and an
    empty table an empty one. A column of the documents named ids is replaced.
    """
    coder = docs.sparkSession.sparkContext.broadcast(RankCoder(ranks))
    return _with_column(docs, "ids", ArrayType(IntegerType()), "text",
                        lambda text: coder.value.encode([t or "" for t in text.to_pylist()]))


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """All columns and ``decoded``, the bytes that ``ids`` stand for; a column named decoded is replaced."""
    coder = encoded.sparkSession.sparkContext.broadcast(RankCoder(ranks))
    return _with_column(encoded, "decoded", BinaryType(), "ids",
                        lambda ids: coder.value.decode(ids).cast(pa.binary()))


def round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """One row per document: doc_id, n_tokens, and SHA-256 of its ids (decimal, joined by commas) and decoded bytes."""
    ids = encode_documents(docs.select("doc_id", "text"), ranks).drop("text")
    return decode_documents(ids, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
