"""Byte-pair encoding and decoding with a tokenizer file's own vocabulary and merges.

A piece of text is a doubly linked list of symbols. A priority queue holds the
ranks of the possible merges, and entries whose symbols have changed since are
skipped. Text is first cut where white space meets a word and where a word of Latin
letters ends; no merge crosses such a cut, so each process remembers the ids of
pieces that it has encoded.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

# The split of byte-level tokenizers: contractions, then runs of letters, digits or other
# signs with at most one space before them, then white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A word of Latin letters up to a sign that the split never joins to it, or white space with all signs
# after it. The split never looks beyond such a piece, and without their punctuation far fewer words differ.
PIECE = re.compile(r"[ \n]?[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[\s!-&(-@\[-`{-~])|[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
# A process remembers so many pieces of late and as many from before, which bounds its memory.
REMEMBERED = 200_000


def byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class Remembered(dict):
    """The values that a function gave for the latest keys; those used again stay longer."""

    def __init__(self, function: Callable[[str], bytes]):
        super().__init__()
        self.function, self.older = function, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key) or self.function(key)
        if len(self) >= REMEMBERED:
            self.older = self.copy()
            self.clear()
        self[key] = value
        return value


class BytePairCoder:
    """Encodes and decodes as the tokenizer file says."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        bytes_of = byte_signs()
        ids = settings["model"]["vocab"]
        special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        vocabulary = {i: bytes(bytes_of[sign] for sign in token) for token, i in ids.items()
                      if all(sign in bytes_of for sign in token)}
        vocabulary |= {i: content.encode() for content, i in special.items()}
        #: The bytes and the decimal digits of every id.
        self.vocabulary = [vocabulary.get(i) for i in range(max(vocabulary) + 1)]
        self.digits = list(map(str, range(len(self.vocabulary))))
        self.single = {bytes_of[token]: i for token, i in ids.items() if len(token) == 1 and token in bytes_of}
        #: Ranks by the two ids of a pair in one number, the left one times ``width``.
        self.ranks, self.merged, self.width = {}, [], max(ids.values()) + 1
        for rank, merge in enumerate(settings["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks[ids[left] * self.width + ids[right]] = rank
            self.merged.append(ids[left + right])
        self.special = special
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.known = Remembered(self.piece)

    def merge(self, data: bytes) -> list[int]:
        """Apply the merges to one word, lowest rank first, leftmost first among equals.

        ``entry[i]`` is the one valid queue entry of the symbol at position i and the
        next: their rank, then i. Other entries are outdated.
        """
        symbols = [self.single[byte] for byte in data]
        rank_of, merged_to, width, size = self.ranks.get, self.merged, self.width, len(data)
        shift = size.bit_length()
        entry = [(rank_of(left * width + right, -1) << shift) + i
                 for i, (left, right) in enumerate(zip(symbols, symbols[1:]))]
        queue = [item for item in entry if item >= 0]
        if not queue:
            return symbols
        entry.append(-1)
        heapify(queue)
        after, before, low = list(range(1, size + 1)), list(range(-1, size - 1)), (1 << shift) - 1
        while queue:
            item = heappop(queue)
            i = item & low
            if entry[i] != item:
                continue
            j = after[i]
            symbols[i] = merged = merged_to[item >> shift]
            after[i] = k = after[j]
            symbols[j] = entry[i] = entry[j] = -1
            if k < size:
                before[k] = i
                if (rank := rank_of(merged * width + symbols[k])) is not None:
                    entry[i] = item = (rank << shift) + i
                    heappush(queue, item)
            if (h := before[i]) >= 0:
                entry[h] = -1
                if (rank := rank_of(symbols[h] * width + merged)) is not None:
                    entry[h] = item = (rank << shift) + h
                    heappush(queue, item)
        return [symbol for symbol in symbols if symbol >= 0]

    def piece(self, text: str) -> bytes:
        """The ids of a piece as 32-bit integers."""
        words = SPLIT.findall(text)
        if len(words) == 1:
            return array("i", self.merge(text.encode())).tobytes()
        return b"".join(map(self.known.__getitem__, words))

    def encode(self, document: str) -> list[int]:
        parts = self.special_split.split(document) if self.special_split else [document]
        ids = array("i")
        for part in parts:
            if part in self.special:
                ids.append(self.special[part])
            else:
                ids.frombytes(b"".join(map(self.known.__getitem__, PIECE.findall(part))))
        return ids.tolist()

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.vocabulary.__getitem__, ids)).decode(errors="replace")


@lru_cache(1)
def coder(definition: str) -> BytePairCoder:
    """One coder per process, so that what it remembers serves later tasks."""
    return BytePairCoder(definition)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """All columns of the documents and ``ids``, the array of token ids; a null text counts as empty.

    ``tokenizer`` is the path of a byte-level BPE file on the driver. A column
    of the documents named ids is replaced.
    """
    definition = docs.sparkSession.sparkContext.broadcast(open(tokenizer, encoding="utf-8").read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = coder(definition.value).encode
        for batch in batches:
            for start in range(0, len(batch), 64):
                rows = batch.slice(start, 64)
                ids = [encode(text or "") for text in rows.column("text").to_pylist()]
                yield rows.append_column("ids", pa.array(ids, pa.list_(pa.int32())))

    others = docs.select(*[docs[c] for c in docs.columns if c != "ids"])
    return others.mapInArrow(encoded, StructType([*others.schema, StructField("ids", ArrayType(IntegerType()))]))


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per document: doc_id, n_tokens, and SHA-256 of its ids and of the text decoded from them.

    ``ids_sha256`` is over the decimal ids joined by commas. Null and empty
    texts have no ids. Repeated rows give equal rows.
    """
    definition = docs.sparkSession.sparkContext.broadcast(open(tokenizer, encoding="utf-8").read())

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(text: pa.Array) -> pa.Array:
        bpe = coder(definition.value)
        rows = []
        for start in range(0, len(text), 64):
            for t in text[start:start + 64].to_pylist():
                ids = bpe.encode(t or "")
                rows.append((len(ids), sha256(",".join(map(bpe.digits.__getitem__, ids)).encode()).hexdigest(),
                             sha256(bpe.decode(ids).encode()).hexdigest()))
        names = ["n_tokens", "ids_sha256", "decoded_sha256"]
        return pa.StructArray.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")
