"""Near duplicates by SimHash fingerprints, found around the anchor points of a covering code.

A 64-bit fingerprint is cut into three parts. Two fingerprints that differ in at
most ``distance`` bits differ in at most a third of that in one of the parts.
The anchors of a part are the code words of a Hamming code on its first 15 bits,
with the other bits free: every value has one anchor within one bit. Fingerprints
go to every anchor within that radius plus the threshold, and at each anchor the
fingerprints that are at home there are compared with all that came. An anchor
that very many reach is cut into tiles, which are compared in different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logtally.llm.components import connect
from logtally.llm.storage import keep

PARTS = ((0, 21), (21, 21), (42, 22))
CODED = 15
SEED = 42
ANCHOR_BITS = 34


def fingerprint(text: str, shingle: int = 4) -> int:
    """Each bit is set if most shingles' hashes have it set; 0 for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    spans = zip(starts, ends[min(shingle, len(words)) - 1:].tolist())
    hashes = np.array([xxh64_intdigest(joined[start:end], SEED) for start, end in spans], "<u8")
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8)
        set_bits += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(0, dtype=np.uint32)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """The fingerprints as signed 64-bit integers; a null text counts as empty."""

    @F.arrow_udf("long")
    def computed(texts: pa.Array) -> pa.Array:
        values = [fingerprint(t or "", shingle) for at in range(0, len(texts), 256)
                  for t in texts[at:at + 256].to_pylist()]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return computed(text)


def syndrome(values: np.ndarray) -> np.ndarray:
    """The position (from 1) of the bit to flip for a code word in the first 15 bits; 0 if it is one."""
    found = np.zeros_like(values)
    for bit in range(CODED):
        found ^= (values >> bit & 1) * (bit + 1)
    return found


@cache
def flips(width: int, radius: int) -> tuple[np.ndarray, ...]:
    """For each syndrome, the bit patterns of at most ``radius`` bits that lead to an anchor."""
    patterns = np.array([sum(1 << bit for bit in bits) for n in range(radius + 1)
                         for bits in combinations(range(width), n)])
    own = syndrome(patterns)
    return tuple(patterns[own == s] for s in range(CODED + 1))


def anchors(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchor, fingerprint and whether it is at home there, for every anchor that a fingerprint goes to."""
    for number, (shift, width) in enumerate(PARTS):
        values = (prints >> np.uint64(shift) & np.uint64((1 << width) - 1)).astype(np.int64)
        needed = syndrome(values)
        home = values ^ np.where(needed > 0, 1 << np.maximum(needed - 1, 0), 0)
        for s, patterns in enumerate(flips(width, 1 + distance // len(PARTS))):
            own = needed == s
            reached = values[own][:, None] ^ patterns
            yield ((reached + (number << 32)).ravel(), np.repeat(prints[own], len(patterns)),
                   (reached == home[own][:, None]).ravel())


def link_anchor(prints: np.ndarray, at_home: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the pairs (at home, any) within the distance connect: at most one per fingerprint.

    A fingerprint is compared only with those that it isn't connected to yet,
    so a large group of near copies costs little more than one comparison each.
    """
    group = np.arange(len(prints))
    for i in np.flatnonzero(at_home):
        others = np.flatnonzero(group != group[i])
        near = others[np.bitwise_count(prints[others] ^ prints[i]) <= distance]
        if len(near):
            group[np.isin(group, group[near])] = group[i]
    linked = np.flatnonzero(group != np.arange(len(prints)))
    return prints[linked], prints[group[linked]]


def tile(placed: DataFrame, crowd: int) -> DataFrame:
    """Cut each anchor with more than ``crowd`` fingerprints into tiles, numbered in the upper bits of ``anchor``.

    The fingerprints of such an anchor are dealt into blocks. Tile (a, b) holds
    those at home in block a and all of block b, so every pair meets in one.
    """
    # There are half a million anchors at most, so their sizes can be broadcast.
    sizes = placed.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > crowd)
    blocks = keep(sizes.select("anchor", F.ceil(F.col("n") / crowd).alias("blocks")), "crowded-anchors")
    own, number = F.pmod(F.xxhash64("print"), F.col("blocks")), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)

    def member(a: Column, b: Column, home: Column) -> Column:
        return F.struct((a * F.col("blocks") + b).alias("tile"), home.alias("home"))

    as_other = F.transform(number, lambda a: member(a, own, F.col("home") & (a == own)))
    as_home = F.transform(F.filter(number, lambda b: F.col("home") & (b != own)), lambda b: member(own, b, F.lit(True)))
    alone = F.array(F.struct(F.lit(0).cast("long").alias("tile"), F.col("home")))
    tiles = F.when(F.col("blocks").isNull(), alone).otherwise(F.concat(as_other, as_home))
    return placed.join(F.broadcast(blocks), "anchor", "left").select("anchor", "print", F.explode(tiles).alias("at")).select(
        (F.col("anchor") + F.shiftleft("at.tile", ANCHOR_BITS)).alias("anchor"), "print", "at.home")


def link(prints: DataFrame, distance: int, crowd: int = 1 << 16) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs within ``distance`` bits.

    No task compares more than about twice ``crowd`` fingerprints at a time.
    """

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("print").to_numpy().view(np.uint64)
            for at in range(0, len(values), 1 << 14):
                for anchor, own, home in anchors(values[at:at + (1 << 14)], distance):
                    yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(own.view(np.int64)), pa.array(home)],
                                                     ["anchor", "print", "home"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)]

        def compared(columns: list[np.ndarray]) -> pa.RecordBatch:
            anchor, values, home = columns
            edges = [0, *(np.flatnonzero(np.diff(anchor)) + 1).tolist(), len(anchor)]
            busy = np.add.reduceat(home, edges[:-1], dtype=np.int64) if len(anchor) else []
            found = [link_anchor(values[start:end], home[start:end], distance)
                     for start, end, n in zip(edges, edges[1:], busy) if n and end - start > 1]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.uint64), *side]).view(np.int64))
                 for side in ([a for a, _ in found], [b for _, b in found])], ["a", "b"])

        for batch in batches:
            columns = [np.concatenate([old, new]) for old, new in zip(rest, (
                batch.column("anchor").to_numpy(), batch.column("print").to_numpy().view(np.uint64),
                batch.column("home").to_numpy(zero_copy_only=False)))]
            last = int(np.searchsorted(columns[0], columns[0][-1])) if len(columns[0]) else 0
            yield compared([column[:last] for column in columns])
            rest = [column[last:] for column in columns]
        yield compared(rest)

    placed = tile(prints.mapInArrow(replicate, "anchor long, print long, home boolean"), crowd)
    return placed.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long").distinct()


def group_near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (hex) and component_id, the least doc_id reachable over links.

    Fingerprints are over ``shingle`` consecutive words, A-Z in lower case;
    two are linked if they differ in at most ``distance`` bits. Null and empty
    texts have fingerprint 0; long texts are read whole. Repeated rows give equal
    rows. A null doc_id is passed over when the least is sought. Other columns are
    ignored, whatever their names, and an empty table gives an empty result.
    """
    prints = keep(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("print")), "fingerprints")
    distinct = keep(prints.groupBy("print").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = connect(link(distinct.select("print"), distance))
    rooted = distinct.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "least", F.coalesce("root", "print").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = rooted.join(least, "root").select("print", "component_id")
    return prints.join(labels, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The documents without near copies: of each group the one with the least doc_id stays.

    Rows that share a doc_id are one document and stay or go together.
    """
    dropped = group_near_copies(docs, shingle, distance).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
