"""Mix the documents of several sources so that each source keeps its target weight throughout.

Every source is cut into blocks of about equal size. A source of weight w must
have its j-th block (from 0) in the output between slots floor(j / w) and
ceil((j + 1) / w): a proportionate-fair schedule. Taking the released block with
the earliest deadline at each slot meets all deadlines, so after any number of
slots each source is less than one block from its share. The schedule covers
the whole output, so no rounding adds up. A source that is too small for its
weight starts again; every document is in the output at least once.
"""

from __future__ import annotations

from fractions import Fraction
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.sequences import running_count

#: Up to so many blocks, their slots are broadcast to the documents.
BROADCAST_BLOCKS = 1 << 22
#: Documents that one task numbers at a time.
RANGE_ROWS = 20_000


def integer_shares(weights: list[float], period: int) -> list[int]:
    """Slots per period for each weight: at least one each, ``period`` in all, by largest remainder."""
    if len(weights) > period:
        raise ValueError(f"{len(weights)} sources don't fit into a period of {period} slots")
    free, total = period - len(weights), sum(map(Fraction, weights))
    exact = [free * Fraction(weight) / total for weight in weights]
    shares = [1 + int(x) for x in exact]
    for i in sorted(range(len(exact)), key=lambda i: int(exact[i]) - exact[i])[:period - sum(shares)]:
        shares[i] += 1
    return shares


def schedule(shares: list[int], length: int | None = None) -> list[list[int]]:
    """For each source the slots of its blocks among ``length`` (one period if None), by earliest deadline first."""
    period = sum(shares)
    slots: list[list[int]] = [[] for _ in shares]
    released = [(0, i) for i in range(len(shares))]
    heapify(released)
    due: list[tuple[int, int]] = []
    for slot in range(period if length is None else length):
        while released and released[0][0] <= slot:
            i = heappop(released)[1]
            heappush(due, (-(-(len(slots[i]) + 1) * period // shares[i]), i))
        i = heappop(due)[1]
        slots[i].append(slot)
        heappush(released, (len(slots[i]) * period // shares[i], i))
    return slots


def place(docs: DataFrame, weights: dict[str, float] | None = None, tempering: float = 0.8, block: int = 16,
          period: int = 1 << 50, most_turns: int = 100) -> DataFrame:
    """The documents' columns in a struct ``doc`` with ``slot``, ``epoch`` and ``tie``, in no order.

    ``weights`` gives each source's target share of the documents; without it a
    source of n documents gets n ** ``tempering``. Every source counts singly,
    null among them; sources that ``weights`` doesn't name are one pool with the
    least weight. ``block`` is the largest mean number of documents in a block,
    ``period`` the number of steps to which shares are exact. Blocks of a source differ
    by one document at most. A source with far less weight than documents makes the
    others repeat; beyond ``most_turns`` times the input this is an error.
    """
    spark = docs.sparkSession
    pool = F.col("source") if weights is None else F.when(F.col("source").isin(list(weights)), F.col("source"))
    sizes = docs.groupBy(pool.alias("pool")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "pool").collect()
    own = {row.pool: row.n for row in sizes}
    blocks = [-(-n // block) for n in own.values()]
    wanted = [n ** tempering if weights is None else weights.get(source, min(weights.values(), default=1))
              for source, n in own.items()]
    shares = integer_shares([w * b / n for w, b, n in zip(wanted, blocks, own.values(), strict=True)], period) if own else []
    length = max((-(-b * period // share) for b, share in zip(blocks, shares, strict=True)), default=0)
    if length > most_turns * max(sum(blocks), 1):
        raise ValueError(f"to use every document once at these weights, the output needs {length} blocks for the "
                         f"{sum(blocks)} that there are; raise the least weights or most_turns")
    slots = schedule(shares, length)
    last = max((slot[b - 1] for b, slot in zip(blocks, slots, strict=True)), default=-1)
    used = [np.array(slot, np.int64) for slot in slots]
    used = [slot[slot <= last] for slot in used]
    turns = [(len(slot) - 1) // b for b, slot in zip(blocks, used, strict=True)]

    source_ids = range(len(own))
    plan = spark.createDataFrame(pa.table({
        "pool": pa.array(list(own), pa.string()), "pool_id": pa.array(source_ids, pa.int64()),
        "blocks": pa.array(blocks, pa.int64()), "turns": pa.array(turns, pa.int64()),
        "documents": pa.array(list(own.values()), pa.int64())}))
    none = [np.zeros(0, np.int64)]
    placed = spark.createDataFrame(pa.table({
        "pool_id": np.repeat(np.arange(len(used)), [len(slot) for slot in used]).astype(np.int64),
        "number": np.concatenate(none + [np.arange(len(slot)) for slot in used]),
        "slot": np.concatenate(none + used)}))

    taken = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), pool.alias("pool"),
                        F.xxhash64("doc_id").alias("tie"))
    known = taken.join(F.broadcast(plan), taken.pool.eqNullSafe(plan.pool)).drop("pool")
    # Documents are numbered in the order of their hash, a small range of hashes at a time.
    ranges = max(1, sum(own.values()) // RANGE_ROWS)
    chunk = F.floor((F.col("tie") / 2.0 ** 64 + 0.5) * ranges)
    ordered = running_count(known, ["pool_id"], ["tie"], [chunk], F.lit(True), "place")
    block_number = F.floor((F.col("place") - 1) * F.col("blocks") / F.col("documents"))
    numbered = ordered.select("doc", "tie", "blocks", "pool_id", block_number.alias("block"),
                              F.explode(F.sequence(F.lit(0), F.col("turns"))).alias("epoch")).withColumn(
        "number", F.col("block") + F.col("epoch") * F.col("blocks"))
    return numbered.join(F.broadcast(placed) if last < BROADCAST_BLOCKS else placed, ["pool_id", "number"]).select(
        "doc", "tie", "epoch", "slot")


def in_order(placed: DataFrame) -> DataFrame:
    return placed.repartitionByRange("slot", "tie").sortWithinPartitions("slot", "tie", "epoch")


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The documents in mixed order, with their columns as they are; see ``place`` for the settings."""
    return in_order(place(docs, **settings)).select("doc.*")


def positions(docs: DataFrame, **settings) -> DataFrame:
    """doc_id, source, epoch (0 for a document's first use) and slot of its block in the mixed order."""
    placed = place(docs.select("doc_id", "source"), **settings)
    return in_order(placed).select("doc.doc_id", "doc.source", "epoch", "slot")
