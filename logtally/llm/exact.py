"""Exact duplicates, with frequent texts told apart from the rest.

Each partition runs the Misra-Gries algorithm over its text digests. A digest
that makes up more than one in ``counters`` rows is sure to survive the merge of
these summaries; the survivors are counted exactly. The frequent ones, at most
``counters``, are broadcast, and their copies are removed where they are read.
All other digests, none of which has more than one in ``counters`` rows, meet in
an ordinary shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.storage import keep


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def summarise(counts: Counter, counters: int) -> Counter:
    """The Misra-Gries reduction: take the first count that finds no counter off all."""
    if len(counts) <= counters:
        return counts
    cut = sorted(counts.values(), reverse=True)[counters]
    return Counter({digest: n - cut for digest, n in counts.items() if n > cut})


def frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """At most ``2 * counters`` digests, among them all that more than one row in ``counters`` has.

    The summaries take less than one in ``2 * counters`` rows off a digest's count.
    """
    kept = 2 * counters

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            counts.update(batch.column("digest").to_pylist())
            counts = summarise(counts, kept)
        yield pa.RecordBatch.from_pydict({"digest": pa.array(list(counts), pa.binary()),
                                          "n": pa.array(list(counts.values()), pa.int64())})

    merged = digests.select("digest").mapInArrow(summaries, "digest binary, n long").groupBy("digest").agg(
        F.sum("n").alias("n"))
    return merged.where(F.col("n") * kept >= digests.count()).select("digest")


def winners(rows: DataFrame, counters: int) -> DataFrame:
    """Exact size and largest id of each frequent group: columns digest, size, largest."""
    total = rows.count()
    candidates = F.broadcast(frequent_digests(rows, counters))
    counted = rows.join(candidates, "digest").groupBy("digest").agg(
        F.count("*").alias("size"), F.max("id").alias("largest"))
    return keep(counted.where((F.col("size") > 1) & (F.col("size") * counters > total)), "frequent-texts")


def copy_groups(docs: DataFrame, counters: int = 10_000) -> DataFrame:
    """One row per document: the group of equal texts that it belongs to.

    Columns doc_id, keep_id (the largest doc_id of the group), group_size, kept,
    text_sha256. A null text counts as empty. Exactly one row of a group is
    kept: where rows repeat the largest doc_id too, one of them. A null doc_id
    is below all others.
    """
    rows = keep(docs.select(F.col("doc_id").alias("id"), text_digest(F.col("text")).alias("digest")), "digests")
    frequent = F.broadcast(winners(rows, counters))
    marked = rows.join(frequent, "digest", "left")
    removed = F.col("size").isNotNull() & ~F.col("id").eqNullSafe(F.col("largest"))
    group = Window.partitionBy("digest")
    kept = marked.where(~removed).select(
        "id", "digest", F.coalesce("largest", F.max("id").over(group)).alias("keep_id"),
        F.coalesce("size", F.count("*").over(group)).alias("group_size"),
        (F.row_number().over(group.orderBy(F.desc("id"))) == 1).alias("kept"))
    gone = marked.where(removed).select("id", "digest", F.col("largest").alias("keep_id"),
                                        F.col("size").alias("group_size"), F.lit(False).alias("kept"))
    return kept.unionByName(gone).select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                                         F.lower(F.hex("digest")).alias("text_sha256"))


def keep_one(docs: DataFrame, counters: int = 10_000) -> DataFrame:
    """The documents without the copies that ``copy_groups`` would drop, with their columns as they are."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.col("doc_id").alias("id"),
                       text_digest(F.col("text")).alias("digest"))
    frequent = F.broadcast(winners(keep(rows.select("id", "digest"), "digests"), counters))
    left = rows.join(frequent, "digest", "left").where(
        F.col("size").isNull() | F.col("id").eqNullSafe(F.col("largest")))
    last = F.row_number().over(Window.partitionBy("digest").orderBy(F.desc("id")))
    return left.withColumn("place", last).where("place = 1").select("doc.*")
