"""Connected components of a graph given by its links, however long its chains are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.storage import keep


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_least(links: DataFrame) -> DataFrame:
    """Link each node's neighbours b to the least of them all and the node a itself."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return links.join(least, "a")


def connect(links: DataFrame) -> DataFrame:
    """For links (a, b) between long ids: one row (node, root) for each node, the root being its component's least id.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its least neighbour, then its smaller ones. The number of
    rounds grows with the logarithm of the longest chain. Both steps use minima
    that combine before the shuffle, so that a node with very many neighbours
    is no burden for one task.
    """
    now = keep(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
               "links")
    state = None
    while True:
        large = _to_least(_both_ways(now)).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = large.where("a != b").distinct()
        small = _to_least(down)
        now = keep(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .unionByName(small.select("a", F.col("least").alias("b"))).where("a != b").distinct(), "links")
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
