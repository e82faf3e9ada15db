"""Order-dependent operators that stay distributed when one group is huge.

A window partitioned by a run sends all of that run's rows to one task, and a
single run may hold a large share of a data set. These helpers split each
group into *chunks*: contiguous pieces of its order, named by columns that
increase with it (a second of the run, or a file and a megabyte of offsets).
Windows run per chunk, in parallel; the rows at chunk borders are then
stitched using one summary row per chunk, which is small because a group has
at most as many chunks as, say, seconds in a day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _chunked(df: DataFrame, chunk: Sequence[Column]) -> tuple[DataFrame, list[str]]:
    names = [f"_chunk{i}" for i in range(len(chunk))]
    return df.select("*", *[c.alias(n) for c, n in zip(chunk, names)]), names


def consecutive_pairs(df: DataFrame, by: Sequence[str], order: Sequence[str],
                      chunk: Sequence[Column], cols: Sequence[str]) -> DataFrame:
    """One row per pair of consecutive rows in ``order`` within each ``by`` group.

    Columns: ``*by``, ``prev_<c>`` of the earlier row and ``<c>`` of the later
    row for each ``c`` in ``cols``. Pairs never span two groups. ``order``
    must be a total order of the group's rows and ``chunk`` must not decrease
    along it.
    """
    d, kcols = _chunked(df, chunk)
    w = Window.partitionBy(*by, *kcols).orderBy(*order)
    inner = (d.select(*by, *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols], *cols,
                      F.row_number().over(w).alias("_rn"))
             .where(F.col("_rn") > 1).drop("_rn"))
    key = F.struct(*[F.col(o) for o in order])
    vals = F.struct(*[F.col(c) for c in cols])
    summary = d.groupBy(*by, *kcols).agg(F.min_by(vals, key).alias("_first"),
                                         F.max_by(vals, key).alias("_last"))
    wc = Window.partitionBy(*by).orderBy(*kcols)
    border = (summary.select(*by, F.lag("_last").over(wc).alias("_prev"), "_first")
              .where(F.col("_prev").isNotNull())
              .select(*by, *[F.col(f"_prev.{c}").alias(f"prev_{c}") for c in cols],
                      *[F.col(f"_first.{c}").alias(c) for c in cols]))
    return inner.unionByName(border)


def join_close_spans(spans: DataFrame, by: Sequence[str], gap: int) -> DataFrame:
    """Merges the spans ``(start, end, n)`` of a group that begin at most ``gap`` after the one before ends.

    The spans of a group must not overlap. Applied per chunk first and per
    group afterwards, the second pass sees only the merged spans.
    """
    w = Window.partitionBy(*by).orderBy("start", "end")
    apart = F.when(F.col("start") - F.lag("end").over(w) > F.lit(gap), 1).otherwise(0)
    numbered = spans.withColumn("_apart", apart).withColumn(
        "_span", F.sum("_apart").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy(*by, "_span").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                               F.sum("n").alias("n")).drop("_span"))


def running_count(df: DataFrame, by: Sequence[str], order: Sequence[str],
                  chunk: Sequence[Column], flag: Column, name: str) -> DataFrame:
    """Adds ``name``: rows of the group, up to and including this one, for which ``flag`` holds."""
    d, kcols = _chunked(df.withColumn("_flag", F.when(flag, 1).otherwise(0)), chunk)
    w = (Window.partitionBy(*by, *kcols).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = d.withColumn("_local", F.sum("_flag").over(w))
    wc = (Window.partitionBy(*by).orderBy(*kcols)
          .rowsBetween(Window.unboundedPreceding, -1))
    before = (d.groupBy(*by, *kcols).agg(F.sum("_flag").alias("_total"))
              .select(*by, *kcols, F.coalesce(F.sum("_total").over(wc), F.lit(0)).alias("_before")))
    return (local.join(before, [*by, *kcols])
            .withColumn(name, (F.col("_before") + F.col("_local")).cast("long"))
            .drop("_flag", "_local", "_before", *kcols))


def greatest_before(df: DataFrame, by: Sequence[str], chunk: Sequence[str], order: Sequence[str], value: Column,
                    name: str) -> DataFrame:
    """Adds ``name``: the greatest ``value`` among the group's earlier rows, NULL if none has one.

    ``chunk`` names columns that don't decrease along the order. Rows stay in the
    partitions of ``by`` and ``chunk`` if they are dealt by these columns already.
    """
    d = df.withColumn("_value", value)
    w = Window.partitionBy(*by, *chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = _before_chunks(d.groupBy(*by, *chunk).agg(F.max("_value").alias("_value")), by, chunk)
    return (d.withColumn("_local", F.max("_value").over(w)).join(before, [*by, *chunk])
            .withColumn(name, F.greatest("_local", "_before")).drop("_value", "_local", "_before"))


def _before_chunks(chunks: DataFrame, by: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """For each chunk the greatest value of the chunks before it, one level of chunks at a time."""
    *outer, last = keys
    w = Window.partitionBy(*by, *outer).orderBy(last).rowsBetween(Window.unboundedPreceding, -1)
    within = chunks.select(*by, *keys, F.max("_value").over(w).alias("_before"))
    if not outer:
        return within
    wider = _before_chunks(chunks.groupBy(*by, *outer).agg(F.max("_value").alias("_value")), by, outer)
    return (within.join(wider.withColumnRenamed("_before", "_wider"), [*by, *outer])
            .withColumn("_before", F.greatest("_before", "_wider")).drop("_wider"))
