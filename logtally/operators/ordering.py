"""Orderings, rankings and top-k.

String keys sort in binary (UTF-8 byte, hence code point) order, Spark's
default collation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Rows in ascending key order."""
    return df.orderBy(*keys)


def count_order(key: str | Sequence[str], count: str = "n") -> list[Column]:
    """Busiest first: count descending, ties broken by the key ascending."""
    keys = [key] if isinstance(key, str) else list(key)
    return [F.col(count).desc(), *[F.col(k).asc() for k in keys]]


def rank_by_count(df: DataFrame, key: str | Sequence[str], count: str = "n",
                  name: str = "position", by: Sequence[str] = ()) -> DataFrame:
    """Adds the 1-based place of each row in the busiest-first order, per ``by`` group.

    Without ``by`` the window has one partition. Use it on aggregated results
    whose size is bounded (levels, or at most 86,400 seconds of a day), never
    on raw lines.
    """
    w = Window.partitionBy(*by).orderBy(*count_order(key, count))
    return df.withColumn(name, F.row_number().over(w).cast("long"))


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "position") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their 1-based position.

    Spark turns ``row_number() <= k`` into a group limit that also runs before
    the exchange, so each map task ships at most ``k`` rows per group and a
    group holding most of the rows does not end up whole in one task.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn(name, F.row_number().over(w).cast("long"))
            .where(F.col(name) <= F.lit(k)))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their position (a distributed take-ordered)."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
