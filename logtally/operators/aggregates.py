"""Grouped counts and maxima.

Every aggregate here is algebraic, so Spark plans a partial aggregate before
the exchange: a map task sends one row per group, not one per line. That also
removes the skew of a key (a level, a hot host) that holds most of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.columns import bucket_label, code_points, second_label, utf16_units


def count_rows() -> Column:
    """A 64-bit row count."""
    return F.count(F.lit(1))


def count_if(cond: Column) -> Column:
    """Rows for which ``cond`` holds, 0 when none."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long"), F.lit(0).cast("long"))


def count_by(df: DataFrame, *keys: str | Column, name: str = "n") -> DataFrame:
    """Rows per key: ``(*keys, n)``; a key without rows gives no row."""
    return df.groupBy(*keys).agg(count_rows().alias(name))


def max_length_by_level(logs: DataFrame, length: str = "message_length") -> DataFrame:
    """Greatest message length per level: ``(level, max_length)``."""
    return logs.groupBy("level").agg(F.max(length).cast("long").alias("max_length"))


def bucket_start(bucket_seconds: int = 1) -> Column:
    """The ``HH:mm:ss`` start of the line's bucket of ``bucket_seconds``.

    With one-second buckets this is the time with its milliseconds cut off.
    """
    if bucket_seconds < 1:
        raise ValueError(f"bucket_seconds must be at least 1, got {bucket_seconds}")
    if bucket_seconds == 1:
        return second_label(F.col("time"))
    return bucket_label(F.col("time_ms"), bucket_seconds)


def with_bucket(logs: DataFrame, bucket_seconds: int = 1) -> DataFrame:
    """Adds ``bucket``, the start of the line's bucket."""
    return logs.withColumn("bucket", bucket_start(bucket_seconds))


def with_message_length(logs: DataFrame, units: str = "code_points") -> DataFrame:
    """Sets ``message_length`` in ``code_points`` (the default) or ``utf16`` units."""
    if units == "code_points":
        return logs.withColumn("message_length", code_points(F.col("message")))
    if units == "utf16":
        return logs.withColumn("message_length", utf16_units(F.col("message")))
    raise ValueError(f"units must be code_points or utf16, got {units!r}")
