"""Reading stored two-column result files back as typed rows.

A stored line is ``key<separator>count`` where the separator is a tab or
``", "``. Leading and trailing spaces and tabs are removed, the line is split
at its first run of tabs, spaces and commas, and the line parses when the key
is non-empty and the count is only ASCII digits fitting in 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SPLIT = r"(?s)^([^ \t,]*)[ \t,]+(.*)\z"


def _trimmed(value: Column) -> Column:
    return F.regexp_replace(value, r"^[ \t]+|[ \t]+\z", "")


def count_key(value: Column) -> Column:
    """The key of a stored line, empty when it has no separator."""
    return F.regexp_extract(_trimmed(value), _SPLIT, 1)


def count_value(value: Column) -> Column:
    """The count of a stored line, NULL when it does not parse."""
    text = F.regexp_extract(_trimmed(value), _SPLIT, 2)
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("long"))


def _parsed(value: Column) -> Column:
    return (count_key(value) != "") & count_value(value).isNotNull()


def parse_counts(stored: DataFrame, keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Stored lines that parse, as ``(*keep, key, n)``."""
    value = F.col("value")
    return (stored.where(_parsed(value))
            .select(*keep, count_key(value).alias("key"), count_value(value).alias("n")))


def rejected_counts(stored: DataFrame, keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Stored lines that do not parse, as ``(*keep, value)``."""
    return stored.where(~_parsed(F.col("value"))).select(*keep, "value")


def read_counts(spark: SparkSession, path: str, key_name: str = "bucket") -> DataFrame:
    """Read stored count files (a file or folder of text parts) as ``(key_name, n)``.

    Lines that do not parse raise an error instead of being skipped silently.
    """
    text = spark.read.text(path)
    ok = _parsed(F.col("value"))
    checked = F.when(ok, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("unreadable stored count line: "), F.col("value"))))
    return text.select(F.when(checked, count_key(F.col("value"))).alias(key_name),
                       F.when(checked, count_value(F.col("value"))).alias("n"))
