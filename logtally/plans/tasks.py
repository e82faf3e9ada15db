"""The four log analysis tasks and their variants over typed log rows.

``logs`` is the typed table made by :func:`logtally.operators.parse.parse_logs`:
``(path, offset, host, time, time_ms, level, message, message_length)``, one
row per distinct line.

Each query is one Spark plan: scan, filter, partial aggregate, one hash
exchange on the group key, final aggregate and (for ordered results) a range
exchange and sort of the small aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.columns import parse_time_param
from logtally.operators.aggregates import bucket_start, count_by, count_if, count_rows, max_length_by_level
from logtally.operators.filters import (
    interval_condition,
    interval_matches,
    matching,
    outside_interval,
    pattern_condition,
)
from logtally.operators.ordering import rank_by_count, sort_by_key
from logtally.plans import defaults as D
from logtally.plans.sql import LOGS_WITH, bucket_sql, sql_str


def level_counts(logs: DataFrame) -> DataFrame:
    """Lines per level over the whole log, by level: ``(level, n)``."""
    return sort_by_key(count_by(logs, "level"), "level")


def matched_level_counts(logs: DataFrame, start: str, end: str, pattern: str) -> DataFrame:
    """Lines per level inside the open interval whose message matches: ``(level, n)``."""
    return sort_by_key(count_by(interval_matches(logs, start, end, pattern), "level"), "level")


def error_timeline(logs: DataFrame, start: str, end: str, pattern: str, level: str = "ERROR",
                   bucket_seconds: int = 1) -> DataFrame:
    """Matching lines of ``level`` per time bucket inside the interval, in time order: ``(bucket, n)``."""
    rows = interval_matches(logs, start, end, pattern, level).select(bucket_start(bucket_seconds).alias("bucket"))
    return sort_by_key(count_by(rows, "bucket"), "bucket")


def error_intervals_by_width(logs: DataFrame, start: str, end: str, pattern: str,
                             bucket_seconds: int, level: str = "ERROR") -> DataFrame:
    """Buckets of ``bucket_seconds`` ranked busiest first: ``(bucket, n, position)``."""
    counts = error_timeline(logs, start, end, pattern, level, bucket_seconds)
    return rank_by_count(counts, "bucket").orderBy("position")


def busiest_error_intervals(logs: DataFrame, start: str, end: str, pattern: str,
                            level: str = "ERROR") -> DataFrame:
    """Seconds of the interval ranked by matching ``level`` lines: ``(bucket, n, position)``."""
    return error_intervals_by_width(logs, start, end, pattern, 1, level)


def longest_matched_message(logs: DataFrame, pattern: str) -> DataFrame:
    """Greatest length of a matching message per level, no time filter: ``(level, max_length)``."""
    return sort_by_key(max_length_by_level(matching(logs, pattern)), "level")


def level_counts_by_interval(logs: DataFrame, start: str, end: str, pattern: str,
                             bucket_seconds: int) -> DataFrame:
    """The filtered per-level counts broken down by time bucket: ``(bucket, level, n)``."""
    rows = interval_matches(logs, start, end, pattern).select(
        bucket_start(bucket_seconds).alias("bucket"), "level")
    return sort_by_key(count_by(rows, "bucket", "level"), "bucket", "level")


def longest_pattern_instance(logs: DataFrame, pattern: str) -> DataFrame:
    """Length of the longest match of ``pattern`` in any message, per level: ``(level, max_length)``.

    Matches are found by repeated left-to-right search over the message (the
    whole match, group 0), so the longest instance counts, not the first.
    """
    found = F.regexp_extract_all(F.col("message"), F.lit(pattern), 0)
    longest = F.array_max(F.transform(found, lambda m: F.char_length(m)))
    rows = matching(logs, pattern).select("level", longest.alias("longest"))
    return sort_by_key(rows.groupBy("level").agg(F.max("longest").cast("long").alias("max_length")),
                       "level")


def out_of_interval_counts(logs: DataFrame, start: str, end: str) -> DataFrame:
    """Lines per level before ``start`` or after ``end``: ``(level, n)``."""
    return sort_by_key(count_by(outside_interval(logs, start, end), "level"), "level")


def matched_share_by_level(logs: DataFrame, start: str, end: str, pattern: str) -> DataFrame:
    """Per level, all lines, those inside the interval that match, and their share."""
    hit = interval_condition(start, end) & pattern_condition(pattern)
    agg = logs.groupBy("level").agg(count_rows().alias("total"), count_if(hit).alias("matched"))
    return sort_by_key(agg.withColumn("share", F.col("matched") / F.col("total")), "level")


# Reference SQL (DuckDB) for the analyses above, with the standard parameters.
_LO = parse_time_param(D.START)
_HI = parse_time_param(D.END)
_IN = f"time_ms > {_LO} AND time_ms < {_HI}"
_MATCH = f"regexp_matches(message, {sql_str(D.PATTERN)})"
_ERR = f"level = {sql_str(D.LEVEL)}"

LEVEL_COUNTS_SQL = LOGS_WITH + "SELECT level, count(*) AS n FROM logs GROUP BY level ORDER BY level"

MATCHED_LEVEL_COUNTS_SQL = LOGS_WITH + f"""SELECT level, count(*) AS n FROM logs
WHERE {_IN} AND {_MATCH} GROUP BY level ORDER BY level"""

ERROR_TIMELINE_SQL = LOGS_WITH + f"""SELECT substr(time, 1, 8) AS bucket, count(*) AS n FROM logs
WHERE {_IN} AND {_ERR} AND {_MATCH} GROUP BY bucket ORDER BY bucket"""

BUSIEST_ERROR_INTERVALS_SQL = LOGS_WITH + f""", c AS (
  SELECT substr(time, 1, 8) AS bucket, count(*) AS n FROM logs
  WHERE {_IN} AND {_ERR} AND {_MATCH} GROUP BY bucket)
SELECT bucket, n, row_number() OVER (ORDER BY n DESC, bucket) AS position FROM c ORDER BY position"""

ERROR_INTERVALS_BY_WIDTH_SQL = LOGS_WITH + f""", c AS (
  SELECT {bucket_sql('time_ms', D.BUCKET_SECONDS)} AS bucket, count(*) AS n FROM logs
  WHERE {_IN} AND {_ERR} AND {_MATCH} GROUP BY bucket)
SELECT bucket, n, row_number() OVER (ORDER BY n DESC, bucket) AS position FROM c ORDER BY position"""

LONGEST_MATCHED_MESSAGE_SQL = LOGS_WITH + f"""SELECT level, max(message_length) AS max_length FROM logs
WHERE regexp_matches(message, {sql_str(D.LENGTH_PATTERN)}) GROUP BY level ORDER BY level"""

LEVEL_COUNTS_BY_INTERVAL_SQL = LOGS_WITH + f"""SELECT {bucket_sql('time_ms', D.BUCKET_SECONDS)} AS bucket,
  level, count(*) AS n FROM logs WHERE {_IN} AND {_MATCH} GROUP BY bucket, level ORDER BY bucket, level"""

LONGEST_PATTERN_INSTANCE_SQL = LOGS_WITH + f"""SELECT level,
  max(list_max(list_transform(regexp_extract_all(message, {sql_str(D.INSTANCE_PATTERN)}), lambda x: length(x))))
    AS max_length
FROM logs WHERE regexp_matches(message, {sql_str(D.INSTANCE_PATTERN)}) GROUP BY level ORDER BY level"""

OUT_OF_INTERVAL_COUNTS_SQL = LOGS_WITH + f"""SELECT level, count(*) AS n FROM logs
WHERE time_ms < {_LO} OR time_ms > {_HI} GROUP BY level ORDER BY level"""

MATCHED_SHARE_BY_LEVEL_SQL = LOGS_WITH + f"""SELECT level, count(*) AS total,
  count(*) FILTER (WHERE {_IN} AND {_MATCH}) AS matched,
  count(*) FILTER (WHERE {_IN} AND {_MATCH}) / count(*) AS share
FROM logs GROUP BY level ORDER BY level"""
