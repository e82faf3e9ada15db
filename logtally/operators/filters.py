"""Row filters over typed log rows.

Bounds and patterns are parameters, so they become literals: Catalyst folds
them and a literal ``rlike`` pattern is compiled once per task, not per row.
Cheap comparisons are written before the regex, since ``AND`` short-circuits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.columns import parse_time_param


def interval_condition(start: str, end: str, time_ms: str = "time_ms") -> Column:
    """``start < time < end``, both bounds excluded; start >= end selects nothing."""
    lo = parse_time_param(start, "start")
    hi = parse_time_param(end, "end")
    if lo >= hi:
        return F.lit(False)
    return (F.col(time_ms) > F.lit(lo)) & (F.col(time_ms) < F.lit(hi))


def outside_condition(start: str, end: str, time_ms: str = "time_ms") -> Column:
    """``time < start or time > end``; a time on a bound is in neither this nor the interval."""
    lo = parse_time_param(start, "start")
    hi = parse_time_param(end, "end")
    return (F.col(time_ms) < F.lit(lo)) | (F.col(time_ms) > F.lit(hi))


def pattern_condition(pattern: str, column: str = "message") -> Column:
    """The column holds a match of a Java regex somewhere (search, case-sensitive)."""
    if not isinstance(pattern, str):
        raise ValueError(f"pattern must be a string, got {pattern!r}")
    return F.col(column).rlike(pattern)


def outside_interval(logs: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose time of day lies before ``start`` or after ``end``."""
    return logs.where(outside_condition(start, end))


def matching(logs: DataFrame, pattern: str, column: str = "message") -> DataFrame:
    """Rows whose message holds a match of ``pattern``."""
    return logs.where(pattern_condition(pattern, column))


def interval_match_condition(start: str, end: str, pattern: str, level: str | None = None) -> Column:
    """Inside the interval, of ``level`` when given, and matching ``pattern`` (cheap tests first)."""
    cond = interval_condition(start, end)
    if level is not None:
        cond = cond & (F.col("level") == F.lit(level))
    return cond & pattern_condition(pattern)


def interval_matches(logs: DataFrame, start: str, end: str, pattern: str,
                     level: str | None = None) -> DataFrame:
    """Rows inside the interval, of ``level`` when given, whose message matches ``pattern``."""
    return logs.where(interval_match_condition(start, end, pattern, level))


def regex_is_valid(pattern: Column) -> Column:
    """True when a column holds a valid Java regex, false when it does not compile, NULL for NULL."""
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("matches"), pattern, F.lit(""))
    return F.when(pattern.isNotNull(), compiled.isNotNull())
