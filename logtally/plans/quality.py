"""Data quality: malformed lines, odd levels, redeliveries, listings and parameter sets.

``lines`` is the delivered-lines table ``(host, path, offset, value,
ingested_at)``; ``logs`` the typed rows of
:func:`logtally.operators.parse.parse_logs`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.columns import STANDARD_LEVELS, TIME_PATTERN, is_data_file, utf8_bytes
from logtally.operators.aggregates import count_if, count_rows
from logtally.operators.filters import regex_is_valid
from logtally.operators.parse import first_deliveries, malformed_counts, quarantine_lines
from logtally.operators.sequences import greatest_before
from logtally.plans.sql import CLASSIFIED_CTE, LINES_CTE, LOGS_WITH

TASKS = ("task1", "task2", "task3", "task4")

# Fields each task needs: task1 filtered counts, task2 error ranking,
# task3 plain counts, task4 longest message.
TASK_FIELDS = {
    "task1": ("start_time", "end_time", "pattern"),
    "task2": ("start_time", "end_time", "pattern", "level", "bucket_seconds"),
    "task3": (),
    "task4": ("pattern",),
}


def quarantine_malformed_lines(lines: DataFrame) -> DataFrame:
    """Every malformed line once, as delivered, with its reason: ``(path, offset, host, value, reason)``."""
    return quarantine_lines(lines).select("path", "offset", "host", "value", "reason")


def malformed_line_report(lines: DataFrame) -> DataFrame:
    """Malformed lines per host and reason: ``(host, reason, n)``."""
    return malformed_counts(lines, ("host",)).orderBy("host", "reason")


def unknown_level_counts(logs: DataFrame) -> DataFrame:
    """Levels other than the four standard ones: ``(level, n, case_variant)``, most frequent first.

    ``case_variant`` is true when the level in upper case (ASCII letters only)
    is a standard level, as for ``error`` or ``Warn``.
    """
    standard = F.lit(list(STANDARD_LEVELS))
    upper_ascii = F.translate(F.col("level"), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return (logs.where(~F.col("level").isin(*STANDARD_LEVELS))
            .groupBy("level").agg(count_rows().alias("n"))
            .select("level", "n", F.array_contains(standard, upper_ascii).alias("case_variant"))
            .orderBy(F.col("n").desc(), F.col("level")))


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """Lines delivered more than once, with how often and when (malformed lines included)."""
    return (lines.groupBy("path", "offset")
            .agg(count_rows().alias("deliveries"),
                 F.count_distinct("ingested_at").alias("distinct_times"),
                 F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("last_ingested_at"))
            .where(F.col("deliveries") > 1)
            .orderBy("path", "offset"))


def shard_listing_reconcile(lines: DataFrame, shard_files: DataFrame) -> DataFrame:
    """Paths with lines but missing from the listing, and listed data files without lines.

    Lines are reduced to one row per path (a partial aggregate) before either
    anti-join, so the joins see files, not lines.
    """
    delivered = lines.groupBy("path").agg(F.any_value("host").alias("host"))
    listed = shard_files.select("path", "host")
    unlisted = (delivered.join(listed.select("path"), "path", "left_anti")
                .select("path", "host", F.lit("unlisted").alias("status")))
    no_lines = (listed.where(is_data_file(F.col("path")))
                .join(delivered.select("path"), "path", "left_anti")
                .select("path", "host", F.lit("no_lines").alias("status")))
    return unlisted.unionByName(no_lines).orderBy("path")


def _bad_time(c: Column) -> Column:
    return ~c.rlike(TIME_PATTERN)


def shard_completeness_check(lines: DataFrame) -> DataFrame:
    """Per file, the bytes that no delivered line covers: ``(path, lines, end_offset, missing_bytes, gaps)``.

    A line covers its bytes as delivered and its line feed; bytes covered twice count once.
    """
    end = F.col("offset") + utf8_bytes(F.col("value")) + 1
    known = first_deliveries(lines, end.alias("end"))
    placed = greatest_before(known, ["path"], ["chunk"], ["offset"], F.col("end"), "covered")
    missing = F.greatest(F.col("offset") - F.coalesce("covered", F.lit(0)), F.lit(0))
    return (placed.groupBy("path").agg(count_rows().alias("lines"), F.max("end").alias("end_offset"),
                                       F.sum(missing).alias("missing_bytes"), count_if(missing > 0).alias("gaps"))
            .orderBy("path"))


def task_params_validation(params: DataFrame) -> DataFrame:
    """Each parameter set with ``valid`` and the first reason it is rejected.

    Reasons, in order: ``unknown_task``, ``missing_field`` (a field the task
    needs is NULL), ``bad_time`` (a needed bound is not ``HH:mm:ss.SSS`` with
    hours 00-23, no trimming), ``bad_bucket`` (``bucket_seconds < 1``),
    ``bad_pattern`` (not a valid Java regex). An interval with start after
    end is valid and selects nothing.
    """
    task = F.col("task")

    def needs(field: str) -> Column:
        tasks = [t for t, fields in TASK_FIELDS.items() if field in fields]
        return task.isin(*tasks)

    missing = F.lit(False)
    for field in ("start_time", "end_time", "pattern", "level", "bucket_seconds"):
        missing = missing | (needs(field) & F.col(field).isNull())
    bad_time = (needs("start_time") & (_bad_time(F.col("start_time")) | _bad_time(F.col("end_time"))))
    bad_bucket = needs("bucket_seconds") & (F.col("bucket_seconds") < 1)
    bad_pattern = needs("pattern") & ~regex_is_valid(F.col("pattern"))
    reason = (F.when(~task.isin(*TASKS) | task.isNull(), F.lit("unknown_task"))
              .when(missing, F.lit("missing_field"))
              .when(bad_time, F.lit("bad_time"))
              .when(bad_bucket, F.lit("bad_bucket"))
              .when(bad_pattern, F.lit("bad_pattern")))
    return (params.select("param_id", "task", reason.alias("reason"))
            .select("param_id", "task", F.col("reason").isNull().alias("valid"), "reason")
            .orderBy("param_id"))


# Reference SQL (DuckDB) of the analyses above.
_CLASSIFIED_WITH = "WITH " + LINES_CTE + ",\n" + CLASSIFIED_CTE + "\n"

QUARANTINE_MALFORMED_LINES_SQL = _CLASSIFIED_WITH + """SELECT path, "offset", host, value, reason
FROM classified WHERE reason IS NOT NULL ORDER BY path, 2"""

MALFORMED_LINE_REPORT_SQL = _CLASSIFIED_WITH + """SELECT host, reason, count(*) AS n
FROM classified WHERE reason IS NOT NULL GROUP BY host, reason ORDER BY host, reason"""

UNKNOWN_LEVEL_COUNTS_SQL = LOGS_WITH + """SELECT level, count(*) AS n,
  upper(level) IN ('DEBUG', 'ERROR', 'INFO', 'WARN') AS case_variant
FROM logs WHERE level NOT IN ('DEBUG', 'ERROR', 'INFO', 'WARN')
GROUP BY level ORDER BY n DESC, level"""

REDELIVERED_LINES_SQL = """SELECT path, "offset", count(*) AS deliveries,
  count(DISTINCT ingested_at) AS distinct_times, min(ingested_at) AS first_ingested_at,
  max(ingested_at) AS last_ingested_at
FROM log_lines GROUP BY path, "offset" HAVING count(*) > 1 ORDER BY path, 2"""

SHARD_LISTING_RECONCILE_SQL = """WITH delivered AS (SELECT path, any_value(host) AS host FROM log_lines GROUP BY path)
SELECT path, host, 'unlisted' AS status FROM delivered WHERE path NOT IN (SELECT path FROM shard_files)
UNION ALL
SELECT path, host, 'no_lines' AS status FROM shard_files
WHERE NOT (starts_with(regexp_extract(path, '[^/]*$'), '_') OR starts_with(regexp_extract(path, '[^/]*$'), '.'))
  AND path NOT IN (SELECT path FROM delivered)
ORDER BY path"""

SHARD_COMPLETENESS_CHECK_SQL = """WITH l AS (
  SELECT path, "offset" AS s, "offset" + strlen(arg_min(value, ingested_at)) + 1 AS e
  FROM log_lines GROUP BY path, "offset"),
g AS (
  SELECT *, greatest(s - coalesce(max(e) OVER (PARTITION BY path ORDER BY s
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS missing FROM l)
SELECT path, count(*) AS lines, max(e) AS end_offset, CAST(sum(missing) AS BIGINT) AS missing_bytes,
  count(*) FILTER (WHERE missing > 0) AS gaps
FROM g GROUP BY path ORDER BY path"""
