"""Kept result files read back: typed counts, re-ranking and merging across runs.

``stored`` is the ``count_files`` table ``(path, line_no, value)``: one row
per text line of an earlier two-column result file. Copies of a line (same
path and line number) are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.operators.aggregates import count_rows
from logtally.operators.runs import with_run_id
from logtally.plans.sql import CLASSIFIED_CTE, LINES_CTE, LOGS_CTE
from logtally.sinks.text import numbered_lines
from logtally.sources.counts import parse_counts, rejected_counts

SECOND_KEY = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _lines(stored: DataFrame) -> DataFrame:
    return stored.distinct()


def scan_stored_counts(stored: DataFrame) -> DataFrame:
    """Lines that parse as ``key, count``: ``(path, line_no, key, n)``."""
    return parse_counts(_lines(stored)).orderBy("path", "line_no")


def rejected_stored_counts(stored: DataFrame) -> DataFrame:
    """Lines that do not parse, kept aside: ``(path, line_no, value)``."""
    return rejected_counts(_lines(stored)).orderBy("path", "line_no")


def resort_stored_counts(stored: DataFrame) -> DataFrame:
    """Per-second count rows of each file ranked busiest first: ``(path, line_no, key, n, position)``.

    The window is per file; a kept result file holds one line per key.
    """
    rows = parse_counts(_lines(stored)).where(F.col("key").rlike(SECOND_KEY))
    w = Window.partitionBy("path").orderBy(F.col("n").desc(), F.col("key"), F.col("line_no"))
    return (rows.withColumn("position", F.row_number().over(w).cast("long"))
            .orderBy("path", "position"))


def _kind() -> Column:
    return F.element_at(F.split(F.col("path"), "/"), -2)


def stored_counts_merge(stored: DataFrame) -> DataFrame:
    """Counts of many result files combined per kind and key: ``(kind, key, files, n)``.

    ``kind`` is the folder holding the file (timeline, ranking or levels).
    """
    rows = parse_counts(_lines(stored))
    return (rows.groupBy(_kind().alias("kind"), "key").agg(F.count_distinct("path").alias("files"),
                                          F.sum("n").cast("long").alias("n"))
            .orderBy("kind", "key"))


def _compared_levels(logs: DataFrame, stored: DataFrame) -> DataFrame:
    """Every level of every kept level report, with its kept and its current count."""
    kept = with_run_id(stored).where((_kind() == "levels") & F.col("run_id").isNotNull())
    reports = kept.select("path", "run_id").distinct()
    counted = parse_counts(_lines(kept.select("path", "line_no", "value"))).groupBy(
        "path", F.col("key").alias("level")).agg(F.sum("n").alias("stored"))
    current = (with_run_id(logs.select("path", "level")).groupBy("run_id", "level")
               .agg(count_rows().alias("current")))
    expected = reports.join(current, "run_id").select("path", "level", "current")
    return (expected.join(counted, ["path", "level"], "full")
            .withColumn("current", F.coalesce("current", F.lit(0).cast("long")))
            .join(reports, "path").select("path", "run_id", "level", "stored", "current"))


def _differs() -> Column:
    return ~F.col("stored").eqNullSafe(F.col("current"))


def stale_level_reports(logs: DataFrame, stored: DataFrame) -> DataFrame:
    """Levels whose kept count no longer agrees with the run's log: ``(path, run_id, level, stored, current)``.

    A level report is a file in a folder named levels below its run's folder.
    ``stored`` is NULL where the report has no readable count for the level, and
    ``current`` is 0 where the log has no such line. The log is counted once for all
    reports.
    """
    return _compared_levels(logs, stored).where(_differs()).orderBy("path", "level")


def refreshed_level_reports(logs: DataFrame, stored: DataFrame) -> DataFrame:
    """All lines of the kept files, stale level reports written anew: ``(path, line_no, value)``.

    A report is stale if any of its levels is. Reports whose run has no lines in the
    log stay as they are, since the log itself may have been removed.
    """
    report = Window.partitionBy("path")
    anew = (_compared_levels(logs, stored).withColumn("stale", F.max(_differs()).over(report))
            .where(F.col("stale") & (F.col("current") > 0))
            .select("path", F.row_number().over(report.orderBy("level")).cast("long").alias("line_no"),
                    F.concat_ws(", ", "level", "current").alias("value")).checkpoint())
    kept = _lines(stored.select("path", "line_no", "value")).join(anew.select("path").distinct(), "path", "left_anti")
    return kept.unionByName(anew)


def write_result_files(files: DataFrame, output: str) -> None:
    """Write lines ``(path, line_no, value)`` as one text file for each path, below ``output``, which must not exist.

    The folder of a file is named after its whole path, with slashes escaped.
    """
    (files.repartition("path").sortWithinPartitions("path", "line_no").select("value", "path")
     .write.mode("errorifexists").partitionBy("path").text(output))


def read_result_files(spark: SparkSession, output: str) -> DataFrame:
    """The lines written by :func:`write_result_files`, numbered from 1: ``(path, line_no, value)``."""
    files = spark.read.schema("value string, path string").text(output, wholetext=True)
    return numbered_lines(files, F.col("path")).withColumnRenamed("line", "value")


# Reference SQL (DuckDB) of the analyses above.
_PARSED_SQL = r"""WITH f AS (SELECT path, line_no, any_value(value) AS value FROM count_files GROUP BY path, line_no),
t AS (SELECT path, line_no, regexp_replace(value, '^[ \t]+|[ \t]+$', '', 'g') AS v FROM f),
s AS (SELECT path, line_no, regexp_extract(v, '^([^ \t,]*)[ \t,]+(.*)$', 1) AS key,
             regexp_extract(v, '^([^ \t,]*)[ \t,]+(.*)$', 2) AS ntext FROM t),
parsed AS (SELECT path, line_no, key, TRY_CAST(ntext AS BIGINT) AS n FROM s
           WHERE key <> '' AND regexp_full_match(ntext, '[0-9]+') AND TRY_CAST(ntext AS BIGINT) IS NOT NULL)
"""

SCAN_STORED_COUNTS_SQL = _PARSED_SQL + "SELECT path, line_no, key, n FROM parsed ORDER BY path, line_no"

RESORT_STORED_COUNTS_SQL = _PARSED_SQL + r"""SELECT path, line_no, key, n,
  row_number() OVER (PARTITION BY path ORDER BY n DESC, key, line_no) AS position
FROM parsed WHERE regexp_full_match(key, '[0-9]{2}:[0-9]{2}:[0-9]{2}') ORDER BY path, position"""

STORED_COUNTS_MERGE_SQL = _PARSED_SQL + """SELECT string_split(path, '/')[-2] AS kind, key,
  count(DISTINCT path) AS files, CAST(sum(n) AS BIGINT) AS n
FROM parsed GROUP BY kind, key ORDER BY kind, key"""

_COMPARED_SQL = _PARSED_SQL + f""", {LINES_CTE},
{CLASSIFIED_CTE},
{LOGS_CTE},
reports AS (
  SELECT DISTINCT path, TRY_CAST(regexp_extract(path, '(?:^|/)run-([0-9]+)(?:/|$)', 1) AS BIGINT) AS run_id
  FROM count_files WHERE string_split(path, '/')[-2] = 'levels'),
counted AS (SELECT path, key AS level, CAST(sum(n) AS BIGINT) AS stored FROM parsed GROUP BY path, key),
current AS (
  SELECT TRY_CAST(regexp_extract(path, '(?:^|/)run-([0-9]+)(?:/|$)', 1) AS BIGINT) AS run_id, level, count(*) AS n
  FROM logs GROUP BY 1, 2),
levels AS (
  SELECT r.path, r.run_id, c.level FROM reports r JOIN current c USING (run_id)
  UNION SELECT r.path, r.run_id, c.level FROM reports r JOIN counted c USING (path)),
compared AS (
  SELECT l.path, l.run_id, l.level, s.stored, coalesce(c.n, 0) AS current
  FROM levels l LEFT JOIN counted s USING (path, level) LEFT JOIN current c ON c.run_id = l.run_id AND c.level = l.level
  WHERE l.run_id IS NOT NULL),
stale AS (SELECT * FROM compared WHERE stored IS DISTINCT FROM current)
"""

STALE_LEVEL_REPORTS_SQL = _COMPARED_SQL + "SELECT * FROM stale ORDER BY path, level"

REFRESHED_LEVEL_REPORTS_SQL = _COMPARED_SQL + """, anew AS (
  SELECT path, row_number() OVER (PARTITION BY path ORDER BY level) AS line_no, level || ', ' || current AS value
  FROM compared WHERE current > 0 AND path IN (SELECT path FROM stale))
SELECT * FROM anew UNION ALL SELECT path, line_no, value FROM f WHERE path NOT IN (SELECT path FROM anew)"""
