"""Jobs that deliver results as files.

Each job reads delivered lines once. Where a job writes both a result and a
side report of malformed lines, one aggregation produces both: it is small
(one row per level, reason and host), so it is checkpointed to the shared
checkpoint folder and both files are written from it, without a second scan
of the lines. Every writer refuses an existing path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.operators.aggregates import count_rows
from logtally.operators.filters import interval_condition, pattern_condition
from logtally.operators.ordering import count_order, rank_by_count
from logtally.functions.columns import code_points, second_label, time_to_ms
from logtally.operators.parse import (
    LAYOUT_COLUMNS,
    QUARANTINE_COLUMNS,
    TYPED_COLUMNS,
    distinct_lines,
    layout_fields,
    layout_fits,
    malformed_reason,
    parse_logs,
    token_level,
    token_message,
    token_time,
)
from logtally.functions.columns import parse_time_param
from logtally.plans import defaults as D
from logtally.plans import tasks
from logtally.plans.sql import LOGS_WITH, sql_str
from logtally.sinks.text import read_text_lines, refuse_existing, write_csv, write_report
from logtally.sources.counts import read_counts

LOG_TABLE_SCHEMA = ("path string, offset long, host string, time string, time_ms long, level string, message string, "
                    "message_length long, value string, reason string, kind string")
LAYOUT_SCHEMA = ("path string, offset long, host string, time string, time_ms long, thread string, level string, "
                 "logger string, message string, message_length long, kind string")


# --- typed table and quarantine -------------------------------------------------

def write_log_tables(lines: DataFrame, folder: str) -> None:
    """Parse delivered lines once and write the typed table and the quarantine.

    One scan and one deduplicating exchange feed both outputs: the rows are
    written partitioned by ``kind`` (``typed`` or ``quarantine``), so
    :func:`read_typed_logs` and :func:`read_quarantine` read only their part.
    """
    value = F.col("value")
    reason = malformed_reason(value)
    ok = reason.isNull()
    rows = (lines.select("path", "offset", "host", reason.alias("reason"),
                         F.when(ok, token_time(value)).alias("time"),
                         F.when(ok, token_level(value)).alias("level"),
                         F.when(ok, token_message(value)).alias("message"),
                         F.when(~ok, value).alias("value"))
            .dropDuplicates(["path", "offset"]))
    out = rows.select("path", "offset", "host", "time", time_to_ms(F.col("time")).alias("time_ms"),
                      "level", "message", code_points(F.col("message")).alias("message_length"),
                      "value", "reason",
                      F.when(F.col("reason").isNull(), F.lit("typed")).otherwise(F.lit("quarantine"))
                      .alias("kind"))
    out.write.mode("errorifexists").partitionBy("kind").parquet(folder)


def _read_kind(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return spark.read.schema(LOG_TABLE_SCHEMA).parquet(folder).where(F.col("kind") == kind)


def read_typed_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The typed table written by :func:`write_log_tables`."""
    return _read_kind(spark, folder, "typed").select(*TYPED_COLUMNS)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine written by :func:`write_log_tables`."""
    return _read_kind(spark, folder, "quarantine").select(*QUARANTINE_COLUMNS)


# --- task reports ------------------------------------------------------------------

def summary_rows(lines: DataFrame, hit=None, measure: bool = False) -> DataFrame:
    """One short row per malformed line and per hit: reason, host if malformed, level and message length if a hit.

    Only malformed lines and hits reach the exchange that removes repeated
    deliveries, with no more than the few short fields that are counted. Lines
    of text files have no offset: each is read once, so all count.
    """
    value = F.col("value")
    host = F.col("host") if "host" in lines.columns else F.lit(None).cast("string")
    key = [c for c in ("path", "offset") if "offset" in lines.columns]
    rows = lines.select(*key, host.alias("host"), malformed_reason(value).alias("reason"), token_time(value).alias("time"),
                        token_level(value).alias("level"), token_message(value).alias("message"))
    ok = F.col("reason").isNull()
    rows = rows.withColumn("time_ms", F.when(ok, time_to_ms(F.col("time"))))
    hit = ok if hit is None else ok & hit
    length = F.when(ok, code_points(F.col("message"))) if measure else F.lit(None)
    rows = rows.where(~ok | hit).select(*key, "reason", F.when(~ok, F.col("host")).alias("host"),
                                        F.when(ok, F.col("level")).alias("level"),
                                        length.cast("long").alias("message_length"))
    return rows.dropDuplicates(key) if key else rows


def _summary(lines: DataFrame, hit=None, measure: bool = False) -> DataFrame:
    """Per (reason, host-if-malformed, level-if-hit): line count and longest message; checkpointed."""
    return summary_rows(lines, hit, measure).groupBy("reason", "host", "level").agg(
        count_rows().alias("n"), F.max("message_length").alias("max_length")).checkpoint()


def _malformed(summary: DataFrame) -> DataFrame:
    return (summary.where(F.col("reason").isNotNull())
            .groupBy("host", "reason").agg(F.sum("n").cast("long").alias("n")))


def report_level_counts(lines: DataFrame, output: str, malformed_output: str) -> DataFrame:
    """Task 3: ``level, n`` lines by level as one file, plus a side report of malformed lines.

    Returns the reported rows ``(level, n)``.
    """
    summary = _summary(lines)
    result = summary.where(F.col("reason").isNull()).select("level", "n")
    write_report(result, output, order_by=["level"])
    write_report(_malformed(summary), malformed_output, order_by=["host", "reason"])
    return result.orderBy("level")


def malformed_beside_level_counts(lines: DataFrame, output: str, malformed_output: str) -> DataFrame:
    """Write task 3's report with its side report and return the latter's rows ``(host, reason, n)``."""
    summary = _summary(lines)
    write_report(summary.where(F.col("reason").isNull()).select("level", "n"), output, order_by=["level"])
    malformed = _malformed(summary)
    write_report(malformed, malformed_output, order_by=["host", "reason"])
    return malformed


def report_matched_level_counts(lines: DataFrame, output: str, malformed_output: str,
                                start: str, end: str, pattern: str) -> DataFrame:
    """Task 1: matching lines per level inside the interval as one report file; returns its rows."""
    hit = interval_condition(start, end) & pattern_condition(pattern)
    summary = _summary(lines, hit)
    result = summary.where(F.col("reason").isNull() & F.col("level").isNotNull()).select("level", "n")
    write_report(result, output, order_by=["level"])
    write_report(_malformed(summary), malformed_output, order_by=["host", "reason"])
    return result.orderBy("level")


def report_longest_matched_message(lines: DataFrame, output: str, malformed_output: str,
                                   pattern: str) -> DataFrame:
    """Task 4: longest matching message per level as one report file; returns its rows."""
    summary = _summary(lines, pattern_condition(pattern), measure=True)
    result = (summary.where(F.col("reason").isNull() & F.col("level").isNotNull())
              .select("level", "max_length"))
    write_report(result, output, order_by=["level"])
    write_report(_malformed(summary), malformed_output, order_by=["host", "reason"])
    return result.orderBy("level")


def report_busiest_error_intervals(logs: DataFrame, timeline_output: str, output: str,
                                   start: str, end: str, pattern: str, level: str = "ERROR") -> DataFrame:
    """Task 2 in two stages, returning the ranking read back from the kept counts.

    Stage one writes the per-second counts as tab-separated text, which is
    kept; if it fails, the exception stops the job before stage two. Stage two
    reads the kept counts back, ranks them busiest first and writes
    ``bucket, n`` lines as one file.
    """
    timeline = tasks.error_timeline(logs, start, end, pattern, level)
    write_report(timeline, timeline_output, sep="\t", order_by=["bucket"])
    stored = read_counts(logs.sparkSession, timeline_output, "bucket")
    write_report(stored, output, order_by=count_order("bucket"))
    return rank_by_count(stored, "bucket").orderBy("position")


def task_summary(lines: DataFrame, start: str, end: str, pattern: str, length_pattern: str,
                 level: str = D.LEVEL) -> DataFrame:
    """One aggregate that answers all four tasks, made in one scan.

    Counts lines per malformed reason and host, or per level, whether the line is a hit
    of task 1, and the second if it is a hit of task 2; with task 4's longest message. So
    it has at most a day's seconds more rows than there are levels and malformed hosts.
    """
    value, ok = F.col("value"), F.col("reason").isNull()
    key = [c for c in ("path", "offset") if "offset" in lines.columns]
    host = F.col("host") if "host" in lines.columns else F.lit(None).cast("string")
    parsed = lines.select(*key, host.alias("host"), malformed_reason(value).alias("reason"), token_time(value).alias("time"),
                          token_level(value).alias("level"), token_message(value).alias("message"))
    parsed = parsed.withColumn("time_ms", F.when(ok, time_to_ms(F.col("time"))))
    hit = ok & interval_condition(start, end) & pattern_condition(pattern)
    rows = parsed.select(*key, "reason", F.when(~ok, F.col("host")).alias("host"), F.when(ok, F.col("level")).alias("level"),
                         hit.alias("hit"), F.when(hit & (F.col("level") == level), second_label(F.col("time"))).alias("bucket"),
                         F.when(ok & pattern_condition(length_pattern), code_points(F.col("message"))).alias("length"))
    return ((rows.dropDuplicates(key) if key else rows).groupBy("reason", "host", "level", "hit", "bucket")
            .agg(count_rows().alias("n"), F.max("length").alias("max_length")))


def write_task_reports(lines: DataFrame, output: str, start: str, end: str, pattern: str,
                       length_pattern: str) -> DataFrame:
    """Run all four tasks on raw lines, for instance those of a text folder, and write their reports.

    Below ``output``, which must not exist, each report is one text file in the
    folder task1 to task4; task2-timeline keeps the counts per second, and
    malformed the malformed lines per reason. The lines are read once. Returns
    ``(task, line_no, line)``.
    """
    spark = lines.sparkSession
    refuse_existing(spark, output)
    summary = task_summary(lines, start, end, pattern, length_pattern).checkpoint()
    typed = summary.where(F.col("reason").isNull())
    n = F.sum("n").cast("long").alias("n")
    write_report(typed.where("hit").groupBy("level").agg(n), f"{output}/task1", order_by=["level"])
    write_report(typed.where("bucket IS NOT NULL").groupBy("bucket").agg(n), f"{output}/task2-timeline", sep="\t",
                 order_by=["bucket"])
    write_report(read_counts(spark, f"{output}/task2-timeline", "bucket"), f"{output}/task2", order_by=count_order("bucket"))
    write_report(typed.groupBy("level").agg(n), f"{output}/task3", order_by=["level"])
    write_report(typed.groupBy("level").agg(F.max("max_length").alias("max_length")).where("max_length IS NOT NULL"),
                 f"{output}/task4", order_by=["level"])
    write_report(_malformed(summary), f"{output}/malformed", order_by=["host", "reason"])
    reports = [report_lines(spark, f"{output}/{task}").select(F.lit(task).alias("task"), "line_no", "line")
               for task in ("task1", "task2", "task3", "task4")]
    return reduce(DataFrame.unionByName, reports).orderBy("task", "line_no")


def timeline_tsv(logs: DataFrame, output: str, start: str, end: str, pattern: str,
                 level: str = "ERROR") -> DataFrame:
    """Store the per-second matching counts as ``bucket<TAB>n`` lines, in time order.

    Returns the counts read back from the kept file.
    """
    timeline = tasks.error_timeline(logs, start, end, pattern, level)
    write_report(timeline, output, sep="\t", order_by=["bucket"])
    return read_counts(logs.sparkSession, output, "bucket").orderBy("bucket")


def write_layout_tables(lines: DataFrame, folder: str) -> None:
    """Parse lines by layout and write the rows and, as ``kind=quarantine``, the lines that do not fit."""
    value, typed = F.col("value"), F.col("kind") == F.lit("typed")
    kind = F.when(layout_fits(value), F.lit("typed")).otherwise(F.lit("quarantine"))
    fields = [F.when(typed, field).alias(name) for name, field in layout_fields(value).items()]
    rows = (distinct_lines(lines).withColumn("kind", kind)
            .select("path", "offset", "host", *fields, F.when(~typed, value).alias("value"), "kind")
            .withColumns({"time_ms": time_to_ms(F.col("time")), "message_length": code_points(F.col("message"))}))
    rows.write.mode("errorifexists").partitionBy("kind").parquet(folder)


def read_layout_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The layout rows written by :func:`write_layout_tables`."""
    return spark.read.schema(LAYOUT_SCHEMA).parquet(folder).where(F.col("kind") == "typed").select(*LAYOUT_COLUMNS)


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write a result as a Parquet table (refusing an existing path) and return the table read back."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def export_matched_level_counts_csv(logs: DataFrame, output: str, start: str, end: str,
                                    pattern: str) -> None:
    """Task 1's rows as a real CSV file with a ``level,n`` header."""
    write_csv(tasks.matched_level_counts(logs, start, end, pattern), output, order_by=["level"])


def report_lines(spark: SparkSession, output: str) -> DataFrame:
    """Lines of a written report file: ``(line_no, line)``."""
    return read_text_lines(spark, output).select("line_no", "line").orderBy("line_no")


# --- resharding ----------------------------------------------------------------------

def reshard(lines: DataFrame, output: str, max_lines: int = 1000) -> DataFrame:
    """Rewrite lines as text shards of at most ``max_lines`` lines; returns ``(path, offset, value, file)``.

    Lines are dealt to tasks by path and offset, and each task writes its lines in
    this order to one folder, opening a new shard whenever one is full. The file
    holding each line is found from the folder's listing and the line's place.
    """
    if max_lines < 1:
        raise ValueError(f"max_lines must be at least 1, got {max_lines}")
    # The lower 33 bits of the generated ids number the rows of a partition from 0.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = (lines.select("path", "offset", "value").repartitionByRange("path", "offset")
              .sortWithinPartitions("path", "offset")
              .select("*", F.spark_partition_id().alias("part"), place.alias("place")).checkpoint())
    (placed.select("value", "part", "place").sortWithinPartitions("part", "place").select("value", "part")
     .write.mode("errorifexists").option("maxRecordsPerFile", max_lines).partitionBy("part").text(output))
    # The listing is read without file contents: the binary source skips them when unselected.
    files = (lines.sparkSession.read.format("binaryFile").load(output)
             .select(F.regexp_extract("path", "/part=([0-9]+)/[^/]*$", 1).cast("int").alias("part"), F.col("path").alias("file")))
    order = Window.partitionBy("part").orderBy(F.length("file"), "file")
    numbered = files.select("part", "file", (F.row_number().over(order) - 1).cast("long").alias("shard"))
    return (placed.withColumn("shard", F.floor(F.col("place") / max_lines)).join(numbered, ["part", "shard"])
            .select("path", "offset", "value", "file"))


# Reference SQL (DuckDB) of the delivered files, as numbered lines.
_LO = parse_time_param(D.START)
_HI = parse_time_param(D.END)
LEVEL_REPORT_LINES_SQL = LOGS_WITH + """, c AS (SELECT level, count(*) AS n FROM logs GROUP BY level)
SELECT row_number() OVER (ORDER BY level) AS line_no, level || ', ' || CAST(n AS VARCHAR) AS line
FROM c ORDER BY line_no"""

TIMELINE_TSV_LINES_SQL = LOGS_WITH + f""", c AS (
  SELECT substr(time, 1, 8) AS bucket, count(*) AS n FROM logs
  WHERE time_ms > {_LO} AND time_ms < {_HI} AND level = {sql_str(D.LEVEL)}
    AND regexp_matches(message, {sql_str(D.PATTERN)}) GROUP BY bucket)
SELECT row_number() OVER (ORDER BY bucket) AS line_no, bucket || chr(9) || CAST(n AS VARCHAR) AS line
FROM c ORDER BY line_no"""

EXPORT_CSV_SQL = LOGS_WITH + f""", c AS (
  SELECT level, count(*) AS n FROM logs
  WHERE time_ms > {_LO} AND time_ms < {_HI} AND regexp_matches(message, {sql_str(D.PATTERN)})
  GROUP BY level),
q AS (
  SELECT level, n, CASE WHEN regexp_matches(level, '[,"\\r\\n]')
                        THEN '"' || replace(level, '"', '""') || '"' ELSE level END AS field FROM c)
SELECT 1 AS line_no, 'level,n' AS line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY level), field || ',' || CAST(n AS VARCHAR) FROM q
ORDER BY line_no"""

PARSE_LOGS_SQL = LOGS_WITH + """SELECT path, "offset", host, time, time_ms, level, message, message_length
FROM logs ORDER BY path, 2"""
