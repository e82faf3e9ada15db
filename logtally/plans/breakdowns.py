"""Breakdowns of the typed log by host, second, level and length, and top-k reports.

All grouped counts use partial aggregation; top-k per group uses a window
limited to ``k`` rows, which Spark also applies before the exchange.
Windows without a partition run only over results of bounded size (hosts,
or the 86,400 seconds of a day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.columns import parse_time_param, second_label, seconds_label
from logtally.operators.aggregates import bucket_start, count_if, count_rows
from logtally.operators.filters import interval_matches
from logtally.operators.ordering import count_order, top_k, top_k_per_group
from logtally.plans import defaults as D
from logtally.plans.sql import LOGS_WITH, seconds_label_sql, sql_str

# Candidate bucket widths, in seconds, tried in this order.
BUCKET_WIDTHS = (1, 2, 5, 10, 15, 30, 60, 120, 300, 600, 900, 1800, 3600)


def level_counts_by_host(logs: DataFrame) -> DataFrame:
    """Lines per host and level: ``(host, level, n)``."""
    return logs.groupBy("host", "level").agg(count_rows().alias("n")).orderBy("host", "level")


def longest_message_by_host(logs: DataFrame) -> DataFrame:
    """Longest message per host and level: ``(host, level, max_length)``."""
    return (logs.groupBy("host", "level").agg(F.max("message_length").cast("long").alias("max_length"))
            .orderBy("host", "level"))


def error_share_by_second(logs: DataFrame, level: str = D.LEVEL) -> DataFrame:
    """Per second of the day: lines, lines of ``level`` and their share."""
    agg = logs.groupBy(second_label(F.col("time")).alias("bucket")).agg(
        count_rows().alias("lines"), count_if(F.col("level") == F.lit(level)).alias("errors"))
    return agg.withColumn("error_share", F.col("errors") / F.col("lines")).orderBy("bucket")


def message_length_histogram(logs: DataFrame, bin_width: int = 10) -> DataFrame:
    """Lines per level and length bin of ``bin_width`` characters: ``(level, bin_start, n)``."""
    bin_start = (F.floor(F.col("message_length") / bin_width) * bin_width).cast("long").alias("bin_start")
    return logs.groupBy("level", bin_start).agg(count_rows().alias("n")).orderBy("level", "bin_start")


def level_pivot_by_second(logs: DataFrame, bucket_seconds: int = 1) -> DataFrame:
    """One row per bucket with a count column per standard level and ``other`` for the rest."""
    bucket = bucket_start(bucket_seconds).alias("bucket")
    lvl = F.col("level")
    return (logs.groupBy(bucket).agg(
        count_if(lvl == "DEBUG").alias("debug"), count_if(lvl == "ERROR").alias("error"),
        count_if(lvl == "INFO").alias("info"), count_if(lvl == "WARN").alias("warn"),
        count_if(~lvl.isin("DEBUG", "ERROR", "INFO", "WARN")).alias("other"))
        .orderBy("bucket"))


def host_error_ranking(logs: DataFrame, level: str = D.LEVEL) -> DataFrame:
    """Hosts ranked by their lines of ``level``; equal counts share a rank, ranks have no gaps."""
    agg = logs.groupBy("host").agg(count_rows().alias("lines"),
                                   count_if(F.col("level") == F.lit(level)).alias("errors"))
    rank = F.dense_rank().over(Window.orderBy(F.col("errors").desc())).cast("long")
    return agg.withColumn("rank", rank).orderBy("rank", "host")


def moving_error_average(logs: DataFrame, level: str = D.LEVEL, width: int = 10) -> DataFrame:
    """Per second with errors: its ``level`` lines and their average over the trailing ``width`` seconds.

    Seconds before midnight count as zero (no wrap to the previous day).
    """
    per_second = (logs.where(F.col("level") == F.lit(level))
                  .groupBy(F.floor(F.col("time_ms") / 1000).cast("long").alias("s"))
                  .agg(count_rows().alias("errors")))
    trailing = Window.orderBy("s").rangeBetween(-(width - 1), 0)
    return (per_second.select(seconds_label(F.col("s")).alias("bucket"), "errors",
                              (F.sum("errors").over(trailing) / F.lit(float(width))).alias("avg10"))
            .orderBy("bucket"))


def longest_messages_topk(logs: DataFrame, k: int = D.TOP_K) -> DataFrame:
    """Per level, the ``k`` lines with the longest messages (ties by path, then offset)."""
    order = [F.col("message_length").desc(), F.col("path"), F.col("offset")]
    return (top_k_per_group(logs.select("level", "path", "offset", "message_length"), ["level"], order, k)
            .select("level", "position", "path", "offset",
                    F.col("message_length").cast("long").alias("message_length"))
            .orderBy("level", "position"))


def busiest_error_intervals_topk(logs: DataFrame, start: str, end: str, pattern: str,
                                 level: str = D.LEVEL, k: int = D.TOP_K) -> DataFrame:
    """The ``k`` busiest seconds of matching ``level`` lines in the interval: ``(bucket, n, position)``."""
    counts = (interval_matches(logs, start, end, pattern, level)
              .groupBy(second_label(F.col("time")).alias("bucket")).agg(count_rows().alias("n")))
    return top_k(counts, count_order("bucket"), k).orderBy("position")


def busiest_error_seconds_per_host(logs: DataFrame, start: str, end: str, pattern: str,
                                   level: str = D.LEVEL, k: int = D.TOP_K_PER_HOST) -> DataFrame:
    """For each host, its ``k`` busiest seconds of matching ``level`` lines."""
    counts = (interval_matches(logs, start, end, pattern, level)
              .groupBy("host", second_label(F.col("time")).alias("bucket")).agg(count_rows().alias("n")))
    return (top_k_per_group(counts, ["host"], count_order("bucket"), k)
            .select("host", "position", "bucket", "n").orderBy("host", "position"))


def repeated_messages(logs: DataFrame) -> DataFrame:
    """Messages found on at least two lines: ``(message, lines, hosts)``."""
    return (logs.groupBy("message").agg(count_rows().alias("lines"), F.count_distinct("host").alias("hosts"))
            .where(F.col("lines") >= 2).orderBy(F.col("lines").desc(), "message"))


def smallest_busy_bucket_width(logs: DataFrame, start: str, end: str, pattern: str,
                               level: str = D.LEVEL, threshold: int = D.BUSY_THRESHOLD,
                               widths: tuple[int, ...] = BUCKET_WIDTHS) -> DataFrame:
    """The first width whose busiest bucket holds at least ``threshold`` matching lines.

    Lines are counted once per second; every candidate width then regroups
    those (at most 86,400) seconds, so the lines are scanned a single time.
    """
    seconds = (interval_matches(logs, start, end, pattern, level)
               .groupBy(F.floor(F.col("time_ms") / 1000).cast("long").alias("s"))
               .agg(count_rows().alias("n")))
    rank = F.array(*[F.struct(F.lit(i).alias("rank"), F.lit(w).alias("width")) for i, w in enumerate(widths)])
    per_width = (seconds.select("s", "n", F.explode(rank).alias("w"))
                 .select("w.rank", "w.width", ((F.col("s") / F.col("w.width")).cast("long")
                                               * F.col("w.width")).alias("b"), "n")
                 .groupBy("rank", "width", "b").agg(F.sum("n").cast("long").alias("n")))
    best = Window.partitionBy("rank").orderBy(F.col("n").desc(), F.col("b"))
    tops = (per_width.withColumn("p", F.row_number().over(best)).where(F.col("p") == 1)
            .where(F.col("n") >= F.lit(threshold)))
    first = tops.orderBy("rank").limit(1)
    return first.select(F.col("width").cast("long").alias("bucket_seconds"),
                        seconds_label(F.col("b")).alias("bucket"), "n")


# Reference SQL (DuckDB) of the analyses above, with the standard parameters.
_LO = parse_time_param(D.START)
_HI = parse_time_param(D.END)
_HIT = (f"time_ms > {_LO} AND time_ms < {_HI} AND level = {sql_str(D.LEVEL)}"
        f" AND regexp_matches(message, {sql_str(D.PATTERN)})")

LEVEL_COUNTS_BY_HOST_SQL = LOGS_WITH + """SELECT host, level, count(*) AS n FROM logs
GROUP BY host, level ORDER BY host, level"""

LONGEST_MESSAGE_BY_HOST_SQL = LOGS_WITH + """SELECT host, level, max(message_length) AS max_length
FROM logs GROUP BY host, level ORDER BY host, level"""

ERROR_SHARE_BY_SECOND_SQL = LOGS_WITH + f"""SELECT substr(time, 1, 8) AS bucket, count(*) AS lines,
  count(*) FILTER (WHERE level = {sql_str(D.LEVEL)}) AS errors,
  count(*) FILTER (WHERE level = {sql_str(D.LEVEL)}) / count(*) AS error_share
FROM logs GROUP BY bucket ORDER BY bucket"""

MESSAGE_LENGTH_HISTOGRAM_SQL = LOGS_WITH + """SELECT level, (message_length // 10) * 10 AS bin_start,
  count(*) AS n FROM logs GROUP BY level, bin_start ORDER BY level, bin_start"""

LEVEL_PIVOT_BY_SECOND_SQL = LOGS_WITH + """SELECT substr(time, 1, 8) AS bucket,
  count(*) FILTER (WHERE level = 'DEBUG') AS debug, count(*) FILTER (WHERE level = 'ERROR') AS error,
  count(*) FILTER (WHERE level = 'INFO') AS info, count(*) FILTER (WHERE level = 'WARN') AS warn,
  count(*) FILTER (WHERE level NOT IN ('DEBUG', 'ERROR', 'INFO', 'WARN')) AS other
FROM logs GROUP BY bucket ORDER BY bucket"""

HOST_ERROR_RANKING_SQL = LOGS_WITH + f""", h AS (
  SELECT host, count(*) AS lines, count(*) FILTER (WHERE level = {sql_str(D.LEVEL)}) AS errors
  FROM logs GROUP BY host)
SELECT host, lines, errors, dense_rank() OVER (ORDER BY errors DESC) AS rank FROM h ORDER BY rank, host"""

MOVING_ERROR_AVERAGE_SQL = LOGS_WITH + f""", e AS (
  SELECT time_ms // 1000 AS s, count(*) AS errors FROM logs WHERE level = {sql_str(D.LEVEL)} GROUP BY s)
SELECT {seconds_label_sql('s')} AS bucket, errors,
  sum(errors) OVER (ORDER BY s RANGE BETWEEN 9 PRECEDING AND CURRENT ROW) / 10.0 AS avg10
FROM e ORDER BY bucket"""

LONGEST_MESSAGES_TOPK_SQL = LOGS_WITH + f"""SELECT level, position, path, "offset", message_length FROM (
  SELECT level, path, "offset", message_length,
    row_number() OVER (PARTITION BY level ORDER BY message_length DESC, path, "offset") AS position
  FROM logs) WHERE position <= {D.TOP_K} ORDER BY level, position"""

BUSIEST_ERROR_INTERVALS_TOPK_SQL = LOGS_WITH + f""", c AS (
  SELECT substr(time, 1, 8) AS bucket, count(*) AS n FROM logs WHERE {_HIT} GROUP BY bucket)
SELECT bucket, n, position FROM (
  SELECT bucket, n, row_number() OVER (ORDER BY n DESC, bucket) AS position FROM c)
WHERE position <= {D.TOP_K} ORDER BY position"""

BUSIEST_ERROR_SECONDS_PER_HOST_SQL = LOGS_WITH + f""", c AS (
  SELECT host, substr(time, 1, 8) AS bucket, count(*) AS n FROM logs WHERE {_HIT} GROUP BY host, bucket)
SELECT host, position, bucket, n FROM (
  SELECT host, bucket, n, row_number() OVER (PARTITION BY host ORDER BY n DESC, bucket) AS position FROM c)
WHERE position <= {D.TOP_K_PER_HOST} ORDER BY host, position"""

REPEATED_MESSAGES_SQL = LOGS_WITH + """SELECT message, count(*) AS lines, count(DISTINCT host) AS hosts
FROM logs GROUP BY message HAVING count(*) >= 2 ORDER BY lines DESC, message"""

_WIDTHS_SQL = ", ".join(f"({i}, {w})" for i, w in enumerate(BUCKET_WIDTHS))

SMALLEST_BUSY_BUCKET_WIDTH_SQL = LOGS_WITH + f""", w(rank, width) AS (VALUES {_WIDTHS_SQL}),
b AS (
  SELECT w.rank, w.width, ((time_ms // 1000) // w.width) * w.width AS b, count(*) AS n
  FROM logs, w WHERE {_HIT} GROUP BY w.rank, w.width, b),
t AS (SELECT *, row_number() OVER (PARTITION BY rank ORDER BY n DESC, b) AS p FROM b)
SELECT width AS bucket_seconds, {seconds_label_sql('b')} AS bucket, n FROM t
WHERE p = 1 AND n >= {D.BUSY_THRESHOLD} ORDER BY rank LIMIT 1"""

