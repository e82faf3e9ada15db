"""Log events as lasting tables: events of several lines, and events with their full date.

An event of several lines is a well-formed line and the lines after it, such as a
stack trace, up to the next well-formed line of the same folder. It may go on in the
next shard file. Each megabyte of a file is put together on its own; only the last
event of a chunk and the lines before a chunk's first event move to another task.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.columns import folder_name, parse_time_param, time_to_ms
from logtally.operators.aggregates import count_rows
from logtally.operators.filters import interval_match_condition
from logtally.operators.parse import (
    distinct_lines,
    first_deliveries,
    layout_fields,
    layout_fits,
    malformed_reason,
    token_level,
    token_message,
    token_time,
)
from logtally.operators.runs import event_time, line_day, with_run_id
from logtally.operators.sequences import greatest_before, running_count
from logtally.plans import defaults as D
from logtally.plans.sql import CLASSIFIED_CTE, FIRST_LINES_CTE, LAYOUT_WITH, sql_str, time_ms_sql

# Lines of a folder that one task searches together for hits and their context.
PIECE_LINES = 1 << 16

PARTS_SCHEMA = """folder string, path string, chunk long, event struct<path string, chunk long, offset long>,
    members array<struct<offset: long, host: string, value: string>>, kind string"""
DATED_SCHEMA = """path string, offset long, run_id long, host string, event_time timestamp_ntz, thread string,
    level string, logger string, message string, time string, value string, kind string, day date"""
DATED_COLUMNS = ("path", "offset", "run_id", "host", "event_time", "thread", "level", "logger", "message")


def write_event_parts(lines: DataFrame, output: str) -> None:
    """Give every line its event and write the lines of each chunk by event.

    Below ``output``, which must not exist, ``kind`` parts the events that are whole
    (``whole``) from those that other chunks may continue (``open``) and from lines
    before the first event of their folder (``none``).
    """
    starts = malformed_reason(F.col("value")).isNull().alias("starts")
    known = first_deliveries(lines.withColumn("folder", folder_name(F.col("path"))), "host", "value", starts,
                             by=("folder", "path"))
    own = F.when(F.col("starts"), F.struct("path", "chunk", "offset"))
    placed = greatest_before(known, ["folder"], ["path", "chunk"], ["offset"], own, "before")
    chunk = ["folder", "path", "chunk"]
    parts = (placed.groupBy(*chunk, F.coalesce(own, F.col("before")).alias("event"))
             .agg(F.array_sort(F.collect_list(F.struct("offset", "host", "value"))).alias("members")))
    latest = F.max("event").over(Window.partitionBy(*chunk))
    elsewhere = (F.col("event.path") != F.col("path")) | (F.col("event.chunk") != F.col("chunk"))
    kind = (F.when(F.col("event").isNull(), "none").when(elsewhere | (F.col("event") == latest), "open")
            .otherwise("whole"))
    parts.withColumn("kind", kind).write.mode("errorifexists").partitionBy("kind").parquet(output)


def _parts(spark: SparkSession, output: str, kind: str) -> DataFrame:
    return spark.read.schema(PARTS_SCHEMA).parquet(output).where(F.col("kind") == kind)


def _whole_events(spark: SparkSession, output: str) -> DataFrame:
    """Every event with all of its lines in order: ``(event, members)``."""
    continued = (_parts(spark, output, "open").groupBy("event")
                 .agg(F.array_sort(F.collect_list(F.struct("path", "chunk", "members"))).alias("parts"))
                 .select("event", F.flatten("parts.members").alias("members")))
    return _parts(spark, output, "whole").select("event", "members").unionByName(continued)


def read_multiline_events(spark: SparkSession, output: str) -> DataFrame:
    """One row per event: ``(path, offset, host, time, level, lines, text)``; the text's lines are joined by line feeds."""
    first = F.col("members")[0]
    return _whole_events(spark, output).select("event.path", "event.offset", first["host"].alias("host"),
                         token_time(first["value"]).alias("time"), token_level(first["value"]).alias("level"),
                         F.size("members").cast("long").alias("lines"),
                         F.array_join("members.value", "\n").alias("text"))


def stack_trace_groups(spark: SparkSession, output: str) -> DataFrame:
    """Stack traces that are equal but for numbers: ``(trace, events, hosts, first_path, first_offset)``.

    A trace is what follows an event's first line, without broken log lines (those
    that start with a digit); each number in it becomes ``#``. Events are counted by
    trace and host first, so that a failure seen everywhere is no burden for one task.
    """
    further = F.filter(F.slice("members.value", 2, F.size("members")), lambda line: ~line.rlike("^[0-9]"))
    trace = F.regexp_replace(F.array_join(further, "\n"), "[0-9]+", "#")
    traces = (_whole_events(spark, output).where(F.size("members") > 1)
              .select(trace.alias("trace"), F.col("members")[0]["host"].alias("host"),
                      F.struct("event.path", "event.offset").alias("place"))
              .where(F.col("trace").rlike("[^ \t\r\n]")))
    by_host = traces.groupBy("trace", "host").agg(count_rows().alias("events"), F.min("place").alias("first"))
    return (by_host.groupBy("trace").agg(F.sum("events").alias("events"), F.count("host").alias("hosts"),
                                         F.min("first").alias("first"))
            .select("trace", "events", "hosts", F.col("first.path").alias("first_path"),
                    F.col("first.offset").alias("first_offset")))


def error_context_lines(lines: DataFrame, start: str, end: str, pattern: str, level: str = "ERROR",
                        context: int = 5) -> DataFrame:
    """Matching lines with up to ``context`` lines before and after them: ``(path, offset, value, hit, block)``.

    The lines of a folder are numbered across its shard files and cut into pieces.
    Each piece also gets the nearest lines of its neighbours, so that pieces are
    searched in different tasks. ``block`` numbers the folder's unbroken runs of
    shown lines.
    """
    if context < 0:
        raise ValueError(f"context must be at least 0, got {context}")
    value = F.col("value")
    known = first_deliveries(lines.withColumn("folder", folder_name(F.col("path"))), "value", by=("folder", "path"))
    numbered = running_count(known, ["folder"], ["offset"], [F.col("path"), F.col("chunk")], F.lit(True), "line")
    tokens = {"time_ms": time_to_ms(token_time(value)), "level": token_level(value), "message": token_message(value)}
    hit = malformed_reason(value).isNull() & interval_match_condition(start, end, pattern, level)
    marked = numbered.withColumns(tokens).select("folder", "path", "offset", "value", "line",
                                                 F.coalesce(hit, F.lit(False)).alias("hit"))

    size = max(PIECE_LINES, context + 1)
    own, place = F.floor((F.col("line") - 1) / size), (F.col("line") - 1) % size
    pieces = F.array_compact(F.array(own, F.when(place <= context, own - 1), F.when(place >= size - context - 1, own + 1)))
    spread = marked.select("*", own.alias("own"), F.explode(pieces).alias("piece"))
    piece = Window.partitionBy("folder", "piece").orderBy("line")
    shown = spread.withColumn("shown", F.max("hit").over(piece.rowsBetween(-context, context)))
    begins = shown.withColumn("begins", ~F.lag("shown", 1, False).over(piece))
    near = begins.where("shown AND piece = own").drop("own", "shown").checkpoint()
    return (running_count(near, ["folder"], ["line"], [F.col("piece")], F.col("begins"), "block")
            .select("path", "offset", "value", "hit", "block"))


def read_lines_without_event(spark: SparkSession, output: str) -> DataFrame:
    """The lines before the first event of their folder: ``(path, offset, host, value)``."""
    return _parts(spark, output, "none").select("path", F.inline("members")).select("path", "offset", "host", "value")


def write_dated_events(lines: DataFrame, runs: DataFrame, output: str) -> None:
    """Write every line that fits the layout with its run and full date and time, one folder for each day.

    Below ``output``, which must not exist, ``kind`` parts the events (``event``)
    from lines of unknown runs (``unknown_run``) and lines that don't fit the layout
    (``quarantine``). A day's files are sorted by time; a day with very many lines is
    written by several tasks.
    """
    value, fits = F.col("value"), F.col("fits")
    rows = distinct_lines(lines).withColumn("fits", layout_fits(value))
    fields = {name: F.when(fits, field) for name, field in layout_fields(value).items()}
    dated = (with_run_id(rows.withColumns(fields))
             .join(runs.select("run_id", F.col("host").alias("run_host"), "started_at"), "run_id", "left"))
    time_ms, started = time_to_ms(F.col("time")), F.col("started_at")
    kind = (F.when(~fits, "quarantine").when(F.col("run_host").isNull(), "unknown_run").otherwise("event"))
    known = kind == "event"
    out = dated.select("path", "offset", "run_id", F.when(known, F.col("run_host")).otherwise(F.col("host")).alias("host"),
                       F.when(known, event_time(time_ms, started)).alias("event_time"), "thread", "level", "logger",
                       "message", "time", F.when(~fits, value).alias("value"), kind.alias("kind"),
                       F.when(known, line_day(time_ms, started)).alias("day"))
    (out.hint("rebalance", "kind", "day").sortWithinPartitions("kind", "day", "event_time")
     .write.mode("errorifexists").partitionBy("kind", "day").parquet(output))


def read_dated_events(spark: SparkSession, output: str, first_day: datetime.date | None = None,
                      last_day: datetime.date | None = None) -> DataFrame:
    """The dated events, of all days or those from ``first_day`` to ``last_day``; other days' files are not read."""
    events = _dated(spark, output, "event")
    if first_day:
        events = events.where(F.col("day") >= F.lit(first_day))
    if last_day:
        events = events.where(F.col("day") <= F.lit(last_day))
    return events.select(*DATED_COLUMNS)


def read_unknown_run_lines(spark: SparkSession, output: str) -> DataFrame:
    """Lines that fit the layout but whose run is not known."""
    return _dated(spark, output, "unknown_run").select("path", "offset", "host", "time", "thread", "level", "logger", "message")


def read_unfit_lines(spark: SparkSession, output: str) -> DataFrame:
    """Lines that don't fit the layout, as delivered."""
    return _dated(spark, output, "quarantine").select("path", "offset", "host", "value")


def _dated(spark: SparkSession, output: str, kind: str) -> DataFrame:
    return spark.read.schema(DATED_SCHEMA).parquet(output).where(F.col("kind") == kind)


# Reference SQL (DuckDB) of the tables above.
_EVENT_LINES_WITH = f"""WITH {FIRST_LINES_CTE},
{CLASSIFIED_CTE},
folders AS (SELECT *, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder FROM classified),
placed AS (
  SELECT *, count(*) FILTER (WHERE reason IS NULL)
    OVER (PARTITION BY folder ORDER BY path, "offset" ROWS UNBOUNDED PRECEDING) AS event FROM folders)
"""

MULTILINE_EVENTS_SQL = _EVENT_LINES_WITH + """SELECT first(path ORDER BY path, "offset") AS path, first("offset" ORDER BY path, "offset") AS "offset",
  first(host ORDER BY path, "offset") AS host, first(time ORDER BY path, "offset") AS time,
  first(level ORDER BY path, "offset") AS level, count(*) AS lines,
  string_agg(value, chr(10) ORDER BY path, "offset") AS text
FROM placed WHERE event > 0 GROUP BY folder, event"""

STACK_TRACE_GROUPS_SQL = _EVENT_LINES_WITH + """, traces AS (
  SELECT first(host ORDER BY path, "offset") AS host, min(struct_pack(path := path, place := "offset")) AS first,
    regexp_replace(string_agg(value, chr(10) ORDER BY path, "offset")
      FILTER (WHERE reason IS NOT NULL AND NOT regexp_matches(value, '^[0-9]')), '[0-9]+', '#', 'g') AS trace
  FROM placed WHERE event > 0 GROUP BY folder, event)
SELECT trace, count(*) AS events, count(DISTINCT host) AS hosts, min(first).path AS first_path,
  min(first).place AS first_offset
FROM traces WHERE regexp_matches(trace, '[^ \t\r\n]') GROUP BY trace"""

ERROR_CONTEXT_LINES_SQL = _EVENT_LINES_WITH + f""", hits AS (
  SELECT *, row_number() OVER (PARTITION BY folder ORDER BY path, "offset") AS line,
    coalesce(reason IS NULL AND level = {sql_str(D.LEVEL)} AND regexp_matches(message, {sql_str(D.LINE_PATTERN)})
      AND {time_ms_sql('time')} > {parse_time_param(D.DAY_START)}
      AND {time_ms_sql('time')} < {parse_time_param(D.DAY_END)}, false) AS hit
  FROM placed),
near AS (
  SELECT *, max(hit) OVER (PARTITION BY folder ORDER BY line
    ROWS BETWEEN {D.CONTEXT_LINES} PRECEDING AND {D.CONTEXT_LINES} FOLLOWING) AS shown FROM hits),
blocks AS (
  SELECT *, line - row_number() OVER (PARTITION BY folder ORDER BY line) AS skipped FROM near WHERE shown)
SELECT path, "offset", value, hit, dense_rank() OVER (PARTITION BY folder ORDER BY skipped) AS block FROM blocks"""

DATED_EVENT_LOG_SQL = LAYOUT_WITH + f""", timed AS (SELECT *, {time_ms_sql('time')} AS time_ms,
  TRY_CAST(regexp_extract(path, '(?:^|/)run-([0-9]+)(?:/|$)', 1) AS BIGINT) AS run_id FROM layout)
SELECT t.path, t."offset", t.run_id, r.host, CAST(CAST(r.started_at AS DATE)
    + CASE WHEN t.time_ms < epoch_ms(r.started_at) % 86400000 THEN 1 ELSE 0 END AS TIMESTAMP)
    + to_milliseconds(t.time_ms) AS event_time, t.thread, t.level, t.logger, t.message
FROM timed t JOIN generator_runs r USING (run_id)"""
