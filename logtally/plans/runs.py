"""Analyses per generator run: catalog, settings checks, time spans and sequences.

``logs`` are typed rows (see :func:`logtally.operators.parse.parse_logs`) and
``runs`` is the ``generator_runs`` settings table. Lines whose path names a
run that is not in ``runs`` are left out. Wherever the result allows, lines
are aggregated per run before they meet the runs table.

File order within a run is path, then offset; run time order is ``run_ms``
(milliseconds since the run started, across midnight), then path, offset.
Order-dependent analyses use the chunked helpers of
:mod:`logtally.operators.sequences`, so one long run is processed by many
tasks instead of one.
"""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.columns import MS_PER_DAY, pattern_found, start_of_minute
from logtally.operators.aggregates import count_if, count_rows
from logtally.operators.parse import parse_logs
from logtally.operators.runs import attach_runs, event_time, line_day, run_ms, seconds_between, with_run_id
from logtally.operators.sequences import consecutive_pairs, join_close_spans
from logtally.plans import defaults as D
from logtally.plans.sql import LOGS_WITH, RUNS_CTE, sql_str

# Offsets are split into chunks of this many bytes for file-order windows.
OFFSET_CHUNK_BITS = 20


def _known(df: DataFrame) -> DataFrame:
    return with_run_id(df).where(F.col("run_id").isNotNull())


def level_counts_by_run(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Lines per run and level: ``(run_id, host, level, n)``."""
    per_run = _known(logs).groupBy("run_id", "level").agg(count_rows().alias("n"))
    return (per_run.join(runs.select("run_id", "host"), "run_id")
            .select("run_id", "host", "level", "n").orderBy("run_id", "level"))


def daily_level_counts(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Lines per calendar day and level, the date restored from the run's start: ``(day, level, n)``."""
    rows = attach_runs(logs.select("path", "time_ms", "level"), runs)
    day = line_day(F.col("time_ms"), F.col("started_at")).alias("day")
    return (rows.groupBy(day, "level").agg(count_rows().alias("n")).orderBy("day", "level"))


def daily_count_revisions(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """How each day's level counts grew with deliveries: ``(day, level, delivered_on, added, n)``.

    ``logs`` carries each line's earliest delivery as ``ingested_at``. ``n`` is what a
    count of the day would have found at the end of the date ``delivered_on``.
    """
    rows = attach_runs(logs.select("path", "time_ms", "level", "ingested_at"), runs)
    day = line_day(F.col("time_ms"), F.col("started_at")).alias("day")
    added = (rows.groupBy(day, "level", F.to_date("ingested_at").alias("delivered_on"))
             .agg(count_rows().alias("added")))
    until = Window.partitionBy("day", "level").orderBy("delivered_on").rowsBetween(Window.unboundedPreceding, 0)
    return added.withColumn("n", F.sum("added").over(until)).orderBy("day", "level", "delivered_on")


def run_time_span(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: lines, first and last ``run_ms``, the span and the line rate."""
    rows = attach_runs(logs.select("path", "time_ms"), runs).select(
        "run_id", run_ms(F.col("time_ms"), F.col("started_at")).alias("run_ms"))
    agg = rows.groupBy("run_id").agg(count_rows().alias("lines"), F.min("run_ms").alias("first_ms"),
                                     F.max("run_ms").alias("last_ms"))
    span = F.col("last_ms") - F.col("first_ms")
    return (agg.select("run_id", "lines", "first_ms", "last_ms", span.alias("span_ms"),
                       F.when(span > 0, F.col("lines") * 1000.0 / span).alias("lines_per_second"))
            .orderBy("run_id"))


def run_duration_check(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run with lines: the configured duration and line limit against what the lines show.

    ``span_ms`` is the time from the run's first to its last line (across
    midnight); ``over_duration`` flags a span beyond ``duration_minutes``;
    ``over_count`` flags more lines than a positive ``max_count``.
    """
    rows = attach_runs(logs.select("path", "time_ms"), runs).select(
        "run_id", run_ms(F.col("time_ms"), F.col("started_at")).alias("run_ms"))
    agg = rows.groupBy("run_id").agg(count_rows().alias("lines"),
                                     (F.max("run_ms") - F.min("run_ms")).alias("span_ms"))
    settings = runs.select("run_id", (F.col("duration_minutes").cast("long") * 60_000).alias("configured_ms"),
                           "max_count")
    return (agg.join(settings, "run_id")
            .select("run_id", "lines", "span_ms", "configured_ms", "max_count",
                    (F.col("span_ms") > F.col("configured_ms")).alias("over_duration"),
                    F.coalesce((F.col("max_count") > 0) & (F.col("lines") > F.col("max_count")),
                               F.lit(False)).alias("over_count"))
            .orderBy("run_id"))


def first_error_per_run(logs: DataFrame, runs: DataFrame, level: str = D.LEVEL) -> DataFrame:
    """The first line of ``level`` of each run in file order: ``(run_id, path, offset, time, message)``."""
    errors = _known(logs.where(F.col("level") == F.lit(level)))
    first = errors.groupBy("run_id").agg(
        F.min_by(F.struct("path", "offset", "time", "message"), F.struct("path", "offset")).alias("f"))
    return (first.join(runs.select("run_id"), "run_id", "left_semi")
            .select("run_id", "f.path", "f.offset", "f.time", "f.message").orderBy("run_id"))


def run_catalog(lines: DataFrame, runs: DataFrame, level: str = D.LEVEL) -> DataFrame:
    """One summary row per run, including runs without lines.

    ``lines`` counts every distinct delivered line of the run, malformed ones
    included; ``wellformed`` and ``errors`` count typed rows; ``first_time``
    and ``last_time`` are the times of the first and last well-formed line in
    file order.
    """
    wellformed = F.col("time").isNotNull()
    pos = F.when(wellformed, F.struct("path", "offset"))
    # Lines are dealt out before they are sorted by run and place, so this one sort serves
    # both to keep each line once and to add up the runs.
    chunk = ["run_id", "path", "chunk"]
    typed = _known(parse_logs(lines, on_malformed="keep", dedup_key=None)).withColumn(
        "chunk", F.shiftright("offset", OFFSET_CHUNK_BITS))
    counted = typed.repartition(*chunk).dropDuplicates([*chunk, "offset"]).groupBy("run_id").agg(
        count_rows().alias("lines"), count_if(wellformed).alias("wellformed"),
        count_if(F.col("level") == F.lit(level)).alias("errors"),
        F.min_by("time", pos).alias("first_time"), F.max_by("time", pos).alias("last_time"))
    zero = F.lit(0).cast("long")
    return (runs.select("run_id", "host", "started_at")
            .join(counted, "run_id", "left")
            .select("run_id", "host", "started_at", F.coalesce("lines", zero).alias("lines"),
                    F.coalesce("wellformed", zero).alias("wellformed"),
                    F.coalesce("errors", zero).alias("errors"), "first_time", "last_time")
            .orderBy("run_id"))


def cumulative_errors_by_run(logs: DataFrame, runs: DataFrame, level: str = D.LEVEL) -> DataFrame:
    """Per run and second with errors: that second's errors and the run's running total.

    The running total is a window over one run's seconds, which are at most
    86,400 rows, whatever the number of lines.
    """
    rows = attach_runs(logs.where(F.col("level") == F.lit(level)).select("path", "time_ms"), runs)
    second = F.floor(run_ms(F.col("time_ms"), F.col("started_at")) / 1000).cast("long").alias("second")
    per_second = rows.groupBy("run_id", second).agg(count_rows().alias("errors"))
    w = (Window.partitionBy("run_id").orderBy("second")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (per_second.withColumn("cumulative", F.sum("errors").over(w).cast("long"))
            .orderBy("run_id", "second"))


def error_share_changes(logs: DataFrame, runs: DataFrame, level: str = D.LEVEL) -> DataFrame:
    """Per run, the second at which its share of ``level`` lines changes most.

    Returns ``(run_id, change_second, share_before, share_after)``. Between two seconds
    with lines all cuts are alike, so each second with lines gives one cut, just after
    it. Strengths are compared as whole fractions; a run has at most 86,400 seconds.
    """
    rows = attach_runs(logs.select("path", "time_ms", "level"), runs)
    second = F.floor(run_ms(F.col("time_ms"), F.col("started_at")) / 1000).cast("long").alias("second")
    per_second = rows.groupBy("run_id", second).agg(count_rows().alias("lines"),
                                                    count_if(F.col("level") == F.lit(level)).alias("errors"))

    def strongest(seconds: pd.DataFrame) -> pd.DataFrame:
        seconds = seconds.sort_values("second")
        lines, errors = int(seconds["lines"].sum()), int(seconds["errors"].sum())
        before = errors_before = 0
        best = None
        for at, n, e in zip(*(seconds[c].tolist()[:-1] for c in ("second", "lines", "errors"))):
            before, errors_before = before + n, errors_before + e
            strength = Fraction((errors * before - errors_before * lines) ** 2, before * (lines - before))
            if best is None or strength > best[0]:
                best = strength, at + 1, errors_before / before, (errors - errors_before) / (lines - before)
        found = [(seconds["run_id"].iloc[0], *best[1:])] if best else []
        return pd.DataFrame(found, columns=["run_id", "change_second", "share_before", "share_after"])

    return (per_second.groupBy("run_id")
            .applyInPandas(strongest, "run_id long, change_second long, share_before double, share_after double")
            .orderBy("run_id"))


def injected_pattern_share(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run with a pattern: lines, lines whose message matches the run's own pattern, and the share."""
    settings = runs.where(F.col("pattern").isNotNull()).select("run_id", "pattern", "frequency")
    rows = attach_runs(logs.select("path", "message"), settings, ["pattern"])
    agg = rows.groupBy("run_id").agg(
        count_rows().alias("lines"),
        count_if(pattern_found(F.col("message"), F.col("pattern"))).alias("matched"))
    return (agg.join(settings, "run_id")
            .select("run_id", "pattern", "frequency", "lines", "matched",
                    (F.col("matched") / F.col("lines")).alias("share"))
            .orderBy("run_id"))


def run_level_mix_check(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and configured level: configured probability and observed share of lines."""
    per_level = _known(logs).groupBy("run_id", "level").agg(count_rows().alias("n"))
    per_run = per_level.groupBy("run_id").agg(F.sum("n").alias("lines"))
    ranges = runs.select("run_id", F.explode("level_ranges").alias("r")).select(
        "run_id", F.col("r.level").alias("level"), (F.col("r.hi") - F.col("r.lo")).alias("configured"))
    return (ranges.join(per_run, "run_id")
            .join(per_level, ["run_id", "level"], "left")
            .select("run_id", "level", "configured", F.col("lines").cast("long").alias("lines"),
                    (F.coalesce(F.col("n"), F.lit(0)) / F.col("lines")).alias("observed"))
            .orderBy("run_id", "level"))


def run_message_length_check(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: messages without an injected instance, and those outside the configured length range."""
    rows = attach_runs(logs.select("path", "message", "message_length"), runs,
                       ["pattern", "min_string", "max_string"])
    checked = F.col("pattern").isNull() | ~pattern_found(F.col("message"), F.col("pattern"))
    outside = (F.col("message_length") < F.col("min_string")) | (F.col("message_length") > F.col("max_string"))
    return (rows.groupBy("run_id").agg(count_if(checked).alias("checked"),
                                       count_if(checked & outside).alias("out_of_range"))
            .orderBy("run_id"))


def run_symbol_range_check(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: lines, and lines whose message holds a character outside the configured code range."""
    rows = attach_runs(logs.select("path", "message"), runs, ["min_symbol", "max_symbol"])
    # Code points of the message (one literal pattern, compiled once per task), then their range.
    points = F.transform(F.regexp_extract_all(F.col("message"), F.lit("(?s)."), 0), lambda c: F.ascii(c))
    outside = (F.array_min(points) < F.col("min_symbol")) | (F.array_max(points) > F.col("max_symbol"))
    return (rows.groupBy("run_id").agg(count_rows().alias("lines"), count_if(outside).alias("outside"))
            .orderBy("run_id"))


def _run_clock(logs: DataFrame, runs: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    rows = attach_runs(logs.select("path", "offset", "time_ms", *cols), runs)
    return rows.select("run_id", "path", "offset", *cols,
                       run_ms(F.col("time_ms"), F.col("started_at")).alias("run_ms"))


def line_gaps(logs: DataFrame, runs: DataFrame, gap_ms: int = D.GAP_MS) -> DataFrame:
    """Consecutive lines of a run (in run time order) more than ``gap_ms`` apart: the later line and the gap."""
    rows = _run_clock(logs, runs, ())
    pairs = consecutive_pairs(rows, ["run_id"], ["run_ms", "path", "offset"],
                              [F.floor(F.col("run_ms") / 1000)], ["run_ms", "path", "offset"])
    gap = F.col("run_ms") - F.col("prev_run_ms")
    return (pairs.where(gap > F.lit(gap_ms))
            .select("run_id", "path", "offset", gap.cast("long").alias("gap"))
            .orderBy("run_id", "path", "offset"))


def error_bursts(logs: DataFrame, runs: DataFrame, gap_ms: int = D.GAP_MS,
                 min_size: int = D.MIN_BURST, level: str = D.LEVEL) -> DataFrame:
    """Maximal sequences of ``level`` lines of a run, each at most ``gap_ms`` after the previous one.

    One row per burst of at least ``min_size`` lines: ``(run_id, start_ms, end_ms, n)``.
    """
    rows = _run_clock(logs.where(F.col("level") == F.lit(level)), runs, ())
    lines = rows.select("run_id", F.floor(F.col("run_ms") / 1000).alias("second"), F.col("run_ms").alias("start"),
                        F.col("run_ms").alias("end"), F.lit(1).alias("n"))
    bursts = join_close_spans(join_close_spans(lines, ["run_id", "second"], gap_ms), ["run_id"], gap_ms)
    return (bursts.where(F.col("n") >= F.lit(min_size))
            .select("run_id", F.col("start").cast("long").alias("start_ms"),
                    F.col("end").cast("long").alias("end_ms"), "n")
            .orderBy("run_id", "start_ms"))


def level_transitions(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """How often a line of one level follows one of another within a run's file order."""
    rows = attach_runs(logs.select("path", "offset", "level"), runs, ()).select(
        "run_id", "path", "offset", "level")
    chunk = [F.col("path"), F.shiftright(F.col("offset"), OFFSET_CHUNK_BITS)]
    pairs = consecutive_pairs(rows, ["run_id"], ["path", "offset"], chunk, ["level"])
    return (pairs.groupBy(F.col("prev_level").alias("level"), F.col("level").alias("next_level"))
            .agg(count_rows().alias("n")).orderBy("level", "next_level"))


def late_arrival_report(logs: DataFrame, runs: DataFrame,
                        threshold_seconds: float = D.LATE_SECONDS) -> DataFrame:
    """Per host with late lines: lines first delivered more than ``threshold_seconds`` after being written.

    ``logs`` must carry ``ingested_at``, the earliest delivery of each line
    (``parse_logs(..., first_ingested=True)``).
    """
    rows = attach_runs(logs.select("path", "host", "time_ms", "ingested_at"), runs)
    lag = seconds_between(event_time(F.col("time_ms"), F.col("started_at")), F.col("ingested_at"))
    agg = rows.groupBy("host").agg(count_if(lag > F.lit(float(threshold_seconds))).alias("late_lines"),
                                   F.max(lag).alias("max_lag_seconds"))
    return agg.where(F.col("late_lines") > 0).orderBy("host")


def error_spike_detection(logs: DataFrame, runs: DataFrame, level: str = D.LEVEL,
                          sigmas: float = 3.0) -> DataFrame:
    """Minutes in which a host's ``level`` lines exceed its mean by more than ``sigmas`` deviations.

    A host's minutes are those holding any of its lines; mean and population
    standard deviation are taken over them (minutes without errors count 0).
    """
    rows = attach_runs(logs.select("path", "host", "time_ms", "level"), runs)
    minute = start_of_minute(event_time(F.col("time_ms"), F.col("started_at"))).alias("minute")
    per_minute = rows.groupBy("host", minute).agg(count_if(F.col("level") == F.lit(level)).alias("errors"))
    stats = per_minute.groupBy("host").agg(F.avg("errors").alias("mean"),
                                           F.stddev_pop("errors").alias("sd"))
    return (per_minute.join(stats, "host")
            .where((F.col("sd") > 0) & (F.col("errors") > F.col("mean") + F.lit(sigmas) * F.col("sd")))
            .select("host", "minute", "errors", "mean", "sd").orderBy("host", "minute"))


# Reference SQL (DuckDB) of the analyses above, with the standard parameters.
_RUNS_WITH = LOGS_WITH + "," + RUNS_CTE + "\n"
_RUN_MS = f"(((time_ms - start_ms) % {MS_PER_DAY}) + {MS_PER_DAY}) % {MS_PER_DAY}"
_DAY = "(CAST(started_at AS DATE) + CASE WHEN time_ms < start_ms THEN 1 ELSE 0 END)"
_EVENT = f"(CAST({_DAY} AS TIMESTAMP) + to_milliseconds(time_ms))"

LEVEL_COUNTS_BY_RUN_SQL = _RUNS_WITH + """SELECT run_id, run_host AS host, level, count(*) AS n
FROM runlogs GROUP BY run_id, run_host, level ORDER BY run_id, level"""

DAILY_LEVEL_COUNTS_SQL = _RUNS_WITH + f"""SELECT {_DAY} AS day, level, count(*) AS n
FROM runlogs GROUP BY day, level ORDER BY day, level"""

DAILY_COUNT_REVISIONS_SQL = _RUNS_WITH + f""", a AS (
  SELECT {_DAY} AS day, level, CAST(ingested_at AS DATE) AS delivered_on, count(*) AS added
  FROM runlogs GROUP BY ALL)
SELECT *, CAST(sum(added) OVER (PARTITION BY day, level ORDER BY delivered_on) AS BIGINT) AS n
FROM a ORDER BY day, level, delivered_on"""

RUN_TIME_SPAN_SQL = _RUNS_WITH + f""", s AS (
  SELECT run_id, count(*) AS lines, min({_RUN_MS}) AS first_ms, max({_RUN_MS}) AS last_ms
  FROM runlogs GROUP BY run_id)
SELECT run_id, lines, first_ms, last_ms, last_ms - first_ms AS span_ms,
  CASE WHEN last_ms > first_ms THEN lines * 1000.0 / (last_ms - first_ms) END AS lines_per_second
FROM s ORDER BY run_id"""

RUN_DURATION_CHECK_SQL = _RUNS_WITH + f""", s AS (
  SELECT run_id, count(*) AS lines, max({_RUN_MS}) - min({_RUN_MS}) AS span_ms FROM runlogs GROUP BY run_id)
SELECT s.run_id, s.lines, s.span_ms, CAST(r.duration_minutes AS BIGINT) * 60000 AS configured_ms, r.max_count,
  s.span_ms > CAST(r.duration_minutes AS BIGINT) * 60000 AS over_duration,
  coalesce(r.max_count > 0 AND s.lines > r.max_count, false) AS over_count
FROM s JOIN generator_runs r USING (run_id) ORDER BY s.run_id"""

FIRST_ERROR_PER_RUN_SQL = _RUNS_WITH + f"""SELECT run_id, path, "offset", time, message FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY path, "offset") AS rn
  FROM runlogs WHERE level = {sql_str(D.LEVEL)}) WHERE rn = 1 ORDER BY run_id"""

RUN_CATALOG_SQL = LOGS_WITH + f""", rid AS (
  SELECT *, TRY_CAST(regexp_extract(path, '(?:^|/)run-([0-9]+)(?:/|$)', 1) AS BIGINT) AS run_id FROM logs),
delivered AS (
  SELECT TRY_CAST(regexp_extract(path, '(?:^|/)run-([0-9]+)(?:/|$)', 1) AS BIGINT) AS run_id,
         count(*) AS lines FROM lines GROUP BY 1),
typed AS (
  SELECT run_id, count(*) AS wellformed, count(*) FILTER (WHERE level = {sql_str(D.LEVEL)}) AS errors,
         arg_min(time, path || chr(0) || lpad(CAST("offset" AS VARCHAR), 20, '0')) AS first_time,
         arg_max(time, path || chr(0) || lpad(CAST("offset" AS VARCHAR), 20, '0')) AS last_time
  FROM rid GROUP BY run_id)
SELECT r.run_id, r.host, r.started_at, coalesce(d.lines, 0) AS lines,
       coalesce(t.wellformed, 0) AS wellformed, coalesce(t.errors, 0) AS errors, t.first_time, t.last_time
FROM generator_runs r LEFT JOIN delivered d USING (run_id) LEFT JOIN typed t USING (run_id)
ORDER BY r.run_id"""

CUMULATIVE_ERRORS_BY_RUN_SQL = _RUNS_WITH + f""", s AS (
  SELECT run_id, {_RUN_MS} // 1000 AS second, count(*) AS errors
  FROM runlogs WHERE level = {sql_str(D.LEVEL)} GROUP BY run_id, second)
SELECT run_id, second, errors,
  CAST(sum(errors) OVER (PARTITION BY run_id ORDER BY second) AS BIGINT) AS cumulative
FROM s ORDER BY run_id, second"""

ERROR_SHARE_CHANGES_SQL = _RUNS_WITH + f""", s AS (
  SELECT run_id, {_RUN_MS} // 1000 AS second, count(*) AS n, count(*) FILTER (WHERE level = {sql_str(D.LEVEL)}) AS e
  FROM runlogs GROUP BY run_id, second),
c AS (
  SELECT run_id, second + 1 AS change_second, sum(n) OVER w AS nb, sum(e) OVER w AS eb,
    sum(n) OVER (PARTITION BY run_id) AS n, sum(e) OVER (PARTITION BY run_id) AS e
  FROM s WINDOW w AS (PARTITION BY run_id ORDER BY second)),
r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY
    ((e * nb - eb * n) * (e * nb - eb * n)) / (nb * (n - nb)) DESC, change_second) AS place
  FROM c WHERE nb < n)
SELECT run_id, change_second, eb / nb AS share_before, (e - eb) / (n - nb) AS share_after
FROM r WHERE place = 1 ORDER BY run_id"""

LEVEL_TRANSITIONS_SQL = _RUNS_WITH + """, p AS (
  SELECT level, lead(level) OVER (PARTITION BY run_id ORDER BY path, "offset") AS next_level FROM runlogs)
SELECT level, next_level, count(*) AS n FROM p WHERE next_level IS NOT NULL
GROUP BY level, next_level ORDER BY level, next_level"""

LINE_GAPS_SQL = _RUNS_WITH + f""", p AS (
  SELECT run_id, path, "offset", {_RUN_MS} AS run_ms,
    lag({_RUN_MS}) OVER (PARTITION BY run_id ORDER BY {_RUN_MS}, path, "offset") AS prev_ms
  FROM runlogs)
SELECT run_id, path, "offset", run_ms - prev_ms AS gap FROM p
WHERE run_ms - prev_ms > {D.GAP_MS}
ORDER BY run_id, path, 3"""

ERROR_BURSTS_SQL = _RUNS_WITH + f""", e AS (
  SELECT run_id, path, "offset", {_RUN_MS} AS run_ms FROM runlogs WHERE level = {sql_str(D.LEVEL)}),
f AS (
  SELECT *, CASE WHEN lag(run_ms) OVER w IS NULL OR run_ms - lag(run_ms) OVER w > {D.GAP_MS}
                 THEN 1 ELSE 0 END AS starts
  FROM e WINDOW w AS (PARTITION BY run_id ORDER BY run_ms, path, "offset")),
b AS (
  SELECT *, sum(starts) OVER (PARTITION BY run_id ORDER BY run_ms, path, "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst FROM f)
SELECT run_id, min(run_ms) AS start_ms, max(run_ms) AS end_ms, count(*) AS n
FROM b GROUP BY run_id, burst HAVING count(*) >= {D.MIN_BURST} ORDER BY run_id, start_ms"""

INJECTED_PATTERN_SHARE_SQL = _RUNS_WITH + """, j AS (
  SELECT l.run_id, r.pattern, r.frequency, l.message FROM runlogs l JOIN generator_runs r USING (run_id)
  WHERE r.pattern IS NOT NULL)
SELECT run_id, any_value(pattern) AS pattern, any_value(frequency) AS frequency, count(*) AS lines,
  count(*) FILTER (WHERE regexp_matches(message, pattern)) AS matched,
  count(*) FILTER (WHERE regexp_matches(message, pattern)) / count(*) AS share
FROM j GROUP BY run_id ORDER BY run_id"""

RUN_LEVEL_MIX_CHECK_SQL = _RUNS_WITH + """, per_level AS (
  SELECT run_id, level, count(*) AS n FROM runlogs GROUP BY run_id, level),
per_run AS (SELECT run_id, sum(n) AS lines FROM per_level GROUP BY run_id),
ranges AS (SELECT run_id, unnest(level_ranges) AS r FROM generator_runs)
SELECT g.run_id, g.r.level AS level, g.r.hi - g.r.lo AS configured, CAST(p.lines AS BIGINT) AS lines,
  coalesce(l.n, 0) / p.lines AS observed
FROM ranges g JOIN per_run p USING (run_id) LEFT JOIN per_level l ON l.run_id = g.run_id AND l.level = g.r.level
ORDER BY g.run_id, level"""

RUN_MESSAGE_LENGTH_CHECK_SQL = _RUNS_WITH + """, j AS (
  SELECT l.run_id, l.message, l.message_length, r.pattern, r.min_string, r.max_string
  FROM runlogs l JOIN generator_runs r USING (run_id))
SELECT run_id,
  count(*) FILTER (WHERE pattern IS NULL OR NOT regexp_matches(message, pattern)) AS checked,
  count(*) FILTER (WHERE (pattern IS NULL OR NOT regexp_matches(message, pattern))
                   AND (message_length < min_string OR message_length > max_string)) AS out_of_range
FROM j GROUP BY run_id ORDER BY run_id"""

RUN_SYMBOL_RANGE_CHECK_SQL = _RUNS_WITH + """, j AS (
  SELECT l.run_id, l.message, r.min_symbol, r.max_symbol FROM runlogs l JOIN generator_runs r USING (run_id))
SELECT run_id, count(*) AS lines,
  count(*) FILTER (WHERE list_bool_or(list_transform(range(1, length(message) + 1),
    lambda i: unicode(substr(message, i, 1)) < min_symbol OR unicode(substr(message, i, 1)) > max_symbol)))
    AS outside
FROM j GROUP BY run_id ORDER BY run_id"""

LATE_ARRIVAL_REPORT_SQL = _RUNS_WITH + f""", j AS (
  SELECT host, date_diff('microsecond', {_EVENT}, ingested_at) / 1000000.0 AS lag FROM runlogs)
SELECT host, count(*) FILTER (WHERE lag > {float(D.LATE_SECONDS)}) AS late_lines, max(lag) AS max_lag_seconds
FROM j GROUP BY host HAVING count(*) FILTER (WHERE lag > {float(D.LATE_SECONDS)}) > 0 ORDER BY host"""

ERROR_SPIKE_DETECTION_SQL = _RUNS_WITH + f""", m AS (
  SELECT host, date_trunc('minute', {_EVENT}) AS minute,
         count(*) FILTER (WHERE level = {sql_str(D.LEVEL)}) AS errors
  FROM runlogs GROUP BY host, minute),
s AS (SELECT host, avg(errors) AS mean, stddev_pop(errors) AS sd FROM m GROUP BY host)
SELECT m.host, m.minute, m.errors, s.mean, s.sd FROM m JOIN s USING (host)
WHERE s.sd > 0 AND m.errors > s.mean + 3 * s.sd ORDER BY m.host, m.minute"""

