"""Structured Streaming versions of the analyses.

The source is the delivered-lines table read as a file stream: the collector
adds Parquet files to the table's folder and each micro-batch picks up the
new ones. Every query keeps its progress in a checkpoint folder and writes
its output through :mod:`logtally.streaming.epochs`, so a stopped query
restarted on the same checkpoint neither loses nor repeats rows.

Deduplication of redelivered lines keeps one state entry per line (path and
offset) because a redelivery may come arbitrarily late; run such queries
with the RocksDB state store (see :data:`logtally.session.RECOMMENDED_CONF`)
so that state lives on local disk, not in the executor heap.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.functions.columns import code_points, is_data_file, ntz_literal, second_label, start_of_minute, time_to_ms
from logtally.operators.aggregates import count_rows
from logtally.operators.filters import interval_matches
from logtally.operators.ordering import rank_by_count
from logtally.operators.parse import LINE_KEY, malformed_reason, parse_logs, token_level, token_message, token_time
from logtally.operators.runs import attach_runs, event_time, run_ms, with_run_id
from logtally.plans.incremental import commit, committed, last_commit, of_runs
from logtally.plans import defaults as D
from logtally.plans.sql import LOGS_WITH, RUNS_CTE
from logtally.sources.tables import table_path
from logtally.streaming.epochs import epoch_writer, read_epochs, read_latest_epoch, write_epoch

CATCH_UP = {"availableNow": True}

TYPED_SCHEMA = ("path string, offset long, host string, time string, time_ms long, level string, "
                "message string, message_length long")
QUARANTINE_SCHEMA = "path string, offset long, host string, value string, reason string"
DELIVERY_SCHEMA = "path string, offset long, host string, value string, ingested_at timestamp_ntz"


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of a data set folder as a file stream (a single file or a folder of parts)."""
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob naming exactly the table lets the source take a file as well as a folder.
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def _start(df: DataFrame, mode: str, sink: Callable, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (df.writeStream.outputMode(mode).foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or CATCH_UP)).start())


# --- counts republished after every micro-batch --------------------------------------

def start_level_counts(lines: DataFrame, checkpoint: str, output: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Per-level counts of distinct well-formed lines, republished in full after each micro-batch."""
    counts = parse_logs(lines).groupBy("level").agg(count_rows().alias("n"))
    return _start(counts, "complete", epoch_writer(output), checkpoint, trigger)


def level_counts_result(spark: SparkSession, output: str) -> DataFrame:
    return read_latest_epoch(spark, output, "level string, n long").orderBy("level")


def _timeline(lines: DataFrame, start: str, end: str, pattern: str, level: str) -> DataFrame:
    # Filter before deduplicating, so that only matching lines take state.
    rows = interval_matches(parse_logs(lines, dedup_key=None), start, end, pattern, level)
    return (rows.dropDuplicates(list(LINE_KEY))
            .groupBy(second_label(F.col("time")).alias("bucket")).agg(count_rows().alias("n")))


def start_error_timeline(lines: DataFrame, checkpoint: str, output: str, start: str, end: str,
                         pattern: str, level: str = "ERROR", trigger: dict | None = None) -> StreamingQuery:
    """Per-second counts of matching ``level`` lines inside the interval, kept up to date."""
    return _start(_timeline(lines, start, end, pattern, level), "complete", epoch_writer(output),
                  checkpoint, trigger)


def error_timeline_result(spark: SparkSession, output: str) -> DataFrame:
    return read_latest_epoch(spark, output, "bucket string, n long").orderBy("bucket")


def start_busiest_error_intervals(lines: DataFrame, checkpoint: str, output: str, start: str, end: str,
                                  pattern: str, level: str = "ERROR",
                                  trigger: dict | None = None) -> StreamingQuery:
    """The busiest-seconds ranking, recomputed from the full counts after each micro-batch."""
    def publish(counts: DataFrame, epoch_id: int) -> None:
        write_epoch(rank_by_count(counts, "bucket"), output, epoch_id)
    return _start(_timeline(lines, start, end, pattern, level), "complete", publish, checkpoint, trigger)


def busiest_error_intervals_result(spark: SparkSession, output: str) -> DataFrame:
    return read_latest_epoch(spark, output, "bucket string, n long, position long").orderBy("position")


# --- typed ingest --------------------------------------------------------------------

def start_typed_ingest(lines: DataFrame, checkpoint: str, output: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append each newly seen line to the typed table or, when malformed, to the quarantine.

    Both outputs come from one write per micro-batch, partitioned by kind.
    """
    value = F.col("value")
    reason = malformed_reason(value)
    ok = reason.isNull()
    rows = (lines.select("path", "offset", "host", reason.alias("reason"),
                         F.when(ok, token_time(value)).alias("time"),
                         F.when(ok, token_level(value)).alias("level"),
                         F.when(ok, token_message(value)).alias("message"),
                         F.when(~ok, value).alias("value"))
            .dropDuplicates(list(LINE_KEY))
            .select("path", "offset", "host", "time", time_to_ms(F.col("time")).alias("time_ms"), "level",
                    "message", code_points(F.col("message")).alias("message_length"), "value", "reason",
                    F.when(F.col("reason").isNull(), "typed").otherwise("quarantine").alias("kind")))

    def append(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, output, epoch_id, partition_by=["kind"])
    return _start(rows, "append", append, checkpoint, trigger)


def typed_ingest_result(spark: SparkSession, output: str) -> DataFrame:
    rows = read_epochs(spark, output, TYPED_SCHEMA + ", value string, reason string, kind string")
    return rows.where(F.col("kind") == "typed").select(*[c.split()[0] for c in TYPED_SCHEMA.split(", ")])


def quarantine_result(spark: SparkSession, output: str) -> DataFrame:
    rows = read_epochs(spark, output, TYPED_SCHEMA + ", value string, reason string, kind string")
    return rows.where(F.col("kind") == "quarantine").select("path", "offset", "host", "value", "reason")


# --- shard files as they are listed --------------------------------------------------------

def start_shard_file_ingest(listing: DataFrame, lines: Callable[[], DataFrame], checkpoint: str, output: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Load every newly listed data file once: its lines, parsed, and a record of the file.

    ``listing`` is the folder listing as a stream; ``lines`` opens the table of
    delivered lines, afresh for each micro-batch, so that lines delivered since
    the start are seen. Of that table only row groups between the least and the
    greatest new path are read. A file listed again is not reloaded.
    """
    files = (listing.where(is_data_file(F.col("path"))).select("path", "modified_at")
             .dropDuplicates(["path"]))

    def load(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            write_epoch(batch, f"{output}/loaded", epoch_id)
            first, last = batch.agg(F.min("path"), F.max("path")).first()
            near = lines().where(F.col("path").between(F.lit(first), F.lit(last)))
            write_epoch(parse_logs(near.join(batch.select("path"), "path", "left_semi")), f"{output}/typed", epoch_id)
        finally:
            batch.unpersist()
    return _start(files, "append", load, checkpoint, trigger)


def shard_file_ingest_result(spark: SparkSession, output: str) -> DataFrame:
    return read_epochs(spark, f"{output}/typed", TYPED_SCHEMA)


# --- deduplicating redeliveries within three hours ---------------------------------------

DEDUP_WINDOW_SECONDS = 3 * 3600


def start_dedup_deliveries(lines: DataFrame, checkpoint: str, state: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Drop a delivery when the same line was delivered at most three hours earlier.

    The stream arrives in delivery-time order. Each micro-batch is compared
    with the state table, which holds the latest delivery time of every line
    delivered in the last three hours (older entries expire, as no later
    delivery can fall within three hours of them); inside the batch, each
    delivery is compared with the previous one of its line. Kept rows are
    written per epoch, and the state is rewritten and committed with it; a
    replayed epoch finds its commit and is skipped.
    """
    rows = lines.select("path", "offset", "host", "value", "ingested_at")

    def merge(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        done = last_commit(spark, state)
        if done is not None and done["version"] > epoch_id:
            return
        version, attempt = epoch_id + 1, f"a{uuid.uuid4().hex}"
        where = f"version={version}/attempt={attempt}"
        known = committed(spark, state, "last", latest_only=True)
        w = Window.partitionBy("path", "offset").orderBy("ingested_at")
        ordered = batch.withColumn("_p", F.lag("ingested_at").over(w))
        if known is not None:
            ordered = (ordered.join(known.withColumnRenamed("last", "_s"), ["path", "offset"], "left")
                       .withColumn("_p", F.coalesce("_p", "_s")).drop("_s"))
        gap = F.timestamp_diff("MICROSECOND", F.col("_p"), F.col("ingested_at"))
        kept = ordered.where(F.col("_p").isNull() | (gap > F.lit(DEDUP_WINDOW_SECONDS * 1_000_000))).drop("_p")
        kept.write.mode("errorifexists").parquet(f"{state}/kept/{where}")
        latest = batch.groupBy("path", "offset").agg(F.max("ingested_at").alias("last"))
        if known is not None:
            latest = latest.unionByName(known).groupBy("path", "offset").agg(F.max("last").alias("last"))
        # The newest delivery seen so far is one scalar, kept in the commit row.
        newest = batch.agg(F.max("ingested_at")).first()[0]
        if done is not None and done["cutoff"] is not None:
            newest = done["cutoff"] if newest is None else max(newest, done["cutoff"])
        if newest is not None:
            horizon = newest - datetime.timedelta(seconds=DEDUP_WINDOW_SECONDS)
            latest = latest.where(F.col("last") >= ntz_literal(horizon))
        latest.write.mode("errorifexists").parquet(f"{state}/last/{where}")
        commit(spark, state, version, attempt, newest)
    return _start(rows, "append", merge, checkpoint, trigger)


def dedup_deliveries_result(spark: SparkSession, state: str) -> DataFrame:
    kept = committed(spark, state, "kept")
    if kept is None:
        return spark.createDataFrame([], DELIVERY_SCHEMA)
    return kept.select("path", "offset", "host", "value", "ingested_at")


# --- counts per minute of first delivery -----------------------------------------------------

def start_ingest_minute_counts(lines: DataFrame, checkpoint: str, state: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Lines per minute of their earliest delivery and level, never dropping late rows.

    Each micro-batch is merged into a state folder: the first-delivery time of
    every line seen (only ever lowered) and the per-minute counts. A line
    whose earlier delivery arrives later moves from its old minute to the new
    one. A micro-batch replayed after a stop finds its commit and is skipped.
    """
    typed = parse_logs(lines, dedup_key=None, first_ingested=True).select(
        "path", "offset", "level", "ingested_at")

    def merge(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        done = last_commit(spark, state)
        if done is not None and done["version"] > epoch_id:
            return
        version, attempt = epoch_id + 1, f"a{uuid.uuid4().hex}"
        where = f"version={version}/attempt={attempt}"
        firsts = batch.groupBy("path", "offset").agg(F.min("ingested_at").alias("t"),
                                                     F.min_by("level", "ingested_at").alias("level"))
        known = committed(spark, state, "firsts")
        if known is None:
            changed = firsts.select("path", "offset", "t", "level", F.lit(None).cast("timestamp_ntz").alias("pt"),
                                    F.lit(None).cast("string").alias("plevel"))
        else:
            prev = (known.join(firsts.select("path", "offset"), ["path", "offset"], "left_semi")
                    .groupBy("path", "offset").agg(F.min("t").alias("pt"), F.min_by("level", "t").alias("plevel")))
            changed = (firsts.join(prev, ["path", "offset"], "left")
                       .where(F.col("pt").isNull() | (F.col("t") < F.col("pt"))))
        changed.select("path", "offset", "t", "level").write.mode("errorifexists").parquet(
            f"{state}/firsts/{where}")
        moved = spark.read.parquet(f"{state}/firsts/{where}").join(
            changed.select("path", "offset", "pt", "plevel"), ["path", "offset"])
        plus = moved.select(start_of_minute(F.col("t")).alias("window_start"), "level", F.lit(1).alias("n"))
        minus = (moved.where(F.col("pt").isNotNull())
                 .select(start_of_minute(F.col("pt")).alias("window_start"), F.col("plevel").alias("level"),
                         F.lit(-1).alias("n")))
        counts = committed(spark, state, "counts", latest_only=True)
        parts = plus.unionByName(minus)
        if counts is not None:
            parts = parts.unionByName(counts)
        (parts.groupBy("window_start", "level").agg(F.sum("n").cast("long").alias("n"))
         .where(F.col("n") > 0).write.mode("errorifexists").parquet(f"{state}/counts/{where}"))
        commit(spark, state, version, attempt, None)
    return _start(typed, "append", merge, checkpoint, trigger)


def ingest_minute_counts_result(spark: SparkSession, state: str) -> DataFrame:
    counts = committed(spark, state, "counts", latest_only=True)
    if counts is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, level string, n long")
    return counts.select("window_start", "level", "n").orderBy("window_start", "level")


# --- alerts once per run second ----------------------------------------------------------------

ALERT_SCHEMA = "kind string, run_group int, run_id long, time_ms long, second long, n long"
# Runs are dealt to so many folders: an epoch writes few files, however many runs it has lines of.
RUN_GROUPS = 128


def _run_group() -> Column:
    return F.pmod(F.xxhash64("run_id"), F.lit(RUN_GROUPS)).cast("int").alias("run_group")


def start_error_alerts(lines: DataFrame, runs: Callable[[], DataFrame], checkpoint: str, output: str,
                       threshold: int = 100, level: str = "ERROR",
                       trigger: dict | None = None) -> StreamingQuery:
    """One alert per (run, second since run start) whose ``level`` lines reach ``threshold``.

    ``runs`` opens the table of run settings, afresh for each micro-batch. An
    epoch stores, in one commit, its counts per run and millisecond, the runs
    first listed since the epoch before, and its new alerts. They are kept in one
    folder per group of runs, and only counts of groups with new lines or new
    settings are read again; so lines that arrive before their run is listed count too.
    """
    errors = with_run_id(parse_logs(lines, where=F.col("level") == F.lit(level)).select("path", "offset", "time_ms"))

    def alert(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        earlier = read_epochs(spark, output, ALERT_SCHEMA, with_epoch=True).where(F.col("epoch") < F.lit(epoch_id))
        settings = runs().select("run_id", "started_at")
        listed = settings.select("run_id").join(earlier.where("kind = 'run'"), "run_id", "left_anti")
        batch.persist()
        try:
            counts = batch.groupBy("run_id", "time_ms").agg(count_rows().alias("n"))
            touched = counts.select("run_id").union(listed).distinct()
            past = (of_runs(earlier.where("kind = 'count'"), touched.select(_run_group()), "run_group")
                    .join(touched, "run_id", "left_semi").select("run_id", "time_ms", "n"))
            second = F.floor(run_ms(F.col("time_ms"), F.col("started_at")) / 1000).cast("long").alias("second")
            hot = (counts.unionByName(past).join(settings, "run_id").groupBy("run_id", second)
                   .agg(F.sum("n").alias("n")).where(F.col("n") >= F.lit(threshold)))
            alerts = hot.join(earlier.where("kind = 'alert'"), ["run_id", "second"], "left_anti")
            parts = [counts.select(F.lit("count").alias("kind"), "*"),
                     listed.select(F.lit("run").alias("kind"), "run_id"),
                     alerts.select(F.lit("alert").alias("kind"), "run_id", "second", "n")]
            rows = parts[0].unionByName(parts[1], True).unionByName(parts[2], True).select("*", _run_group())
            # Adaptive execution, and with it the rebalance hint, is off in a micro-batch with state.
            folders = ["kind", "run_group"]
            write_epoch(rows.repartition(*folders), output, epoch_id, partition_by=folders)
        finally:
            batch.unpersist()
    return _start(errors.where(F.col("run_id").isNotNull()), "append", alert, checkpoint, trigger)


def error_alerts_result(spark: SparkSession, output: str) -> DataFrame:
    rows = read_epochs(spark, output, ALERT_SCHEMA)
    return rows.where("kind = 'alert'").select("run_id", "second").orderBy("run_id", "second")


# --- event-time windows with a watermark -------------------------------------------------------

def _event_rows(lines: DataFrame, runs: DataFrame) -> DataFrame:
    rows = attach_runs(parse_logs(lines, dedup_key=None).select("path", "offset", "host", "time_ms", "level"),
                       runs)
    return rows.select("path", "offset", "host", "level",
                       event_time(F.col("time_ms"), F.col("started_at")).cast("timestamp").alias("event_time"))


def start_late_drop_counts(lines: DataFrame, runs: DataFrame, checkpoint: str, output: str,
                           lateness: str = "10 minutes", trigger: dict | None = None) -> StreamingQuery:
    """Per-minute level counts by event time; lines later than the watermark are dropped.

    A minute is emitted once, when the watermark passes its end (append mode).
    """
    counts = (_event_rows(lines, runs).withWatermark("event_time", lateness)
              .dropDuplicatesWithinWatermark(list(LINE_KEY))
              .groupBy(F.window("event_time", "1 minute"), "level").agg(count_rows().alias("n"))
              .select(F.col("window.start").cast("timestamp_ntz").alias("window_start"), "level", "n"))
    return _start(counts, "append", epoch_writer(output), checkpoint, trigger)


def late_drop_counts_result(spark: SparkSession, output: str) -> DataFrame:
    return read_epochs(spark, output, "window_start timestamp_ntz, level string, n long").orderBy(
        "window_start", "level")


def start_error_sessions(lines: DataFrame, runs: DataFrame, checkpoint: str, output: str,
                         gap: str = "5 seconds", lateness: str = "10 minutes", level: str = "ERROR",
                         trigger: dict | None = None) -> StreamingQuery:
    """Session windows of ``level`` lines per host by event time, emitted when the watermark closes them."""
    errors = (_event_rows(lines, runs).where(F.col("level") == F.lit(level))
              .withWatermark("event_time", lateness)
              .dropDuplicatesWithinWatermark(list(LINE_KEY)))
    sessions = (errors.groupBy("host", F.session_window("event_time", gap)).agg(count_rows().alias("n"))
                .select("host", F.col("session_window.start").cast("timestamp_ntz").alias("session_start"),
                        F.col("session_window.end").cast("timestamp_ntz").alias("session_end"), "n"))
    return _start(sessions, "append", epoch_writer(output), checkpoint, trigger)


def error_sessions_result(spark: SparkSession, output: str) -> DataFrame:
    return read_epochs(spark, output,
                       "host string, session_start timestamp_ntz, session_end timestamp_ntz, n long"
                       ).orderBy("host", "session_start")


# Reference SQL (DuckDB) of the final results after the whole table has streamed through.
SHARD_FILE_INGEST_SQL = LOGS_WITH + """SELECT path, "offset", host, time, time_ms, level, message, message_length
FROM logs WHERE path IN (SELECT path FROM shard_files
  WHERE NOT (starts_with(regexp_extract(path, '[^/]*$'), '_') OR starts_with(regexp_extract(path, '[^/]*$'), '.')))
ORDER BY path, 2"""

DEDUP_DELIVERIES_SQL = """WITH d AS (
  SELECT *, lag(ingested_at) OVER (PARTITION BY path, "offset" ORDER BY ingested_at) AS prev FROM log_lines)
SELECT path, "offset", host, value, ingested_at FROM d
WHERE prev IS NULL OR date_diff('microsecond', prev, ingested_at) > 10800000000 ORDER BY path, 2, ingested_at"""

INGEST_MINUTE_COUNTS_SQL = LOGS_WITH + """SELECT date_trunc('minute', ingested_at) AS window_start, level,
  count(*) AS n FROM logs GROUP BY window_start, level ORDER BY window_start, level"""

ERROR_ALERTS_SQL = LOGS_WITH + "," + RUNS_CTE + f"""
SELECT run_id, ((((time_ms - start_ms) % 86400000) + 86400000) % 86400000) // 1000 AS second
FROM runlogs WHERE level = 'ERROR' GROUP BY run_id, second HAVING count(*) >= {D.ALERT_THRESHOLD}
ORDER BY run_id, second"""
