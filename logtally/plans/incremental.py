"""Incremental jobs that survive stops: running level totals and a per-shard summary.

State lives in a folder on shared storage. Every run writes its outputs
under a new ``version=<n>/attempt=<id>`` sub-folder and, as its last step,
one commit row naming that version and attempt (with the run's cut-off).
Readers take only committed attempts, so a run that stops midway leaves
files nobody reads, and the next run redoes its work from the last commit:
nothing is lost or counted twice. Without a table format offering MERGE,
the merge is an anti-join plus union written as the next version.

The keys of counted lines are stored in one folder per generator run, and a
batch reads only the folders of the runs it has lines of.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from logtally.functions.columns import ntz_literal, run_id_from_path
from logtally.operators.aggregates import count_rows
from logtally.operators.parse import parse_logs
from logtally.plans.sql import LOGS_WITH

# Stands for the run of lines whose path names none.
NO_RUN = -1
# At 8 bytes each, so many run ids fit any executor.
BROADCAST_RUNS = 1_000_000


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def last_commit(spark: SparkSession, state: str):
    """The newest commit row ``(version, attempt, cutoff)``, or None before the first run."""
    commits = _read(spark, f"{state}/commits")
    if commits is None:
        return None
    return commits.orderBy(F.col("version").desc()).select("version", "attempt", "cutoff").first()


def committed(spark: SparkSession, state: str, table: str, latest_only: bool = False) -> DataFrame | None:
    """Rows of ``table`` written by committed attempts (only the newest one with ``latest_only``)."""
    commits = _read(spark, f"{state}/commits")
    data = _read(spark, f"{state}/{table}")
    if commits is None or data is None:
        return None
    keys = commits.select("version", "attempt")
    if latest_only:
        keys = keys.orderBy(F.col("version").desc()).limit(1)
    return data.join(keys, ["version", "attempt"], "left_semi").drop("version", "attempt")


def commit(spark: SparkSession, state: str, version: int, attempt: str, cutoff) -> None:
    """Record a finished run; its outputs become visible to readers."""
    row = spark.createDataFrame([(cutoff,)], "cutoff timestamp_ntz")
    row.write.mode("errorifexists").parquet(f"{state}/commits/version={version}/attempt={attempt}")


def _next(spark: SparkSession, state: str) -> tuple[int, str, object]:
    last = last_commit(spark, state)
    version = 1 if last is None else last["version"] + 1
    return version, f"a{uuid.uuid4().hex}", None if last is None else last["cutoff"]


def of_runs(stored: DataFrame, runs: DataFrame, folder: str = "run") -> DataFrame:
    """Rows of ``stored``, a table with one folder per run or group of runs, that belong to the given ones.

    ``folder`` is the column that names the folders. Only the given runs' folders are
    read, unless they are too many to broadcast.
    """
    # Spark prunes folders at run time only by a side that has a comparison; this one holds for every run.
    wanted = runs.where(F.col(folder) >= NO_RUN).distinct()
    if wanted.count() <= BROADCAST_RUNS:
        wanted = F.broadcast(wanted)
    return stored.join(wanted, folder, "left_semi")


def _run() -> Column:
    return F.coalesce(run_id_from_path(F.col("path")), F.lit(NO_RUN)).alias("run")


def _write_lines(lines: DataFrame, path: str) -> None:
    """Store line keys by run; the files of a large run are split."""
    lines.select("*", _run()).hint("rebalance", "run").write.mode("errorifexists").partitionBy("run").parquet(path)


def counted_lines(spark: SparkSession, state: str, batch: DataFrame) -> DataFrame | None:
    """Lines counted earlier of the runs that ``batch`` has lines of; other runs' folders aren't read."""
    known = committed(spark, state, "lines")
    return None if known is None else of_runs(known, batch.select(_run())).drop("run")


def incremental_level_counts_run(lines: DataFrame, state: str, cutoff) -> None:
    """Count the well-formed lines delivered after the last committed cut-off and up to ``cutoff``.

    A line already counted (same path and offset) is not counted again when
    it is delivered once more. The per-level totals are merged and written
    as the next version.
    """
    spark = lines.sparkSession
    version, attempt, previous = _next(spark, state)
    new = lines.where(F.col("ingested_at") <= ntz_literal(cutoff))
    if previous is not None:
        new = new.where(F.col("ingested_at") > ntz_literal(previous))
    fresh = parse_logs(new).select("path", "offset", "level")
    counted = counted_lines(spark, state, new)
    if counted is not None:
        fresh = fresh.join(counted.select("path", "offset"), ["path", "offset"], "left_anti")
    where = f"version={version}/attempt={attempt}"
    _write_lines(fresh, f"{state}/lines/{where}")
    added = (spark.read.schema(fresh.schema).parquet(f"{state}/lines/{where}").groupBy("level")
             .agg(count_rows().alias("n")))
    totals = committed(spark, state, "totals", latest_only=True)
    merged = added if totals is None else totals.unionByName(added)
    (merged.groupBy("level").agg(F.sum("n").cast("long").alias("n"))
     .write.mode("errorifexists").parquet(f"{state}/totals/{where}"))
    commit(spark, state, version, attempt, cutoff)


def incremental_level_totals(spark: SparkSession, state: str) -> DataFrame:
    """Per-level totals of the last committed run: ``(level, n)``."""
    totals = committed(spark, state, "totals", latest_only=True)
    if totals is None:
        return spark.createDataFrame([], "level string, n long")
    return totals.select("level", "n").orderBy("level")


def level_summary_upsert_batch(batch: DataFrame, state: str) -> None:
    """Merge one batch of delivered rows into the per-shard, per-level summary.

    Lines new to the state are added; the summary rows of every shard seen
    in the batch are recomputed from all its lines and replace the old rows;
    rows of other shards are kept. A repeated batch changes nothing.
    """
    spark = batch.sparkSession
    version, attempt, _ = _next(spark, state)
    where = f"version={version}/attempt={attempt}"
    parsed = parse_logs(batch).select("path", "offset", "host", "level")
    known = counted_lines(spark, state, batch)
    fresh = parsed if known is None else parsed.join(known.select("path", "offset"), ["path", "offset"],
                                                     "left_anti")
    _write_lines(fresh, f"{state}/lines/{where}")
    touched = parsed.select("path").distinct()
    lines_now = spark.read.schema(parsed.schema).parquet(f"{state}/lines/{where}").drop("run")
    if known is not None:
        lines_now = lines_now.unionByName(known.join(touched, "path", "left_semi"))
    recomputed = (lines_now.join(touched, "path", "left_semi")
                  .groupBy("path", "host", "level").agg(count_rows().alias("n")))
    summary = committed(spark, state, "summary", latest_only=True)
    kept = None if summary is None else summary.join(touched, "path", "left_anti")
    merged = recomputed if kept is None else kept.unionByName(recomputed)
    merged.write.mode("errorifexists").parquet(f"{state}/summary/{where}")
    commit(spark, state, version, attempt, None)


def level_summary(spark: SparkSession, state: str) -> DataFrame:
    """The per-shard, per-level summary of the last committed batch: ``(path, host, level, n)``."""
    summary = committed(spark, state, "summary", latest_only=True)
    if summary is None:
        return spark.createDataFrame([], "path string, host string, level string, n long")
    return summary.select("path", "host", "level", "n").orderBy("path", "level")


def ingest_cutoffs(lines: DataFrame, runs: int) -> list:
    """``runs`` evenly spaced delivery-time cut-offs, the last one covering every row."""
    bounds = lines.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return []
    step = (hi - lo) / runs
    return [lo + step * (i + 1) for i in range(runs - 1)] + [hi]


# Reference SQL (DuckDB): the summary after every row has been merged.
LEVEL_SUMMARY_SQL = LOGS_WITH + """SELECT path, host, level, count(*) AS n FROM logs
GROUP BY path, host, level ORDER BY path, level"""
