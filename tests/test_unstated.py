"""Analyses without reference SQL, checked against brute force or held-out accuracy."""

from __future__ import annotations

import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import data_dir
from logtally import suite
from logtally.functions.columns import ntz_literal
from logtally.operators.parse import parse_logs
from logtally.operators.runs import attach_runs, event_time, seconds_between
from logtally.sources.tables import read_log_lines, read_table


def event_rows(spark, folder):
    lines = read_log_lines(spark, folder)
    typed = parse_logs(lines, first_ingested=True)
    rows = attach_runs(typed, read_table(spark, folder, "generator_runs"))
    return rows.select("host", "level", "ingested_at",
                       event_time(F.col("time_ms"), F.col("started_at")).alias("event_time"))


def test_ingest_lag_quantiles_ranks(spark):
    folder = data_dir("odd")
    lags = {}
    rows = event_rows(spark, folder).select(
        "host", seconds_between(F.col("event_time"), F.col("ingested_at")).alias("lag"))
    for r in rows.collect():
        lags.setdefault(r["host"], []).append(r["lag"])
    got = suite.ingest_lag_quantiles(spark, folder).collect()
    assert {r["host"] for r in got} == set(lags)
    for r in got:
        values = sorted(lags[r["host"]])
        n = len(values)
        below = sum(v < r["lag_seconds"] - 1e-9 for v in values)
        upto = sum(v <= r["lag_seconds"] + 1e-9 for v in values)
        assert below <= r["q"] * n + 0.01 * n + 1 and upto >= r["q"] * n - 0.01 * n - 1


def test_classifier_beats_majority_on_held_out_lines(spark):
    result = suite.injected_line_classifier(spark, data_dir("sf0.01")).first()
    assert result["held_out_lines"] > 1000 and result["positives"] > 0
    assert result["accuracy"] > result["baseline_accuracy"]
    assert result["auc"] > 0.9


def test_late_drop_counts_emit_closed_minutes(spark):
    folder = data_dir("odd")
    got = sorted(tuple(r) for r in suite.streaming_late_drop_counts(spark, folder, "10 minutes").collect())
    events = event_rows(spark, folder)
    newest = events.agg(F.max("event_time")).first()[0]
    horizon = newest - datetime.timedelta(minutes=10)
    minutes = (events.groupBy(F.date_trunc("minute", "event_time").alias("window_start"), "level")
               .count().where(F.col("window_start") + F.expr("INTERVAL 1 MINUTE") <= ntz_literal(horizon)))
    want = sorted(tuple(r) for r in minutes.collect())
    assert got == want


def test_error_sessions_match_gaps_and_islands(spark):
    folder = data_dir("odd")
    got = sorted(tuple(r) for r in suite.streaming_error_sessions(spark, folder, "5 seconds").collect())
    errors = event_rows(spark, folder).where(F.col("level") == "ERROR").select("host", "event_time")
    w = Window.partitionBy("host").orderBy("event_time")
    gap = F.timestamp_diff("MICROSECOND", F.lag("event_time").over(w), F.col("event_time"))
    flagged = errors.withColumn("starts", F.when(gap.isNull() | (gap >= 5_000_000), 1).otherwise(0))
    numbered = flagged.withColumn("session", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = numbered.groupBy("host", "session").agg(
        F.min("event_time").alias("session_start"),
        (F.max("event_time") + F.expr("INTERVAL 5 SECONDS")).alias("session_end"), F.count("*").alias("n"))
    newest = errors.agg(F.max("event_time")).first()[0]
    horizon = newest - datetime.timedelta(minutes=10)
    want = sorted(tuple(r) for r in sessions.where(F.col("session_end") <= ntz_literal(horizon))
                  .select("host", "session_start", "session_end", "n").collect())
    assert got == want
