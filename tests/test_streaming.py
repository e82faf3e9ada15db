"""Streaming queries over many micro-batches, with a restart on the same checkpoint."""

from __future__ import annotations

import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import LINES_SCHEMA, SMALL_LOG, delivered, rows
from logtally.operators.parse import parse_logs, quarantine_lines
from logtally.plans import tasks
from logtally.streaming import queries as sq


@pytest.fixture()
def arrivals(spark, scratch):
    """The small log delivered as five files, with redeliveries and a malformed line, in a folder."""
    base = delivered(SMALL_LOG + ["two tokens"])
    again = [(h, p, o, v, t + datetime.timedelta(hours=1)) for h, p, o, v, t in base[:4]]
    everything = base + again + base[:2]
    table = f"{scratch}/data/log_lines.parquet"
    for i in range(5):
        spark.createDataFrame(everything[i::5], LINES_SCHEMA).coalesce(1).write.mode("append").parquet(table)
    return f"{scratch}/data", spark.createDataFrame(everything, LINES_SCHEMA)


def run(query):
    query.awaitTermination()


def test_level_counts_survive_restart(spark, scratch, arrivals):
    folder, static = arrivals
    stream = sq.stream_table(spark, folder, "log_lines", max_files_per_trigger=2)
    run(sq.start_level_counts(stream, f"{scratch}/ck", f"{scratch}/out"))
    first = rows(sq.level_counts_result(spark, f"{scratch}/out"))
    run(sq.start_level_counts(sq.stream_table(spark, folder, "log_lines"), f"{scratch}/ck", f"{scratch}/out"))
    assert rows(sq.level_counts_result(spark, f"{scratch}/out")) == first
    assert first == rows(tasks.level_counts(parse_logs(static)))


def test_typed_ingest_is_exactly_once(spark, scratch, arrivals):
    folder, static = arrivals
    for _ in range(2):
        stream = sq.stream_table(spark, folder, "log_lines", max_files_per_trigger=1)
        run(sq.start_typed_ingest(stream, f"{scratch}/ck", f"{scratch}/out"))
    assert rows(sq.typed_ingest_result(spark, f"{scratch}/out")) == rows(parse_logs(static))
    assert rows(sq.quarantine_result(spark, f"{scratch}/out")) == rows(
        quarantine_lines(static).select("path", "offset", "host", "value", "reason"))


def test_busiest_ranking_matches_batch(spark, scratch, arrivals):
    folder, static = arrivals
    stream = sq.stream_table(spark, folder, "log_lines", max_files_per_trigger=1)
    run(sq.start_busiest_error_intervals(stream, f"{scratch}/ck", f"{scratch}/out",
                                         "09:00:00.000", "09:00:03.000", "[bcA]"))
    got = [tuple(r) for r in sq.busiest_error_intervals_result(spark, f"{scratch}/out").collect()]
    assert got == [("09:00:01", 2, 1), ("09:00:00", 1, 2)]


def test_minute_counts_use_earliest_delivery(spark, scratch):
    # Invented deliveries: the later copy of line 0 arrives first, in another file.
    line = delivered(["09:00:00.000 [w] INFO  a.b - x"])[0]
    late = (line[0], line[1], line[2], line[3], datetime.datetime(2024, 3, 1, 12, 30, 5))
    early = (line[0], line[1], line[2], line[3], datetime.datetime(2024, 3, 1, 10, 0, 1))
    table = f"{scratch}/data/log_lines.parquet"
    spark.createDataFrame([late], LINES_SCHEMA).write.mode("append").parquet(table)
    spark.createDataFrame([early], LINES_SCHEMA).write.mode("append").parquet(table)
    stream = sq.stream_table(spark, f"{scratch}/data", "log_lines", max_files_per_trigger=1)
    run(sq.start_ingest_minute_counts(stream, f"{scratch}/ck", f"{scratch}/state"))
    got = [tuple(r) for r in sq.ingest_minute_counts_result(spark, f"{scratch}/state").collect()]
    assert got == [(datetime.datetime(2024, 3, 1, 10, 0), "INFO", 1)]


def test_dedup_deliveries_chains(spark, scratch):
    # Invented deliveries of one line at 0 h, 2 h, 4 h and 8 h, and an exact repeat at 0 h.
    line = delivered(["09:00:00.000 [w] INFO  a.b - x"])[0]
    t0 = datetime.datetime(2024, 3, 1, 0, 0, 0)
    times = [t0, t0, t0 + datetime.timedelta(hours=2), t0 + datetime.timedelta(hours=4),
             t0 + datetime.timedelta(hours=8)]
    table = f"{scratch}/data/log_lines.parquet"
    for t in times:
        spark.createDataFrame([(line[0], line[1], line[2], line[3], t)], LINES_SCHEMA).write.mode(
            "append").parquet(table)
    stream = sq.stream_table(spark, f"{scratch}/data", "log_lines", max_files_per_trigger=2)
    run(sq.start_dedup_deliveries(stream, f"{scratch}/ck", f"{scratch}/state"))
    kept = sorted(r["ingested_at"] for r in sq.dedup_deliveries_result(spark, f"{scratch}/state").collect())
    assert kept == [t0, t0 + datetime.timedelta(hours=8)]


def test_alerts_are_emitted_once(spark, scratch):
    # Invented run: five ERROR lines in one second, delivered over three files.
    values = [f"09:00:00.{i:03d} [w] ERROR a.b - e{i}" for i in range(5)]
    lines = delivered(values, run="run-7")
    table = f"{scratch}/data/log_lines.parquet"
    for part in (lines[:2], lines[2:4], lines[4:]):
        spark.createDataFrame(part, LINES_SCHEMA).write.mode("append").parquet(table)
    runs_table = spark.createDataFrame([(7, "h1", datetime.datetime(2024, 3, 1, 9, 0, 0))],
                                       "run_id long, host string, started_at timestamp_ntz")
    stream = sq.stream_table(spark, f"{scratch}/data", "log_lines", max_files_per_trigger=1)
    run(sq.start_error_alerts(stream, lambda: runs_table, f"{scratch}/ck", f"{scratch}/out", threshold=2))
    assert [tuple(r) for r in sq.error_alerts_result(spark, f"{scratch}/out").collect()] == [(7, 0)]


def test_alerts_come_when_a_run_is_listed_after_its_lines(spark, scratch):
    # Invented runs: run 7 is listed from the start, run 8 only once its errors have been read.
    table, schema = f"{scratch}/data/log_lines.parquet", "run_id long, host string, started_at timestamp_ntz"
    start = datetime.datetime(2024, 3, 1, 9, 0, 0, 500_000)
    known = [(7, "h1", start)]
    for restart, part in enumerate((["09:00:00.600", "09:00:01.400"], ["09:00:05.000"], ["09:00:01.450"])):
        for name in ("run-7", "run-8"):
            lines = delivered([f"{time} [w] ERROR a.b - {restart}" for time in part], run=name)
            lines = [(h, p.replace("xaa", f"xa{restart}"), o, v, t) for h, p, o, v, t in lines]
            if name == "run-7" or restart == 0:
                spark.createDataFrame(lines, LINES_SCHEMA).write.mode("append").parquet(table)
        if restart == 1:
            known.append((8, "h1", start))
        stream = sq.stream_table(spark, f"{scratch}/data", "log_lines", max_files_per_trigger=1)
        run(sq.start_error_alerts(stream, lambda: spark.createDataFrame(known, schema), f"{scratch}/ck",
                                  f"{scratch}/out", threshold=2))
        got = [tuple(r) for r in sq.error_alerts_result(spark, f"{scratch}/out").collect()]
        assert got == ([(7, 0)] if restart == 0 else [(7, 0), (8, 0)])


def test_alert_files_do_not_multiply_with_runs(spark, scratch):
    # Three hundred invented runs with one error each.
    lines = [line for i in range(300) for line in delivered(["09:00:00.000 [w] ERROR a.b - e"], run=f"run-{i}")]
    spark.createDataFrame(lines, LINES_SCHEMA).write.parquet(f"{scratch}/data/log_lines.parquet")
    runs_table = spark.createDataFrame([], "run_id long, host string, started_at timestamp_ntz")
    run(sq.start_error_alerts(sq.stream_table(spark, f"{scratch}/data", "log_lines"), lambda: runs_table,
                              f"{scratch}/ck", f"{scratch}/out"))
    assert len(list(Path(f"{scratch}/out/rows").rglob("*.parquet"))) <= sq.RUN_GROUPS
    assert spark.read.parquet(f"{scratch}/out/rows").where("kind = 'count'").count() == 300


def test_shard_file_ingest_loads_listed_files_once(spark, scratch, small_lines):
    listing = [("/data/logs/h1/run-1/xaa", "h1", 1, datetime.datetime(2024, 3, 1, 9, 10)),
               ("/data/logs/h1/run-1/_SUCCESS", "h1", 1, datetime.datetime(2024, 3, 1, 9, 11)),
               ("/data/logs/h1/run-1/xaa", "h1", 1, datetime.datetime(2024, 3, 1, 9, 12))]
    table = f"{scratch}/data/shard_files.parquet"
    for row in listing:
        spark.createDataFrame([row], "path string, host string, run_id long, modified_at timestamp_ntz").write.mode(
            "append").parquet(table)
    stream = sq.stream_table(spark, f"{scratch}/data", "shard_files", max_files_per_trigger=1)
    run(sq.start_shard_file_ingest(stream, lambda: small_lines, f"{scratch}/ck", f"{scratch}/out"))
    got = sq.shard_file_ingest_result(spark, f"{scratch}/out")
    assert got.count() == 6
    assert got.where(F.col("path").endswith("/xab")).count() == 0
