"""File outputs: exact bytes, one ordered file, refusal to overwrite, CSV and shards."""

from __future__ import annotations

import csv
import io
import os

import pytest
from pyspark.errors import PySparkException

from tests.helpers import LINES_SCHEMA, delivered
from logtally.operators.parse import parse_logs
from logtally.plans import jobs, tasks
from logtally.sinks.text import read_text_lines, write_csv, write_report
from logtally.sources.counts import read_counts
from logtally.sources.lines import read_lines


def part_files(folder):
    return sorted(f for f in os.listdir(folder) if f.startswith("part-"))


def test_level_report_bytes(small_lines, scratch):
    jobs.report_level_counts(small_lines, f"{scratch}/levels", f"{scratch}/bad")
    files = part_files(f"{scratch}/levels")
    assert len(files) == 1
    text = open(f"{scratch}/levels/{files[0]}", encoding="utf-8").read()
    assert text == "DEBUG, 1\nERROR, 6\nINFO, 2\nTRACE, 1\nWARN, 2\n"


def test_report_refuses_existing_path(small_logs, scratch):
    result = tasks.level_counts(small_logs)
    write_report(result, f"{scratch}/r", order_by=["level"])
    with pytest.raises(PySparkException):
        write_report(result, f"{scratch}/r", order_by=["level"])


def test_busiest_job_keeps_timeline_and_ranks(small_logs, scratch, spark):
    ranked = jobs.report_busiest_error_intervals(small_logs, f"{scratch}/tl", f"{scratch}/rank",
                                                 "09:00:00.000", "09:00:03.000", "[bcA]")
    assert [tuple(r) for r in ranked.collect()] == [("09:00:01", 2, 1), ("09:00:00", 1, 2)]
    timeline = open(f"{scratch}/tl/" + part_files(f"{scratch}/tl")[0]).read()
    assert timeline == "09:00:00\t1\n09:00:01\t2\n"
    ranking = open(f"{scratch}/rank/" + part_files(f"{scratch}/rank")[0]).read()
    assert ranking == "09:00:01, 2\n09:00:00, 1\n"


def test_stored_counts_round_trip(small_logs, scratch, spark):
    timeline = tasks.error_timeline(small_logs, "09:00:00.000", "09:00:03.000", "[a-c]")
    write_report(timeline, f"{scratch}/tsv", sep="\t", order_by=["bucket"])
    back = sorted(tuple(r) for r in read_counts(spark, f"{scratch}/tsv").collect())
    assert back == sorted(tuple(r) for r in timeline.collect())


def test_csv_export_quotes_and_round_trips(spark, scratch):
    # Invented levels that a CSV reader would split or misread unless quoted.
    df = spark.createDataFrame([("a,b", 1), ('q"x', 2), ("cr\r", 3), ("", 4), ("plain", 5)],
                               "level string, n long")
    write_csv(df, f"{scratch}/csv", order_by=["level"])
    text = open(f"{scratch}/csv/" + part_files(f"{scratch}/csv")[0], newline="").read()
    assert text.startswith("level,n\n")
    assert '"a,b",1\n' in text and '"q""x",2\n' in text and '"cr\r",3\n' in text and "\n,4\n" in text
    parsed = list(csv.reader(io.StringIO(text, newline="")))
    assert sorted((r[0], int(r[1])) for r in parsed[1:]) == sorted(tuple(r) for r in df.collect())


def test_report_lines_keep_carriage_returns(spark, scratch):
    df = spark.createDataFrame([("x\r", 1), ("y", 2)], "level string, n long")
    write_report(df, f"{scratch}/r", order_by=["level"])
    got = [(r["line_no"], r["line"]) for r in read_text_lines(spark, f"{scratch}/r").orderBy("line_no").collect()]
    assert got == [(1, "x\r, 1"), (2, "y, 2")]


def test_reshard_keeps_every_line(spark, scratch):
    values = [f"09:00:{i % 60:02d}.000 [w] INFO  a.b - m{i}" for i in range(23)] + ["", "  "]
    lines = spark.createDataFrame(delivered(values, shard_size=13), LINES_SCHEMA).select("path", "offset", "value")
    out = jobs.reshard(lines, f"{scratch}/shards", max_lines=5)
    got = out.collect()
    assert len(got) == len(values)
    assert sorted(r["value"] for r in got) == sorted(values)
    per_file = {}
    for r in got:
        per_file[r["file"]] = per_file.get(r["file"], 0) + 1
    assert max(per_file.values()) <= 5 and min(per_file.values()) >= 1
    written = sorted(v for r in spark.read.text(f"{scratch}/shards").collect() for v in [r["value"]])
    assert written == sorted(values)


def test_read_lines_skips_marker_files(spark, scratch):
    os.makedirs(f"{scratch}/logs")
    with open(f"{scratch}/logs/xaa", "w") as f:
        f.write("09:00:00.000 [w] INFO  a.b - one\n09:00:01.000 [w] WARN  a.b - two\n")
    for hidden in ("_SUCCESS", ".xaa.crc"):
        with open(f"{scratch}/logs/{hidden}", "w") as f:
            f.write("09:00:00.000 [w] INFO  a.b - hidden\n")
    parsed = parse_logs(read_lines(spark, f"{scratch}/logs"), dedup_key=None)
    assert sorted(r["message"] for r in parsed.collect()) == ["one", "two"]


def test_log_tables_split_typed_and_quarantine(spark, scratch):
    lines = spark.createDataFrame(delivered(["09:00:00.000 [w] INFO  a.b - ok", "", "bad line"]), LINES_SCHEMA)
    jobs.write_log_tables(lines.union(lines), f"{scratch}/tables")
    assert jobs.read_typed_logs(spark, f"{scratch}/tables").count() == 1
    assert sorted(r["reason"] for r in jobs.read_quarantine(spark, f"{scratch}/tables").collect()) == [
        "empty", "too_few_tokens"]
