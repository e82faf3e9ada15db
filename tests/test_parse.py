"""The line parser: tokens, malformed lines, deduplication and the layout mode."""

from __future__ import annotations

import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import LINES_SCHEMA, delivered, rows
from logtally.operators.parse import parse_logs, parse_logs_layout, quarantine_lines

# Invented edge-case lines for the parser.
EDGE = [
    "09:00:04.000 [w-1] ERROR app.Db - abc  ",
    "09:00:04.000 [w-1] ERROR app.Db - ",
    "09:00:04.000 [w-1] INFO  - no logger",
    "09:00:04.000 [pool 1] ERROR app.Db - x",
    "09:00:04.000 [w-1] error app.Db - lower",
    "09:00:04.4 [w-1] ERROR app.Db - short",
    "9:00:04.000 [w-1] ERROR app.Db - onedigit",
    "24:00:00.000 [w-1] ERROR app.Db - midnight",
    "",
    "two tokens",
    "\tat app.Db.run(Db.java:1)",
    "Caused by: boom",
    "09:00:04.000 [w-1] INFO  app.Io - i\U0001F600",
    "09:00:04.000 [w-1] WARN  app.Io - cr\r",
    "09:00:04.000 [w-1] WARN  app.Io - tab\there",
    "   ",
]


@pytest.fixture(scope="module")
def edge_lines(spark):
    return spark.createDataFrame(delivered(EDGE, shard_size=100), LINES_SCHEMA)


def by_offset(df):
    return {r["offset"]: r for r in df.collect()}


def test_small_log_tokens(small_logs):
    got = rows(small_logs.select("time", "level", "message"))
    assert len(got) == 12
    assert ("09:00:01.200", "WARN", "miss") in got
    assert ("09:00:02.100", "ERROR", 'q,"a"\\z') in got
    assert ("09:00:02.500", "INFO", "basic") in got


def test_small_log_time_ms(small_logs):
    got = {r["time"]: r["time_ms"] for r in small_logs.collect()}
    assert got["09:00:00.999"] == 9 * 3_600_000 + 999
    assert got["09:00:03.000"] == 9 * 3_600_000 + 3_000


def test_edge_fields(edge_lines):
    parsed = parse_logs(edge_lines).collect()
    msgs = {(r["level"], r["message"]) for r in parsed}
    assert ("ERROR", "abc") in msgs
    assert ("ERROR", "-") in msgs
    assert ("INFO", "logger") in msgs
    assert ("1]", "x") in msgs
    assert ("error", "lower") in msgs
    assert ("WARN", "cr\r") in msgs
    assert ("WARN", "tab\there") in msgs
    lengths = {r["message"]: r["message_length"] for r in parsed}
    assert lengths["i\U0001F600"] == 2
    assert lengths["cr\r"] == 3
    assert len(parsed) == 8


def test_edge_reasons(edge_lines):
    reasons = sorted(r["reason"] for r in quarantine_lines(edge_lines).collect())
    assert reasons == ["bad_time"] * 4 + ["empty"] * 2 + ["too_few_tokens"] * 2


def test_quarantine_keeps_value(edge_lines):
    values = {r["value"] for r in quarantine_lines(edge_lines).collect()}
    assert "   " in values and "" in values and "Caused by: boom" in values


def test_parsed_plus_quarantined_is_every_line(edge_lines):
    assert parse_logs(edge_lines).count() + quarantine_lines(edge_lines).count() == len(EDGE)


def test_repeated_deliveries_count_once(spark):
    base = delivered(["09:00:00.000 [w] INFO  a.b - m"])
    later = [(h, p, o, v, t + datetime.timedelta(hours=2)) for h, p, o, v, t in base]
    lines = spark.createDataFrame(base + later + base, LINES_SCHEMA)
    assert parse_logs(lines).count() == 1
    first = parse_logs(lines, first_ingested=True).first()["ingested_at"]
    assert first == base[0][4]


def test_keep_mode_marks_malformed(edge_lines):
    kept = parse_logs(edge_lines, on_malformed="keep")
    assert kept.count() == len(EDGE)
    bad = kept.where(F.col("reason").isNotNull())
    assert bad.where(F.col("level").isNotNull()).count() == 0


def test_fail_mode_raises(edge_lines, small_lines):
    with pytest.raises(PySparkException):
        parse_logs(edge_lines, on_malformed="fail").select("level").collect()
    assert parse_logs(small_lines, on_malformed="fail").select("level").count() == 12


def test_unknown_mode_is_rejected(edge_lines):
    with pytest.raises(ValueError):
        parse_logs(edge_lines, on_malformed="skip")


def test_layout_mode(edge_lines, small_lines):
    layout = {(r["thread"], r["level"], r["logger"], r["message"])
              for r in parse_logs_layout(edge_lines).collect()}
    assert ("pool 1", "ERROR", "app.Db", "x") in layout
    assert ("w-1", "INFO", None, "no logger") in layout
    assert ("w-1", "ERROR", "app.Db", "") in layout
    assert ("w-1", "WARN", "app.Io", "cr\r") in layout
    small = {r["message"]: r["level"] for r in parse_logs_layout(small_lines).collect()}
    assert small["cache miss"] == "WARN" and small["left - basic"] == "INFO"
