"""The four tasks and their variants on the small invented log."""

from __future__ import annotations

import pytest

from tests.helpers import rows
from logtally.operators.parse import parse_logs_layout
from logtally.plans import tasks

START, END = "09:00:00.000", "09:00:03.000"


def test_level_counts(small_logs):
    assert rows(tasks.level_counts(small_logs)) == [
        ("DEBUG", 1), ("ERROR", 6), ("INFO", 2), ("TRACE", 1), ("WARN", 2)]


def test_level_counts_are_ordered(small_logs):
    assert [r["level"] for r in tasks.level_counts(small_logs).collect()] == [
        "DEBUG", "ERROR", "INFO", "TRACE", "WARN"]


def test_matched_level_counts(small_logs):
    assert rows(tasks.matched_level_counts(small_logs, START, END, "[a-c]")) == [
        ("DEBUG", 1), ("ERROR", 4), ("INFO", 1), ("TRACE", 1), ("WARN", 1)]


def test_matched_level_counts_layout(small_lines):
    got = dict(rows(tasks.matched_level_counts(parse_logs_layout(small_lines), START, END, "[a-c]")))
    assert got["WARN"] == 2


def test_error_timeline(small_logs):
    assert [tuple(r) for r in tasks.error_timeline(small_logs, START, END, "[a-c]").collect()] == [
        ("09:00:00", 2), ("09:00:01", 1), ("09:00:02", 1)]


def test_busiest_error_intervals_order(small_logs):
    got = [tuple(r) for r in tasks.busiest_error_intervals(small_logs, START, END, "[bcA]").collect()]
    assert got == [("09:00:01", 2, 1), ("09:00:00", 1, 2)]


def test_longest_matched_message(small_logs, small_lines):
    assert rows(tasks.longest_matched_message(small_logs, "i")) == [
        ("DEBUG", 18), ("ERROR", 8), ("INFO", 5), ("TRACE", 4), ("WARN", 4)]
    layout = dict(rows(tasks.longest_matched_message(parse_logs_layout(small_lines), "i")))
    assert layout["INFO"] == 15 and layout["WARN"] == 10


def test_intervals_by_width(small_logs):
    got = [tuple(r)[:2] for r in tasks.error_intervals_by_width(small_logs, START, END, "[a-c]", 2).collect()]
    assert got == [("09:00:00", 3), ("09:00:02", 1)]


def test_level_counts_by_interval(small_logs):
    assert rows(tasks.level_counts_by_interval(small_logs, START, END, "[a-c]", 2)) == [
        ("09:00:00", "DEBUG", 1), ("09:00:00", "ERROR", 3), ("09:00:02", "ERROR", 1),
        ("09:00:02", "INFO", 1), ("09:00:02", "TRACE", 1), ("09:00:02", "WARN", 1)]


def test_longest_pattern_instance(small_logs):
    assert rows(tasks.longest_pattern_instance(small_logs, "[a-c]+")) == [
        ("DEBUG", 1), ("ERROR", 2), ("INFO", 2), ("TRACE", 1), ("WARN", 2)]


def test_out_of_interval_counts(small_logs):
    assert rows(tasks.out_of_interval_counts(small_logs, "09:00:00.001", "09:00:02.900")) == [
        ("ERROR", 1), ("INFO", 1)]


@pytest.mark.parametrize("start,end", [("09:00:03.000", "09:00:00.000"), ("09:00:01.000", "09:00:01.000")])
def test_empty_interval(small_logs, start, end):
    assert tasks.matched_level_counts(small_logs, start, end, ".").count() == 0
    assert tasks.error_timeline(small_logs, start, end, ".").count() == 0


@pytest.mark.parametrize("bad", ["9:00:00.000", "24:00:00.000", " 09:00:00.000", "09:00:00.5"])
def test_bad_bounds_are_rejected(small_logs, bad):
    with pytest.raises(ValueError):
        tasks.matched_level_counts(small_logs, bad, END, ".")


def test_a_bound_line_counts_nowhere(small_logs):
    inside = dict(rows(tasks.matched_level_counts(small_logs, START, END, ".")))
    outside = dict(rows(tasks.out_of_interval_counts(small_logs, START, END)))
    total = dict(rows(tasks.level_counts(small_logs)))
    on_bounds = {"INFO": 1, "ERROR": 1}
    for level, n in total.items():
        assert inside.get(level, 0) + outside.get(level, 0) + on_bounds.get(level, 0) == n


def test_matched_share(small_logs):
    got = {r["level"]: (r["total"], r["matched"]) for r in
           tasks.matched_share_by_level(small_logs, START, END, "[a-c]").collect()}
    assert got["ERROR"] == (6, 4) and got["INFO"] == (2, 1)


def test_bucket_and_length_columns(small_logs):
    from logtally.operators.aggregates import with_bucket, with_message_length
    buckets = {r["time"]: r["bucket"] for r in with_bucket(small_logs, 2).collect()}
    assert buckets["09:00:01.600"] == "09:00:00" and buckets["09:00:03.000"] == "09:00:02"
    assert {r["bucket"] for r in with_bucket(small_logs).collect()} == {
        "09:00:00", "09:00:01", "09:00:02", "09:00:03"}
    longest = small_logs.agg({"message_length": "max"}).first()[0]
    assert longest == len("ABCI-XYZ-0123456789")
    assert with_message_length(small_logs, "utf16").agg({"message_length": "max"}).first()[0] == longest
