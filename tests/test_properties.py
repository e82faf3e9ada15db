"""Laws that relate the analyses to one another, on the dirty sample tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir
from logtally import suite
from logtally.operators.parse import parse_logs, quarantine_lines
from logtally.plans import breakdowns, runs, tasks
from logtally.sources.tables import read_log_lines, read_table

START, END, PATTERN = "06:00:00.000", "18:00:00.000", "[a-c]"


@pytest.fixture(scope="module")
def odd(spark):
    lines = read_log_lines(spark, data_dir("odd"))
    return lines, parse_logs(lines)


def as_dict(df, key="level", value="n"):
    return {r[key]: r[value] for r in df.collect()}


def test_parsed_plus_quarantine_is_distinct_lines(odd):
    lines, logs = odd
    distinct = lines.select("path", "offset").distinct().count()
    assert logs.count() + quarantine_lines(lines).count() == distinct


def test_level_counts_sum_to_lines(odd):
    _, logs = odd
    assert sum(as_dict(tasks.level_counts(logs)).values()) == logs.count()


def test_matched_never_exceeds_total(odd):
    _, logs = odd
    total = as_dict(tasks.level_counts(logs))
    for level, n in as_dict(tasks.matched_level_counts(logs, START, END, PATTERN)).items():
        assert n <= total[level]


@pytest.mark.parametrize("width", [1, 7, 60, 3600])
def test_bucket_counts_sum_to_matched(odd, width):
    _, logs = odd
    matched = as_dict(tasks.matched_level_counts(logs, START, END, PATTERN)).get("ERROR", 0)
    by_width = tasks.error_intervals_by_width(logs, START, END, PATTERN, width)
    assert (by_width.agg(F.sum("n")).first()[0] or 0) == matched
    ns = [r["n"] for r in by_width.orderBy("position").collect()]
    assert ns == sorted(ns, reverse=True)
    per_level = tasks.level_counts_by_interval(logs, START, END, PATTERN, width)
    assert (per_level.where(F.col("level") == "ERROR").agg(F.sum("n")).first()[0] or 0) == matched


def test_longest_instance_within_longest_message(odd):
    _, logs = odd
    longest = as_dict(tasks.longest_matched_message(logs, "[a-c]+"), value="max_length")
    for level, n in as_dict(tasks.longest_pattern_instance(logs, "[a-c]+"), value="max_length").items():
        assert n <= longest[level]


def test_host_and_interval_breakdowns_sum_up(odd):
    _, logs = odd
    total = as_dict(tasks.level_counts(logs))
    by_host = breakdowns.level_counts_by_host(logs).groupBy("level").agg(F.sum("n").alias("n"))
    assert as_dict(by_host) == total


def test_transitions_count_pairs(spark, odd):
    _, logs = odd
    generator_runs = read_table(spark, data_dir("odd"), "generator_runs")
    known = runs.level_counts_by_run(logs, generator_runs)
    lines = known.agg(F.sum("n")).first()[0]
    run_count = known.select("run_id").distinct().count()
    pairs = runs.level_transitions(logs, generator_runs).agg(F.sum("n")).first()[0]
    assert pairs == lines - run_count


def test_sampling_is_repeatable_and_close(spark):
    folder = data_dir("sf0.01")
    a = {r["level"]: r["sampled"] for r in suite.sampled_level_shares(spark, folder, 0.1, 7).collect()}
    b = {r["level"]: r["sampled"] for r in suite.sampled_level_shares(spark, folder, 0.1, 7).collect()}
    assert a == b
    exact = as_dict(suite.level_counts(spark, folder))
    for r in suite.sampled_level_shares(spark, folder, 0.1, 7).collect():
        n = exact[r["level"]]
        assert abs(r["estimate"] - n) <= 4 * (n * 0.9 / 0.1) ** 0.5 + 10


def test_approximations_within_bounds(spark):
    folder = data_dir("sf0.01")
    logs = suite.logs(spark, folder)
    exact = {r["level"]: r["d"] for r in logs.groupBy("level").agg(F.count_distinct("message").alias("d")).collect()}
    for r in suite.approx_distinct_messages(spark, folder).collect():
        assert abs(r["distinct_estimate"] - exact[r["level"]]) <= 0.05 * exact[r["level"]]
    lengths = {}
    for r in logs.select("level", "message_length").collect():
        lengths.setdefault(r["level"], []).append(r["message_length"])
    for r in suite.approx_message_length_quantiles(spark, folder).collect():
        values = sorted(lengths[r["level"]])
        n = len(values)
        lo = sum(v < r["length"] for v in values)
        hi = sum(v <= r["length"] for v in values)
        assert lo <= r["q"] * n + 0.01 * n + 1 and hi >= r["q"] * n - 0.01 * n - 1
