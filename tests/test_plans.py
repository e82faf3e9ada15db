"""Physical plans: no Python in the hot path, pruned scans, partial aggregation, group limits."""

from __future__ import annotations

from tests.helpers import BASE_TIME, data_dir, rows
from logtally import suite
from logtally.plans import tasks
from logtally.plans.runs import run_catalog

START, END = "06:00:00.000", "18:00:00.000"


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_task_plans(spark):
    folder = data_dir("sf0.001")
    logs = suite.logs(spark, folder)
    for df in (tasks.level_counts(logs), tasks.matched_level_counts(logs, START, END, "[a-c]"),
               tasks.busiest_error_intervals(logs, START, END, "[a-c]"), tasks.longest_matched_message(logs, "i"),
               suite.level_transitions(spark, folder), suite.error_bursts(spark, folder),
               suite.top_message_words(spark, folder), suite.run_symbol_range_check(spark, folder)):
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_scan_reads_only_needed_columns(spark):
    text = plan(tasks.level_counts(suite.logs(spark, data_dir("sf0.001"))))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "ingested_at" not in scan
    assert "ReadSchema: struct<path:string,offset:bigint,value:string>" in scan


def test_aggregation_is_partial_before_the_exchange(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(tasks.level_counts(suite.logs(spark, data_dir("sf0.001"))))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "partial_count" in text


def test_topk_per_group_limits_before_the_exchange(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(suite.longest_messages_topk(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text


def test_layout_words_compute_only_the_message(spark):
    text = plan(suite.top_message_words(spark, data_dir("sf0.001")))
    assert text.count("regexp_extract") <= 2


def test_filters_run_before_the_dedup_exchange(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        lines = plan(suite.busiest_error_intervals(spark, data_dir("sf0.001"))).splitlines()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    dedup = min(i for i, line in enumerate(lines) if "Exchange hashpartitioning(path" in line)
    assert any("Filter" in line and "[a-c]" in line for line in lines[dedup:])


def test_bursts_take_few_exchanges(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(suite.error_bursts(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Exchange hashpartitioning") <= 4
    assert text.count("FileScan parquet") == 2


def test_run_catalog_sorts_its_lines_once(spark, small_lines):
    runs = spark.createDataFrame([(1, "h1", BASE_TIME)], "run_id long, host string, started_at timestamp_ntz")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        catalog = run_catalog(small_lines.union(small_lines), runs)
        summing = plan(catalog).split("partial_min_by", 1)[1]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert summing.count(" Sort [") == 1
    assert rows(catalog) == [(1, "h1", BASE_TIME, 12, 12, 6, "09:00:00.000", "09:00:03.000")]
