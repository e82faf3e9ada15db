"""Stored parameter sets: validation and results equal to running each set on its own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir
from logtally.operators.parse import parse_logs
from logtally.plans import params, quality, tasks
from logtally.sources.tables import read_log_lines, read_table

# Invented parameter sets, one per rejection reason and some valid ones.
SETS = [
    (1, "task1", "09:00:00.000", "09:00:03.000", "[a-c]", None, None),
    (2, "task2", "09:00:00.000", "09:00:03.000", "[a-c]", "ERROR", 2),
    (3, "task3", None, None, None, None, None),
    (4, "task4", None, None, "i", None, None),
    (5, "task9", None, None, None, None, None),
    (6, "task1", None, "09:00:03.000", "[a-c]", None, None),
    (7, "task1", " 09:00:00.000", "09:00:03.000", "[a-c]", None, None),
    (8, "task2", "09:00:00.000", "09:00:03.000", "[a-c]", "ERROR", 0),
    (9, "task4", None, None, "[a-", None, None),
    (10, "task1", "09:00:03.000", "09:00:00.000", "[a-c]", None, None),
]
SCHEMA = ("param_id long, task string, start_time string, end_time string, pattern string, "
          "level string, bucket_seconds int")


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(SETS, SCHEMA)


def test_validation_reasons(table):
    got = {r["param_id"]: r["reason"] for r in quality.task_params_validation(table).collect()}
    assert got == {1: None, 2: None, 3: None, 4: None, 5: "unknown_task", 6: "missing_field",
                   7: "bad_time", 8: "bad_bucket", 9: "bad_pattern", 10: None}


def brute_force(logs, row):
    if row["task"] == "task1":
        return tasks.matched_level_counts(logs, row["start_time"], row["end_time"], row["pattern"])
    if row["task"] == "task2":
        return tasks.error_timeline(logs, row["start_time"], row["end_time"], row["pattern"], row["level"],
                                    row["bucket_seconds"])
    if row["task"] == "task3":
        return tasks.level_counts(logs)
    return tasks.longest_matched_message(logs, row["pattern"])


def expected(logs, table):
    want = []
    for row in params.valid_parameter_sets(table):
        for key, value in brute_force(logs, row).collect():
            want.append((row["param_id"], row["task"], key, value))
    return sorted(want)


def test_one_pass_equals_each_set_alone(small_logs, table):
    got = sorted(tuple(r) for r in params.run_task_parameters(small_logs, table).collect())
    assert got == expected(small_logs, table)
    assert not [r for r in got if r[0] == 10]


def test_stored_table_written_per_set(spark, scratch):
    folder = data_dir("odd")
    logs = parse_logs(read_log_lines(spark, folder))
    stored = read_table(spark, folder, "task_params")
    params.write_task_parameter_runs(logs, stored, f"{scratch}/results", f"{scratch}/rejected")
    got = sorted(tuple(r) for r in params.read_task_parameter_runs(spark, f"{scratch}/results").collect())
    assert got == expected(logs, stored)
    rejected = spark.read.parquet(f"{scratch}/rejected")
    assert rejected.where(F.col("reason").isNull()).count() == 0
    assert rejected.count() == quality.task_params_validation(stored).where(~F.col("valid")).count()
