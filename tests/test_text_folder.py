"""Reports over a folder of text logs, and the edge cases of stored files, streams and parameters."""

from __future__ import annotations

import os

import pytest

from logtally import suite
from logtally.functions.columns import time_to_ms
from logtally.plans import jobs
from logtally.sources.counts import parse_counts
from logtally.streaming.epochs import read_epochs, write_epoch
from pyspark.sql import functions as F
from tests.helpers import LINES_SCHEMA, SMALL_LOG


@pytest.fixture()
def text_folder(scratch):
    """Two shards; equal lines in one file, a carriage return and malformed lines are made up for the test."""
    os.makedirs(f"{scratch}/logs/run")
    with open(f"{scratch}/logs/run/xaa", "w", newline="") as file:
        file.write("\n".join([*SMALL_LOG[:6], SMALL_LOG[1], "", "no event"]) + "\n")
    with open(f"{scratch}/logs/run/xab", "w", newline="") as file:
        file.write("\n".join([SMALL_LOG[6] + "\r", *SMALL_LOG[7:]]) + "\n")
    with open(f"{scratch}/logs/run/_SUCCESS", "w") as file:
        file.write(SMALL_LOG[0])
    return f"{scratch}/logs"


def test_reports_go_to_the_chosen_path(spark, text_folder, scratch):
    rows = suite.text_folder_task_reports(spark, text_folder, f"{scratch}/out").collect()
    lines = [r.line for r in rows if r.task == "task3"]
    assert lines == ["DEBUG, 1", "ERROR, 7", "INFO, 2", "TRACE, 1", "WARN, 2"]
    part, = [f for f in os.listdir(f"{scratch}/out/task3") if f.startswith("part-")]
    with open(f"{scratch}/out/task3/{part}", newline="") as file:
        assert file.read() == "".join(line + "\n" for line in lines)
    assert [r.line for r in rows if r.task == "task2"][0] == "09:00:00, 3"
    with pytest.raises(FileExistsError):
        suite.text_folder_task_reports(spark, text_folder, f"{scratch}/out")


def test_report_shuffles_no_text(spark, small_lines):
    rows = jobs.summary_rows(small_lines, F.col("message").rlike("z"), False)
    text = rows._jdf.queryExecution().executedPlan().toString()
    below = text[text.index("Exchange"):].splitlines()
    assert "functions=" in below[1] and "message#" not in below[1] and "value#" not in below[1]
    assert any("RLIKE" in line for line in below)


def test_unfinished_attempt_is_not_read(spark, scratch):
    spark.range(1).write.parquet(f"{scratch}/rows/epoch=0/attempt=a0")
    write_epoch(spark.range(5), scratch, 0)
    write_epoch(spark.range(5), scratch, 0)
    assert read_epochs(spark, scratch, "id long").count() == 5


def test_line_breaks_are_not_part_of_times_and_counts(spark):
    rows = spark.createDataFrame([("08:00:00.000",), ("08:00:00.000\n",)], "t string")
    assert [r[0] for r in rows.select(time_to_ms(F.col("t"))).collect()] == [28_800_000, None]
    stored = spark.createDataFrame([("p", 1, "k\t12"), ("p", 2, "k\t12\r")], "path string, line_no int, value string")
    assert [r.n for r in parse_counts(stored).collect()] == [12]


def test_empty_table_and_long_paths(spark, scratch):
    empty = spark.createDataFrame([], LINES_SCHEMA)
    jobs.write_log_tables(empty, f"{scratch}/typed")
    assert jobs.read_typed_logs(spark, f"{scratch}/typed").count() == 0
    long = spark.createDataFrame([("h", "/logs/" + "x" * 300, 0, "line", None)], LINES_SCHEMA)
    assert jobs.reshard(long, f"{scratch}/shards").count() == 1
    assert jobs.reshard(empty, f"{scratch}/none").count() == 0


def test_all_tasks_read_the_text_once(small_lines):
    summary = jobs.task_summary(small_lines, "00:00:00.000", "23:59:59.999", "[a-c]", "i")
    plan = summary._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") + plan.count("LocalRelation") == 1


def test_many_shards_share_a_folder(spark, scratch):
    lines = spark.range(5000).selectExpr("concat('/l/x', id % 7) AS path", "id AS offset", "concat('line ', id) AS value")
    found = jobs.reshard(lines.repartition(5), f"{scratch}/shards", max_lines=3)
    files = {row.file.removeprefix("file:"): row.values for row in found.groupBy("file").agg(
        F.collect_set("value").alias("values")).collect()}
    assert found.count() == 5000 and len({os.path.dirname(file) for file in files}) <= 8 < len(files) / 100
    for path, values in list(files.items())[:200]:
        with open(path) as file:
            written = file.read().splitlines()
        assert set(written) == set(values) and 0 < len(written) <= 3


def test_timeline_goes_to_the_chosen_path(spark, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lines = suite.timeline_tsv_lines(spark, folder, output=f"{scratch}/timeline").collect()
    part, = [f for f in os.listdir(f"{scratch}/timeline") if f.startswith("part-")]
    with open(f"{scratch}/timeline/{part}") as file:
        assert file.read() == "".join(f"{row.line}\n" for row in lines)
    with pytest.raises(Exception, match="(?i)exist"):
        suite.timeline_tsv_lines(spark, folder, output=f"{scratch}/timeline")
