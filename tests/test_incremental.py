"""Incremental jobs: stops midway, redeliveries and repeated batches."""

from __future__ import annotations

import datetime

import pytest

from tests.helpers import LINES_SCHEMA, SMALL_LOG, delivered, rows
from logtally.operators.parse import parse_logs
from logtally.plans import incremental, tasks


@pytest.fixture()
def lines(spark):
    base = delivered(SMALL_LOG + ["", "a b"])
    again = [(h, p, o, v, t + datetime.timedelta(hours=3)) for h, p, o, v, t in base[:5]]
    return spark.createDataFrame(base + again, LINES_SCHEMA)


def test_totals_after_runs_equal_level_counts(spark, scratch, lines):
    for cutoff in incremental.ingest_cutoffs(lines, 4):
        incremental.incremental_level_counts_run(lines, scratch, cutoff)
    assert rows(incremental.incremental_level_totals(spark, scratch)) == rows(tasks.level_counts(parse_logs(lines)))


def test_a_stopped_run_is_redone_without_double_counting(spark, scratch, lines, monkeypatch):
    cutoffs = incremental.ingest_cutoffs(lines, 3)
    incremental.incremental_level_counts_run(lines, scratch, cutoffs[0])

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before commit")
    monkeypatch.setattr(incremental, "commit", stop)
    with pytest.raises(RuntimeError):
        incremental.incremental_level_counts_run(lines, scratch, cutoffs[1])
    monkeypatch.undo()
    for cutoff in cutoffs[1:]:
        incremental.incremental_level_counts_run(lines, scratch, cutoff)
    assert rows(incremental.incremental_level_totals(spark, scratch)) == rows(tasks.level_counts(parse_logs(lines)))


def test_summary_upsert_is_idempotent(spark, scratch, lines):
    first, second = lines.limit(7), lines.subtract(lines.limit(7))
    for batch in (first, first, second, first):
        incremental.level_summary_upsert_batch(batch, scratch)
    want = rows(parse_logs(lines).groupBy("path", "host", "level").count())
    assert rows(incremental.level_summary(spark, scratch)) == want


def test_a_batch_reads_only_the_state_of_its_own_runs(spark, scratch):
    # Invented lines of three runs; the second batch has lines of run 2 only.
    batches = [spark.createDataFrame([line for run in runs for line in delivered(SMALL_LOG, run=f"run-{run}")],
                                     LINES_SCHEMA) for runs in ((1, 2, 3), (2,))]
    incremental.level_summary_upsert_batch(batches[0], scratch)
    known = incremental.counted_lines(spark, scratch, batches[1])
    assert {"run-2"} == {row["path"].split("/")[-2] for row in known.select("path").distinct().collect()}
    assert "dynamicpruning" in known._jdf.queryExecution().executedPlan().toString()
