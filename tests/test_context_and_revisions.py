"""Lines around hits, recurring stack traces, late growth of daily counts and refreshed result files."""

from __future__ import annotations

import datetime
import random

import pytest

from logtally import suite
from logtally.operators.parse import parse_logs
from logtally.plans import events, runs, stored
from tests.helpers import BASE_TIME, LINES_SCHEMA, data_dir, delivered, rows

HIT, OTHER = "09:00:00.000 [w] ERROR a.B - abc", "09:00:00.000 [w] INFO  a.B - abc"
ALL_DAY = ("00:00:00.000", "23:59:59.999", "a")
RUNS_SCHEMA = "run_id long, host string, started_at timestamp_ntz"


@pytest.mark.parametrize("context", [0, 1, 3, 9])
def test_context_goes_on_across_pieces_and_shards(spark, monkeypatch, context):
    monkeypatch.setattr(events, "PIECE_LINES", 4)
    rng, lines, want = random.Random(context), [], []
    for run in range(1, 4):
        values = [rng.choices([HIT, OTHER, "", "\tat x"], [1, 9, 3, 3])[0] for _ in range(90)]
        own = delivered(values, run=f"run-{run}", shard_size=7)
        lines += own + own[::5]
        block, last = 0, None
        for i, value in enumerate(values):
            if HIT in values[max(0, i - context):i + context + 1]:
                block += last != i - 1 or last is None
                last = i
                want.append((own[i][1], own[i][2], value, value == HIT, block))
    rng.shuffle(lines)
    found = events.error_context_lines(spark.createDataFrame(lines, LINES_SCHEMA), *ALL_DAY, context=context)
    assert rows(found) == sorted(want, key=repr) and want


def test_context_must_not_be_negative(small_lines):
    with pytest.raises(ValueError, match="context"):
        events.error_context_lines(small_lines, *ALL_DAY, context=-1)


def test_traces_that_differ_in_numbers_are_one(spark, scratch):
    trace = ["\tat a.B(B.java:{})", "Caused by: x{}y"]
    lines = delivered([OTHER, *(t.format(17) for t in trace), OTHER, "", "\t", OTHER, *(t.format(4) for t in trace)], "h1")
    lines += delivered([trace[0], OTHER, trace[0].format(5), "9:00 broken", trace[1].format(123)], "h2", "run-2")
    lines += delivered([HIT, "\tat é"], "h2", "run-3")
    events.write_event_parts(spark.createDataFrame(lines + lines[:4], LINES_SCHEMA), f"{scratch}/parts")
    first = [row for row in lines if row[0] == "h1"][0]
    assert rows(events.stack_trace_groups(spark, f"{scratch}/parts")) == sorted([
        ("\tat a.B(B.java:#)\nCaused by: x#y", 3, 2, first[1], 0),
        ("\tat é", 1, 1, "/data/logs/h2/run-3/xaa", 0)], key=repr)


def test_late_lines_revise_the_counts_of_their_day(spark):
    day = datetime.timedelta(days=1)
    lines = [("h", "/d/run-1/xaa", i, OTHER, BASE_TIME + late * day) for i, late in enumerate([0, 0, 3, 1, 3, -1])]
    again = [(*line[:4], line[4] + day) for line in lines]
    settings = spark.createDataFrame([(1, "h", BASE_TIME.replace(hour=8))], RUNS_SCHEMA)
    logs = parse_logs(spark.createDataFrame(lines + again, LINES_SCHEMA), first_ingested=True)
    date = BASE_TIME.date()
    assert [tuple(r) for r in runs.daily_count_revisions(logs, settings).collect()] == [
        (date, "INFO", date - day, 1, 1), (date, "INFO", date, 2, 3), (date, "INFO", date + day, 1, 4),
        (date, "INFO", date + 3 * day, 2, 6)]


def test_last_revision_is_the_daily_count(spark):
    last = {(r.day, r.level): r.n for r in suite.daily_count_revisions(spark, data_dir("sf0.001")).collect()}
    assert last == {(r.day, r.level): r.n for r in suite.daily_level_counts(spark, data_dir("sf0.001")).collect()}


def test_stale_reports_are_written_anew_and_others_kept(spark, scratch):
    logs = spark.createDataFrame([("/d/run-1/xaa", "INFO")] * 3 + [("/d/run-1/xab", "DEBUG")], "path string, level string")
    kept = {"/r/run-1/levels/old": ["INFO, 2", "WARN, 1", "", "?"], "/r/run-1/levels/right": ["", "INFO\t3", "DEBUG 1"],
            "/r/run-2/levels/gone": ["INFO, 1"], "/r/run-1/timeline/a b%": ["09:00:00\t7\r", "", ""]}

    def table(files):
        return spark.createDataFrame([(path, i, value) for path, values in files.items() for i, value in enumerate(values, 1)],
                                     "path string, line_no long, value string")

    refreshed = stored.refreshed_level_reports(logs, table(kept))
    want = rows(table(kept | {"/r/run-1/levels/old": ["DEBUG, 1", "INFO, 3"]}))
    assert rows(refreshed) == want
    stored.write_result_files(refreshed, f"{scratch}/files")
    written = stored.read_result_files(spark, f"{scratch}/files")
    assert rows(written) == want
    assert rows(stored.refreshed_level_reports(logs, written)) == want


def test_refreshed_files_refuse_an_existing_folder(spark, scratch):
    with pytest.raises(FileExistsError):
        suite.refreshed_level_reports(spark, data_dir("sf0.001"), scratch)
