"""Events of several lines, dated events, coverage, stale reports and analyses across hosts, against plain versions."""

from __future__ import annotations

import datetime
import glob
import random
from collections import defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from logtally import suite
from logtally.operators.parse import parse_logs, parse_logs_layout
from logtally.plans import events, hosts, quality, runs, stored, text
from tests.helpers import BASE_TIME, LINES_SCHEMA, data_dir, rows

RUNS_SCHEMA = "run_id long, host string, started_at timestamp_ntz"


@pytest.fixture(autouse=True)
def small_chunks(monkeypatch):
    """Chunks of 64 bytes, so that small files have many."""
    monkeypatch.setattr("logtally.operators.parse.OFFSET_CHUNK_BITS", 6)


def scattered_lines(seed: int, lose: float = 0.0):
    """Made-up shards with stack traces, empty lines and long lines, delivered more than once; some lines are lost."""
    rng, out = random.Random(seed), []
    for folder in range(4):
        for shard in "abc":
            offset = 0
            for i in range(rng.randrange(40)):
                value = rng.choice(["09:00:00.000 [w] INFO  a.B - started", "\tat a.B.run(B.java:7)", "", "Caused by: x é",
                                    "\t" + "y" * 200])
                if folder == 3:
                    value = "\tno event here"
                if rng.random() >= lose:
                    for late in range(rng.choice([1, 1, 2])):
                        out.append(("h", f"/logs/h/run-{folder}/xa{shard}", offset, value,
                                    BASE_TIME + datetime.timedelta(minutes=late)))
                offset += len(value.encode()) + 1
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_continuation_lines_join_their_event_across_shards(spark, scratch, seed):
    lines = scattered_lines(seed)
    want, aside, latest = [], [], {}
    for path, offset, value in sorted({row[1:4] for row in lines}):
        folder = path.rsplit("/", 1)[0]
        if value.startswith("09"):
            latest[folder] = len(want)
            want.append([path, offset, [value]])
        elif folder in latest:
            want[latest[folder]][2].append(value)
        else:
            aside.append((path, offset, "h", value))
    events.write_event_parts(spark.createDataFrame(lines, LINES_SCHEMA), f"{scratch}/parts")
    found = events.read_multiline_events(spark, f"{scratch}/parts")
    assert rows(found) == sorted(((p, o, "h", "09:00:00.000", "INFO", len(t), "\n".join(t)) for p, o, t in want), key=repr)
    assert rows(events.read_lines_without_event(spark, f"{scratch}/parts")) == sorted(aside, key=repr)
    assert any(len(t) > 5 for _, _, t in want) and aside


def test_missing_bytes_with_lost_and_overlapping_lines(spark):
    lines = scattered_lines(3, lose=0.2)
    lines += [("h", "/logs/h/run-9/xaa", offset, "z" * size, BASE_TIME) for offset, size in ((5, 300), (10, 3), (400, 0), (401, 9))]
    covered = defaultdict(set)
    number = defaultdict(set)
    for _, path, offset, value, _ in lines:
        covered[path].update(range(offset, offset + len(value.encode()) + 1))
        number[path].add(offset)
    want = []
    for path, held in covered.items():
        missing = [byte for byte in range(max(held) + 1) if byte not in held]
        gaps = sum(byte - 1 not in missing for byte in missing)
        want.append((path, len(number[path]), max(held) + 1, len(missing), gaps))
    assert rows(quality.shard_completeness_check(spark.createDataFrame(lines, LINES_SCHEMA))) == sorted(want, key=repr)


def test_dated_events_of_one_day_are_read_alone(spark, scratch):
    folder = data_dir("sf0.001")
    lines, settings = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("log_lines", "generator_runs"))
    known = settings.where("run_id % 3 > 0")
    events.write_dated_events(lines, known, f"{scratch}/events")
    everything = events.read_dated_events(spark, f"{scratch}/events")
    unknown = events.read_unknown_run_lines(spark, f"{scratch}/events")
    assert everything.count() + unknown.count() == parse_logs_layout(lines).count() and unknown.count()
    assert everything.count() + unknown.count() + events.read_unfit_lines(spark, f"{scratch}/events").count() == lines.select(
        "path", "offset").distinct().count()
    day = everything.selectExpr("CAST(min(event_time) AS DATE)").first()[0]
    one = events.read_dated_events(spark, f"{scratch}/events", day, day)
    assert one.count() == everything.where(f"CAST(event_time AS DATE) = '{day}'").count()
    read = one._jdf.queryExecution().executedPlan().toString()
    assert "day#" in read[read.index("PartitionFilters"):read.index("PushedFilters")]


def test_stale_reports_are_found_on_both_sides(spark):
    logs = spark.createDataFrame([("/d/run-1/xaa", "INFO")] * 3 + [("/d/run-1/xab", "WARN")], "path string, level string")
    kept = [("/r/run-1/q3/levels/part-0", ["INFO, 2", "INFO, 1", "WARN, 1"]), ("/r/run-1/q4/levels/part-0", ["INFO, 4", "DEBUG\t2"]),
            ("/r/run-2/levels/part-0", ["INFO, 1"]), ("/r/run-1/ranking/part-0", ["INFO, 9"]), ("/r/run-1/levels/none", ["?"])]
    files = spark.createDataFrame([(path, i, value) for path, values in kept for i, value in enumerate(values)],
                                  "path string, line_no long, value string")
    assert rows(stored.stale_level_reports(logs, files)) == sorted([
        ("/r/run-1/q4/levels/part-0", 1, "INFO", 4, 3), ("/r/run-1/q4/levels/part-0", 1, "WARN", None, 1),
        ("/r/run-1/q4/levels/part-0", 1, "DEBUG", 2, 0), ("/r/run-2/levels/part-0", 2, "INFO", 1, 0),
        ("/r/run-1/levels/none", 1, "INFO", None, 3), ("/r/run-1/levels/none", 1, "WARN", None, 1)], key=repr)


def plain_incidents(spans, least):
    """Look at every moment at which something changes, and between them."""
    moments = sorted({t for _, a, b in spans for t in (a, b)})
    points = sorted({*moments, *((a + b) / 2 for a, b in zip(moments, moments[1:]))})
    found, now = [], []
    for t in [*points, None]:
        at = {host for host, a, b in spans if t is not None and a <= t <= b}
        if len(at) >= least:
            now.append((t, at))
        elif now:
            found.append((now[0][0], now[-1][0], len(set().union(*(h for _, h in now))), max(len(h) for _, h in now)))
            now = []
    return found


@pytest.mark.parametrize("seed, least", [(1, 2), (2, 3), (3, 1), (4, 2)])
def test_incidents_equal_a_look_at_every_moment(spark, monkeypatch, seed, least):
    monkeypatch.setattr(hosts, "BLOCK_MS", 50)
    rng = random.Random(seed)
    spans = [(f"h{rng.randrange(5)}", start, start + rng.choice([0, 5, 10, 50, 130]))
             for start in (10 * rng.randrange(150) for _ in range(45))]
    found = hosts.error_incidents(spark.createDataFrame(spans, "host string, start long, end long"), least).collect()
    since = datetime.datetime(1970, 1, 1)
    got = [((r.incident_start - since) // datetime.timedelta(milliseconds=1),
            (r.incident_end - since) // datetime.timedelta(milliseconds=1), r.hosts, r.peak_hosts) for r in found]
    assert got == plain_incidents(spans, least) and len(got) > 3


def test_incidents_need_bursts_on_several_hosts(spark):
    settings = spark.createDataFrame([(1, "a", BASE_TIME), (2, "b", BASE_TIME + datetime.timedelta(seconds=70))], RUNS_SCHEMA)
    bursts = spark.createDataFrame([(1, 0, 10_000, 20), (2, 0, 5_000, 20)], "run_id long, start_ms long, end_ms long, n long")
    both = hosts.error_incidents(hosts.host_troubles(bursts, settings)).collect()
    moment = BASE_TIME + datetime.timedelta(seconds=70)
    assert [tuple(r) for r in both] == [(moment, moment, 2, 2)]
    assert not hosts.error_incidents(hosts.host_troubles(bursts, settings, 59)).collect()


def test_clock_offsets_and_drifts_are_recovered(spark):
    rng, points, start = random.Random(6), [], 1_700_000_000_000_000
    planted = {"ahead": (-3.5, 40.0), "late": (12.25, -15.0), "still": (0.5, 0.0)}
    for host, (offset, drift) in planted.items():
        for i in range(4000):
            after = i * 1_000_000
            late = 0 if i % 1999 == 0 else rng.randrange(5_000_000) * (1 + 900 * (rng.random() < 0.02))
            points.append((host, start + after, round(offset * 1e6 + drift * after / 1e6) + late))
    points.append(("single", start, 7_000_000))
    rng.shuffle(points)
    lags = spark.createDataFrame(points, "host string, at long, lag long").repartition(7)
    found = {r.host: r for r in hosts.host_clock_drift(lags).collect()}
    for host, (offset, drift) in planted.items():
        assert found[host].lines == 4000
        assert abs(found[host].base_lag_seconds - offset) < 1e-3 and abs(found[host].drift_ppm - drift) < 0.5
    assert tuple(found["single"]) == ("single", 1, 7.0, 0.0)


def test_base_line_is_the_highest_one_below():
    rng = random.Random(7)
    for _ in range(200):
        points = sorted({rng.randrange(12): rng.randrange(-9, 9) for _ in range(rng.randrange(1, 9))}.items())
        middle = Fraction(sum(x for x, _ in points), len(points))
        slopes = {Fraction(0), *(Fraction(d - b, c - a) for a, b in points for c, d in points if c > a)}
        lines = [(min(y - s * (x - middle) for x, y in points), -abs(s), s) for s in slopes]
        height, _, slope = max(lines)
        assert hosts.base_line(points, middle) == (height + slope * (points[0][0] - middle), slope)


def test_strongest_change_of_share_is_exact(spark):
    rng, lines, want = random.Random(8), [], []
    for run in range(1, 9):
        own = sorted((rng.randrange(30), rng.choice(["ERROR", "INFO", "WARN"])) for _ in range(rng.choice([1, 5, 60])))
        lines += [(f"/d/run-{run}/xaa", 32_700_000 + 1000 * second, level) for second, level in own]
        cuts = []
        for c in range(1, 31):
            a, b = [v == "ERROR" for s, v in own if s < c], [v == "ERROR" for s, v in own if s >= c]
            if a and b:
                strength = (Fraction(sum(b), len(b)) - Fraction(sum(a), len(a))) ** 2 * len(a) * len(b)
                cuts.append((-strength, c, sum(a) / len(a), sum(b) / len(b)))
        want += [(run, *min(cuts)[1:])] if cuts else []
    logs = spark.createDataFrame(lines, "path string, time_ms long, level string")
    settings = spark.createDataFrame([(run, "h", BASE_TIME) for run in range(1, 9)], RUNS_SCHEMA)
    assert rows(runs.error_share_changes(logs, settings)) == sorted(want, key=repr)


def test_word_lookup_reads_few_row_groups(spark, scratch, monkeypatch):
    monkeypatch.setattr(text, "INDEX_GROUP_BYTES", 1 << 14)
    layout = suite.layout(spark, data_dir("sf0.01"))
    text.write_word_index(layout, f"{scratch}/index")
    word = text.read_word_index(spark, f"{scratch}/index").orderBy("word").limit(5000).tail(1)[0].word
    found = text.read_word_index(spark, f"{scratch}/index", word)
    # A space on both sides, so that the word is found whole.
    held = layout.selectExpr("path", "offset", "concat(' ', replace(message, '\t', ' '), ' ') AS m").where(
        f"contains(m, concat(' ', '{word.replace(chr(92), chr(92) * 2).replace(chr(39), chr(92) + chr(39))}', ' '))")
    assert rows(found.select("path", "offset")) == rows(held.select("path", "offset")) and found.count()
    groups = [pq.ParquetFile(file).metadata.row_group(i).column(0).statistics
              for file in glob.glob(f"{scratch}/index/*.parquet") for i in range(pq.ParquetFile(file).num_row_groups)]
    hit = sum(s.min <= word <= s.max for s in groups if s)
    assert len(groups) > 10 and hit <= 2


def test_new_tables_of_an_empty_log(spark, scratch):
    lines = spark.createDataFrame([], LINES_SCHEMA)
    settings = spark.createDataFrame([], RUNS_SCHEMA)
    events.write_event_parts(lines, f"{scratch}/parts")
    events.write_dated_events(lines, settings, f"{scratch}/dated")
    typed = parse_logs(lines, first_ingested=True)
    for result in (events.read_multiline_events(spark, f"{scratch}/parts"), events.read_dated_events(spark, f"{scratch}/dated"),
                   quality.shard_completeness_check(lines), runs.error_share_changes(typed, settings),
                   hosts.host_clock_drift(hosts.delivery_lags(typed, settings))):
        assert result.count() == 0
