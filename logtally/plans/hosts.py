"""Analyses across hosts: errors that several have at once, and how far each clock is off.

Times are whole milliseconds or microseconds since 1970, so that they compare exactly.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.columns import ntz_literal
from logtally.operators.runs import attach_runs, event_time
from logtally.operators.sequences import join_close_spans
from logtally.plans import defaults as D

# Times are swept in blocks of this many milliseconds.
BLOCK_MS = 600_000


def _epoch() -> Column:
    return ntz_literal(datetime.datetime(1970, 1, 1))


def host_troubles(bursts: DataFrame, runs: DataFrame, linger_seconds: int = D.LINGER_SECONDS) -> DataFrame:
    """From each burst's start until ``linger_seconds`` after its end: ``(host, start, end)`` in milliseconds."""
    started = F.timestamp_diff("MILLISECOND", _epoch(), F.col("started_at"))
    return (bursts.join(runs.select("run_id", "host", "started_at"), "run_id")
            .select("host", (started + F.col("start_ms")).alias("start"),
                    (started + F.col("end_ms") + 1000 * linger_seconds).alias("end")))


def _in_blocks(spans: DataFrame) -> DataFrame:
    """Cut spans at block borders; the moment of a border belongs to the blocks on both sides."""
    block = F.explode(F.sequence(F.floor(F.col("start") / BLOCK_MS), F.floor(F.col("end") / BLOCK_MS)))
    return spans.withColumn("block", block).withColumns({
        "start": F.greatest("start", F.col("block") * BLOCK_MS),
        "end": F.least("end", (F.col("block") + 1) * BLOCK_MS)})


def error_incidents(troubles: DataFrame, min_hosts: int = D.INCIDENT_HOSTS) -> DataFrame:
    """Unbroken stretches of time in which at least ``min_hosts`` hosts are in trouble at every moment.

    ``troubles`` are spans ``(host, start, end)`` that hold both ends. Returns
    ``(incident_start, incident_end, hosts, peak_hosts)``. Each block of time is swept
    by itself; only stretches that reach a border, at most two of a block, are then joined.
    """
    by_host = _in_blocks(troubles)
    w = Window.partitionBy("host", "block").orderBy("start", "end")
    covered = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    fresh = by_host.withColumn("fresh", F.when(F.col("start") <= covered, 0).otherwise(1))
    merged = (fresh.withColumn("span", F.sum("fresh").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("host", "block", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
              .drop("span").checkpoint())

    # At one moment, hosts that come into trouble count before others leave it.
    changes = merged.select("block", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(-1).alias("order")), F.struct(F.col("end").alias("at"), F.lit(1).alias("order")))))
    sweep = Window.partitionBy("block").orderBy("at", "order").rowsBetween(Window.unboundedPreceding, 0)
    level = changes.withColumn("level", -F.sum("order").over(sweep))
    opens = (F.col("order") == -1) & (F.col("level") == min_hosts)
    stretch = F.count(F.when(opens, 1)).over(sweep)
    closes = (F.col("order") == 1) & (F.col("level") == min_hosts - 1)
    stretches = (level.withColumns({"stretch": stretch, "closes": closes})
                 .where((F.col("level") >= min_hosts) | F.col("closes"))
                 .groupBy("block", "stretch").agg(F.min("at").alias("start"), F.max("at").alias("end"),
                                                  F.max("level").alias("n")))
    at_border = (F.col("start") == F.col("block") * BLOCK_MS) | (F.col("end") == (F.col("block") + 1) * BLOCK_MS)
    inner = stretches.where(~at_border).select("start", "end")
    joined = join_close_spans(stretches.where(at_border).select("start", "end", "n", F.lit(0).alias("all")), ["all"], 0)
    incidents = inner.unionByName(joined.select("start", "end"))

    pieces = _in_blocks(incidents.select("start", "end", F.struct("start", "end").alias("incident")))
    hosts = (pieces.join(merged.select("host", "block", F.col("start").alias("from"), F.col("end").alias("to")), "block")
             .where((F.col("from") <= F.col("end")) & (F.col("to") >= F.col("start")))
             .groupBy("incident").agg(F.count_distinct("host").alias("hosts")))
    peaks = (pieces.join(stretches.select("block", F.col("start").alias("from"), F.col("end").alias("to"), "n"), "block")
             .where((F.col("from") <= F.col("end")) & (F.col("to") >= F.col("start")))
             .groupBy("incident").agg(F.max("n").cast("long").alias("peak_hosts")))
    return hosts.join(peaks, "incident").select(
        _moment("incident.start").alias("incident_start"), _moment("incident.end").alias("incident_end"), "hosts",
        "peak_hosts").orderBy("incident_start")


def _moment(ms: str) -> Column:
    return F.timestamp_add("MILLISECOND", F.col(ms), _epoch())


def delivery_lags(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Each line's event time and delivery lag in microseconds: ``(host, at, lag)``; ``logs`` carries ``ingested_at``."""
    rows = attach_runs(logs.select("path", "host", "time_ms", "ingested_at"), runs)
    written = event_time(F.col("time_ms"), F.col("started_at"))
    return rows.select("host", F.timestamp_diff("MICROSECOND", _epoch(), written).alias("at"),
                       F.timestamp_diff("MICROSECOND", written, F.col("ingested_at")).alias("lag"))


def lower_points(at: np.ndarray, lag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The points that a line below all of them can touch, and perhaps a few more, in order of time.

    A point clearly above the line between its neighbours can't be one; leaving out all
    such points at once, again and again, takes few passes.
    """
    order = np.lexsort((lag, at))
    at, lag = at[order], lag[order]
    first = np.append(True, at[1:] != at[:-1])
    at, lag = at[first], lag[first]
    while len(at) > 2:
        x, y = (at - at[0]).astype(float), (lag - lag.min()).astype(float)
        left, right = (y[1:-1] - y[:-2]) * (x[2:] - x[1:-1]), (y[2:] - y[1:-1]) * (x[1:-1] - x[:-2])
        above = left - right > 1e-9 * (np.abs(left) + np.abs(right))
        if not above.any():
            break
        kept = np.concatenate([[True], ~above, [True]])
        at, lag = at[kept], lag[kept]
    return at, lag


def base_line(points: list[tuple[int, int]], middle: Fraction) -> tuple[Fraction, Fraction]:
    """Height at the first point and slope of the line below all points that is highest at ``middle``.

    Points are ``(at, lag)`` in order of time. Of several such lines, the one with the slope nearest 0.
    """
    hull: list[tuple[int, int]] = []
    for x, y in points:
        while len(hull) > 1 and ((hull[-1][1] - hull[-2][1]) * (x - hull[-1][0])
                                 >= (y - hull[-1][1]) * (hull[-1][0] - hull[-2][0])):
            hull.pop()
        hull.append((x, y))
    edges = [(a, Fraction(b[1] - a[1], b[0] - a[0])) for a, b in zip(hull, hull[1:]) if a[0] <= middle <= b[0]]
    if not edges:
        return Fraction(hull[0][1]), Fraction(0)
    touched, slope = min(edges, key=lambda edge: abs(edge[1]))
    if len(edges) == 2 and edges[0][1] < 0 < edges[1][1]:
        touched, slope = edges[1][0], Fraction(0)
    return touched[1] + slope * (points[0][0] - touched[0]), slope


def host_clock_drift(lags: DataFrame) -> DataFrame:
    """Per host, the line under its delivery lags: ``(host, lines, base_lag_seconds, drift_ppm)``.

    Late deliveries only lift single points, so the highest line below all points
    shows how far the clock is off and how it drifts. Each task passes on the lowest
    points of its lines; one task per host joins these few.
    """
    def lowest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, tuple[int, int, np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for host, own in batch.groupby("host"):
                lines, total, at, lag = held.get(host, (0, 0, np.empty(0, np.int64), np.empty(0, np.int64)))
                new = own["at"].to_numpy(), own["lag"].to_numpy()
                held[host] = (lines + len(own), total + sum(new[0].tolist()),
                              *lower_points(np.append(at, new[0]), np.append(lag, new[1])))
        for host, (lines, total, at, lag) in held.items():
            yield pd.DataFrame({"host": host, "at": at, "lag": lag,
                                "lines": [lines] + [0] * (len(at) - 1), "total": [str(total)] + ["0"] * (len(at) - 1)})

    def fit(points: pd.DataFrame) -> pd.DataFrame:
        lines = int(points["lines"].sum())
        at, lag = lower_points(points["at"].to_numpy(), points["lag"].to_numpy())
        height, slope = base_line(list(zip(at.tolist(), lag.tolist())), Fraction(sum(map(int, points["total"])), lines))
        return pd.DataFrame({"host": [points["host"].iloc[0]], "lines": [lines],
                             "base_lag_seconds": [float(height / 1_000_000)], "drift_ppm": [float(slope * 1_000_000)]})

    return (lags.mapInPandas(lowest, "host string, at long, lag long, lines long, total string").groupBy("host")
            .applyInPandas(fit, "host string, lines long, base_lag_seconds double, drift_ppm double").orderBy("host"))
