"""Linking log lines to the generator runs that wrote them.

A line's run id is the digits of the ``run-<digits>`` segment of its path.
Log times carry no date; a run's ``started_at`` supplies it: a line whose time
of day is earlier than the run's start time passed midnight and belongs to
the next day.

``generator_runs`` holds one settings row per run. The join below is a plain
equi-join: Catalyst broadcasts the (pruned) runs table when its size estimate
is under ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a
sort-merge join, with adaptive skew splitting, beyond it. Callers aggregate
lines per run first wherever the result allows, so the join sees one row per
run rather than one per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.columns import MS_PER_DAY, run_id_from_path, time_of_day_ms


def with_run_id(df: DataFrame) -> DataFrame:
    """Adds ``run_id`` from the path (NULL when the path has no run segment)."""
    return df.withColumn("run_id", run_id_from_path(F.col("path")))


def attach_runs(logs: DataFrame, runs: DataFrame, cols: Sequence[str] = ("started_at",)) -> DataFrame:
    """Lines of known runs with ``run_id`` and the run's ``cols``; lines of unknown runs are left out."""
    settings = runs.select("run_id", *[F.col(c).alias(f"run_{c}") if c in logs.columns else F.col(c)
                                       for c in cols])
    return with_run_id(logs).join(settings, "run_id")


def start_ms(started_at: Column) -> Column:
    """Time of day of a run's start, in milliseconds."""
    return time_of_day_ms(started_at)


def run_ms(time_ms: Column, started_at: Column) -> Column:
    """Milliseconds since the run's start, across midnight: ``(time - start) mod one day``."""
    return F.pmod(time_ms - start_ms(started_at), F.lit(MS_PER_DAY))


def line_day(time_ms: Column, started_at: Column) -> Column:
    """Calendar day of a line: the run's start date, plus one when the run passed midnight."""
    passed = F.when(time_ms < start_ms(started_at), 1).otherwise(0)
    return F.date_add(F.to_date(started_at), passed)


def event_time(time_ms: Column, started_at: Column) -> Column:
    """Timestamp (without zone) at which a line was written."""
    day = line_day(time_ms, started_at).cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", time_ms, day)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, with microsecond fraction."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)
