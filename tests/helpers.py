"""Small invented logs, the data folders and result comparison, shared by the tests."""

from __future__ import annotations

import datetime
import os

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ("log_lines", "shard_files", "generator_runs", "count_files", "task_params")

# Twelve invented log lines in two shards: both interval bounds, truncation at
# .999, level padding, several words, letter case, a fifth level, characters
# that a CSV writer would quote, and a tie.
SMALL_LOG = [
    "09:00:00.000 [main] INFO  app.Boot - service started",
    "09:00:00.001 [w-1] ERROR app.Db - zzaiz",
    "09:00:00.999 [w-1] ERROR app.Db - b",
    "09:00:01.000 [w-2] ERROR app.Db - xcx",
    "09:00:01.200 [w-2] WARN  app.Io - cache miss",
    "09:00:01.400 [w-1] DEBUG app.Io - #iae0bf1cg2A5fB6g!",
    "09:00:01.600 [w-1] ERROR app.Db - ABCI-XYZ-0123456789",
    '09:00:02.100 [w-2] ERROR app.Db - q,"a"\\z',
    "09:00:02.500 [w-2] INFO  app.Io - left - basic",
    "09:00:02.700 [w-1] TRACE app.Io - tick",
    "09:00:02.900 [w-1] WARN  app.Io - slab",
    "09:00:03.000 [main] ERROR app.Boot - aborting",
]

BASE_TIME = datetime.datetime(2024, 3, 1, 9, 5, 0)


def delivered(values, host="h1", run="run-1", shard_size=6, start=BASE_TIME):
    """Rows (host, path, offset, value, ingested_at) for lines split into shards of ``shard_size``."""
    rows = []
    for i, value in enumerate(values):
        shard = "xa" + "abcdefghijklmnopqrstuvwxyz"[i // shard_size]
        offset = sum(len(v.encode()) + 1 for v in values[(i // shard_size) * shard_size:i])
        rows.append((host, f"/data/logs/{host}/{run}/{shard}", offset, value,
                     start + datetime.timedelta(seconds=i)))
    return rows


LINES_SCHEMA = "host string, path string, offset long, value string, ingested_at timestamp_ntz"


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


def duck(scale: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(scale)}/{t}.parquet')")
    return con


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
