"""Reading the log data set's tables.

A data set folder holds one Parquet table per name (``log_lines``,
``generator_runs``, ``shard_files``, ``count_files``, ``task_params``); each
may be one file or a folder of part files. Parquet scans prune columns and
push filters down, so callers select only what they use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LOG_TABLES = ("log_lines", "shard_files", "generator_runs", "count_files", "task_params")


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a data set folder."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of the data set in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines ``(host, path, offset, value, ingested_at)``."""
    return read_table(spark, folder, "log_lines")
