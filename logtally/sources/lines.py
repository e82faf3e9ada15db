"""Raw line sources: text shard folders and the delivered-lines table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.columns import is_data_file


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a text file or shard folder, local or distributed: ``(path, value)``.

    Spark's text source splits large files, packs small ones into one task and
    skips files whose names start with ``_`` or a dot (markers, checksums).
    Only a line feed ends a line, so trailing spaces, tabs and carriage returns
    stay. Folders are read with all folders below them.
    """
    return (spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value")))


def scan_log_lines(lines: DataFrame, root: str) -> DataFrame:
    """Lines under ``root`` as delivered: ``(path, offset, value)``, one row per line.

    ``root`` is a folder path ending in ``/``. Files whose name starts with
    ``_`` or a dot are skipped; nothing is dropped for its content.
    """
    if not root.endswith("/"):
        raise ValueError(f"root must end with '/', got {root!r}")
    return (lines.where(F.col("path").startswith(root) & is_data_file(F.col("path")))
            .select("path", "offset", "value")
            .dropDuplicates(["path", "offset"]))


# Reference SQL (DuckDB) of scan_log_lines over the whole log root.
SCAN_LOG_LINES_SQL = """SELECT path, "offset", any_value(value) AS value FROM log_lines
WHERE starts_with(path, '/data/logs/')
  AND NOT (starts_with(regexp_extract(path, '[^/]*$'), '_') OR starts_with(regexp_extract(path, '[^/]*$'), '.'))
GROUP BY path, "offset" ORDER BY path, 2"""
