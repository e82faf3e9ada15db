"""Keep intermediate tables in the shared folder, so that lost executors cost no earlier work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logtally.session import new_work_folder

CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def keep(frame: DataFrame, label: str) -> DataFrame:
    """Write a table to a fresh folder below ``spark.checkpoint.dir`` and read it back.

    The shuffle files that led to the table are removed once it is written, so
    that a job of several steps needs no more disk than its largest step.
    """
    spark = frame.sparkSession
    path = new_work_folder(spark, label)
    before = spark.conf.get(CLEAN_SHUFFLES, "false")
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)
