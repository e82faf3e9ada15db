"""Exactly-once file output for streaming queries.

``foreachBatch`` may run a micro-batch again after a failure. Each run of
epoch ``e`` writes its rows under ``rows/epoch=<e>/attempt=<id>`` and, as its
last step, one commit row. Readers take the rows of one committed attempt per
epoch (the least id): an unfinished attempt is never read, a replayed epoch
never twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_epoch(df: DataFrame, folder: str, epoch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows as a new attempt of ``epoch_id``."""
    attempt = f"epoch={epoch_id}/attempt=a{uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{folder}/rows/{attempt}")
    df.sparkSession.range(1).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/commits/{attempt}")


def epoch_writer(folder: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends each micro-batch as its own epoch."""
    def write(df: DataFrame, epoch_id: int) -> None:
        write_epoch(df, folder, epoch_id)
    return write


def _attempts(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        commits = spark.read.parquet(f"{folder}/commits")
    except AnalysisException:
        return None
    data = spark.read.parquet(f"{folder}/rows")
    first = commits.groupBy("epoch").agg(F.min("attempt").alias("attempt"))
    return data.join(first, ["epoch", "attempt"], "left_semi")


def read_epochs(spark: SparkSession, folder: str, schema: str, with_epoch: bool = False) -> DataFrame:
    """Rows of every epoch, one attempt each (with their ``epoch`` when asked)."""
    data = _attempts(spark, folder)
    if data is None:
        return spark.createDataFrame([], schema + (", epoch long" if with_epoch else ""))
    return data.drop("attempt") if with_epoch else data.drop("epoch", "attempt")


def read_latest_epoch(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Rows of the newest epoch only (the last published full result)."""
    data = _attempts(spark, folder)
    if data is None:
        return spark.createDataFrame([], schema)
    newest = data.agg(F.max("epoch").alias("epoch"))
    return data.join(newest, "epoch", "left_semi").drop("epoch", "attempt")
