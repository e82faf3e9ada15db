"""Session settings and the shared work folder.

Jobs that write intermediate results (stored counts read back, checkpoints of
streaming queries, incremental state) put them under the cluster's shared
checkpoint folder, named by ``spark.checkpoint.dir``. Each run takes a fresh
sub-folder, so nothing earlier is overwritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings suited to the analyses: adaptive execution coalesces small shuffle
# partitions and splits skewed ones at run time; time zone pinned to UTC so
# that timestamps without a zone convert the same everywhere; streaming state
# (one entry per deduplicated line) kept in RocksDB on local disk rather than
# in the executor heap; session windows merged before the shuffle, so that a
# host with very many lines costs its task few rows.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "logtally", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings, plus ``conf`` on top."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder that every executor can reach")
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root for one run's files."""
    return f"{checkpoint_root(spark)}/logtally-{label}-{uuid.uuid4().hex}"
