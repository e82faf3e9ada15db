"""Shared fixtures: a local Spark session, small invented logs and scratch folders."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.helpers import LINES_SCHEMA, SMALL_LOG, delivered


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]").appName("logtally-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", checkpoints)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_lines(spark):
    return spark.createDataFrame(delivered(SMALL_LOG), LINES_SCHEMA)


@pytest.fixture(scope="session")
def small_logs(small_lines):
    from logtally.operators.parse import parse_logs
    return parse_logs(small_lines)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
