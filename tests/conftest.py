"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("logweave-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # A zone with daylight saving: time of day must come from the text, never the session zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_dir) -> str:
    return f"{data_dir}/sf0.001"


def lines_frame(spark, values, file="/logs/test/web0/access-1.log"):
    """A line table built from the given texts, one offset per line."""
    rows = []
    offset = 0
    for v in values:
        rows.append((file, offset, v))
        offset += len(v.encode("utf-8")) + 1
    return spark.createDataFrame(rows, "file string, offset bigint, value string")
