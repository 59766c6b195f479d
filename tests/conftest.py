"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def counting_reads(rows: DataFrame, column: str, read) -> DataFrame:
    """The same rows; the accumulator ``read`` grows by one whenever a row's column is read."""

    def counted(value):
        read.add(1)
        return value

    return rows.withColumn(column, F.udf(counted, "string")(column))


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("stationlab-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stationlab-test-ckpt-"))
    yield session
    session.stop()
