"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from nutrispark.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("nutrispark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="nutrispark-tests-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return f"{data_root}/sf0.001"
