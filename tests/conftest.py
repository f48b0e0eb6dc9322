"""Shared fixtures: one local Spark session, test-data folders, a DuckDB runner."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tickflow.config import RECOMMENDED_CONF


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("tickflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickflow-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return sf_dir("sf0.01")
