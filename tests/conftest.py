"""Shared Spark session and table locations for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from aerolap.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="aerolap-tests-")
    builder = SparkSession.builder.master("local[*]").appName("aerolap-tests")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", "8").config(
        "spark.sql.warehouse.dir", f"{scratch}/warehouse").config(
        "spark.checkpoint.dir", f"{scratch}/checkpoints")
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir() -> str:
    """A fresh folder per test for written tables."""
    return tempfile.mkdtemp(prefix="aerolap-run-")
