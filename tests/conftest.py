"""Shared fixtures: one local Spark session for the whole run and the test table folders.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 table folders.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from shopkeep.sources.schema import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="shopkeep-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("shopkeep-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{work}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw shop table of `folder` as a view of its own name."""
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="shopkeep-case-")
