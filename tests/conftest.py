"""Shared fixtures: one local Spark session and the test table folders.

The folder that holds ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["encounters", "patients", "payers", "procedures", "encounter_changes"]


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="carelens-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("carelens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.conf.set("spark.carelens.output.dir", f"{scratch}/tables")
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="carelens-case-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per hospital table in ``folder``."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def normalise(value):
    if isinstance(value, float):
        return round(value, 6)
    if hasattr(value, "as_tuple"):
        return round(float(value), 6)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(normalise(v) for v in r) for r in df.collect()]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(got: list[tuple], expected: list[tuple]) -> bool:
    return sorted(got, key=sort_key) == sorted(expected, key=sort_key)
