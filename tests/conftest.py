"""Shared fixtures: one local Spark session, dataset folders and result comparison."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime, timedelta

import duckdb
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

TABLES = ["users", "stations", "trips", "trip_events", "trip_docs", "run_timings"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    checkpoints = tempfile.mkdtemp(prefix="ridelake-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ridelake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoints)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root: str) -> str:
    return f"{data_root}/odd"


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def normalize(value):
    """Spark and DuckDB values as plain comparable Python values."""
    if isinstance(value, Row):
        return {k: normalize(v) for k, v in value.asDict(recursive=False).items()}
    if isinstance(value, dict):
        return {k: normalize(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [normalize(v) for v in value]
    return value


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row: list):
    def part(v):
        if v is None:
            return (0, "")
        if isinstance(v, (int, float)):
            return (1, v)
        if isinstance(v, (datetime, timedelta)):
            return (2, str(v))
        return (3, str(v))

    return [part(v) for v in row]


def assert_same_rows(df: DataFrame, sql: str, con: duckdb.DuckDBPyConnection, ordered: bool = False) -> None:
    """The DataFrame holds exactly the rows (and column names) of the DuckDB query."""
    rel = con.sql(sql)
    expected_cols = [d[0] for d in rel.description]
    assert df.columns == expected_cols
    expected = [normalize(list(r)) for r in rel.fetchall()]
    actual = [normalize(list(r)) for r in df.collect()]
    assert len(actual) == len(expected)
    if not ordered:
        expected.sort(key=_sort_key)
        actual.sort(key=_sort_key)
    for a, e in zip(actual, expected):
        assert _close(a, e), f"{a} != {e}"
