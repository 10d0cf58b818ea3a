"""Shared fixtures: one local Spark session, the table folders, a DuckDB oracle."""

from __future__ import annotations

import os
import tempfile
import time

import duckdb
import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["raw_trace", "positions", "raw_csv_lines", "position_feed", "junction_positions", "zones", "report_requests"]


def tables_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    from fleetscope.session import build_session

    scratch = tempfile.mkdtemp(prefix="fleetscope-tests-")
    session = build_session(
        "local[4]",
        "fleetscope-tests",
        shuffle_partitions=8,
        spark__driver__memory="4g",
        spark__checkpoint__dir=scratch,
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(tables_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(tables_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(tables_root(), "odd")


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="fleetscope-case-")
