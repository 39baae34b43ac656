"""Shared fixtures: one local session and the test-table folders."""

from __future__ import annotations

import os
import sys
import tempfile

import duckdb
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def build_session(*args, **kwargs):
    from dayloom.session import build_session as build
    return build(*args, **kwargs)

TABLES = ["task_runs", "heartbeats", "task_logs", "pipeline_tasks", "order_docs", "environments",
          "env_settings", "installed_packages", "package_pins", "object_listings", "plugin_bundles"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dayloom-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def duck(sf: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf}/{name}.parquet'")
    return con


def norm(value):
    """Comparable form of a result cell: naive UTC datetimes, rounded floats."""
    import datetime as dt
    import math
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
