"""Shared fixtures: one local Spark session and DuckDB views over the sample tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from tierlake.session import build_session

SOURCE_TABLES = ("client_extract", "account_extract", "tx_messages")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("tierlake-tests", master="local[8]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and \
            session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if x is None else (1, str(type(x).__name__), x) for x in row)


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(spark_rows, sql_rows, ordered: bool = False):
    a, b = normalise(spark_rows), normalise(sql_rows)
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from SQL"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y)), f"{x} != {y}"


def _close(u, v) -> bool:
    if isinstance(u, float) and isinstance(v, (float, int)) and not isinstance(v, bool):
        return math.isclose(u, float(v), rel_tol=1e-12, abs_tol=1e-9)
    return u == v
