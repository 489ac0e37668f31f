"""Shared fixtures: a local Spark session and DuckDB views over the test tables.

The folder holding the scale-factor folders comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["sellin_lines", "sellout_lines", "extract_files", "rate_plans"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("sellscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables in the test data folder")
    return path


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


_DUCKS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = _DUCKS.get(folder)
    if con is None:
        con = _DUCKS[folder] = duck_for(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return ("num", float(v))
    if isinstance(v, bool) or v is None:
        return ("val", v)
    if isinstance(v, (int, float)):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        return ("val", v.replace(tzinfo=None))
    return ("val", v)


def _same(a, b) -> bool:
    (ka, va), (kb, vb) = _norm(a), _norm(b)
    if ka == "num" and kb == "num":
        if math.isnan(va) or math.isnan(vb):
            return math.isnan(va) and math.isnan(vb)
        return math.isclose(va, vb, rel_tol=1e-9, abs_tol=1e-9)
    return va == vb


def _sort_key(row):
    return tuple((v is None, str(_norm(v)[1])) for v in row)


def assert_matches_sql(df, folder: str, sql: str, check_names: bool = True) -> None:
    """The DataFrame holds the same rows as the DuckDB query (order ignored)."""
    names, expected = duck_rows(folder, sql)
    actual = [tuple(r) for r in df.collect()]
    if check_names:
        assert df.columns == names, (df.columns, names)
    assert len(actual) == len(expected), (len(actual), len(expected))
    actual.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y, n in zip(a, e, df.columns):
            assert _same(x, y), (n, a, e)
