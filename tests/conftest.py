"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from carestar.session import local_session

TABLES = ("encounter_feed", "feed_files", "patient_history", "legacy_hospitals", "legacy_diseases",
          "summary_history", "task_runs")


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not available")
    return path


@pytest.fixture(scope="session")
def spark():
    s = local_session("carestar-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v.quantize(decimal.Decimal("0.000001")).normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    a, b = normalized(spark_rows), normalized(duck_rows)
    assert len(a) == len(b), f"{label}: {len(a)} rows from Spark, {len(b)} from the DuckDB statement"
    for x, y in zip(a, b):
        assert x == y, f"{label}: first difference\n spark: {x}\n   sql: {y}"
