"""Shared fixtures: one local Spark session, the test tables and DuckDB views over them."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from caseflow.session import build_session

FEED_TABLES = ("incidents", "lab_reports", "vendor_tests", "registry_deltas",
               "county_cities", "county_zips")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="caseflow-test-")
    session = build_session(
        "local[4]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "work"),
               "spark.driver.memory": "4g"},
    )
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


def duck_for(folder: str):
    con = duckdb.connect()
    for t in FEED_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, 9))
    if isinstance(v, Decimal):
        return (1, round(float(v), 9))
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, int):
        return (1, v)
    if isinstance(v, datetime):
        return (2, v.isoformat())
    if isinstance(v, date):
        return (2, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (3, tuple(_norm(x) for x in v.values()))
    return (4, str(v))


def _row_tuple(row):
    if hasattr(row, "asDict"):
        row = tuple(row)
    return tuple(_norm(_plain(v)) for v in row)


def _plain(v):
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


LARGE_RESULT = 200_000


def _assert_same_in_duckdb(df, con, sql):
    """Multiset comparison inside DuckDB, for results too large to compare in Python."""
    folder = tempfile.mkdtemp(prefix="caseflow-cmp-")
    df.write.mode("overwrite").parquet(folder)
    got = f"(SELECT * FROM read_parquet('{folder}/*.parquet'))"
    exp = f"({sql})"
    n_got = con.execute(f"SELECT count(*) FROM {got}").fetchall()[0][0]
    n_exp = con.execute(f"SELECT count(*) FROM {exp}").fetchall()[0][0]
    assert n_got == n_exp, f"row counts differ: {n_got} vs {n_exp}"
    diff = con.execute(f"SELECT count(*) FROM ({got} EXCEPT ALL {exp})").fetchall()[0][0]
    assert diff == 0, f"{diff} rows differ"


def assert_same_rows(df, con, sql, columns=None):
    """The DataFrame and the DuckDB statement return the same multiset of rows."""
    got_cols = df.columns
    n_exp = con.execute(f"SELECT count(*) FROM ({sql})").fetchall()[0][0]
    if n_exp > LARGE_RESULT:
        exp_cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
        assert got_cols == exp_cols, f"columns differ: {got_cols} vs {exp_cols}"
        _assert_same_in_duckdb(df, con, sql)
        return
    expected = con.execute(sql)
    exp_cols = [d[0] for d in expected.description]
    exp_rows = expected.fetchall()
    if columns is None:
        assert got_cols == exp_cols, f"columns differ: {got_cols} vs {exp_cols}"
    got = sorted(_row_tuple(r) for r in df.collect())
    exp = sorted(_row_tuple(r) for r in exp_rows)
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    if got != exp:
        got_set, exp_set = set(got), set(exp)
        missing = [r for r in exp if r not in got_set][:5]
        extra = [r for r in got if r not in exp_set][:5]
        raise AssertionError(f"rows differ; expected-not-got {missing}; got-not-expected {extra}")
