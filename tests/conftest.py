"""Shared fixtures: one local Spark session, the table folders, DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from bazaarflow.session import build_session

TABLES = ["shop_events", "access_log", "shop_orders", "category_codes", "subscribers",
          "user_pages", "fetch_log", "product_records"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="bazaarflow-tests")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bazaarflow-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return table_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    return table_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def rows_equal(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(rows_equal(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_sql: str, folder: str, rel=1e-6):
    """Spark result equals DuckDB result as a multiset (floats within tolerance)."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    res = duck(folder).execute(duck_sql)
    names = [d[0] for d in res.description]
    assert names == cols, f"columns differ: {names} vs {cols}"
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} duckdb {len(want)}"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert rows_equal(g, w, rel), f"row differs:\n spark  {g}\n duckdb {w}"
