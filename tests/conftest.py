"""Shared fixtures: one local Spark session, test-data folders, DuckDB comparisons."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from wardline.session import build_session

TABLES = ("hospital_general", "readmissions", "patient_survey", "timely_care",
          "bed_counts", "measure_vocabulary", "dq_run_summary")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "wardline-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wardline-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf1() -> str:
    return os.path.join(data_root(), "sf0.1")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="wardline-case-")


def duck(source_dir: str, sql: str, landed: str = "true") -> list[dict]:
    """Run SQL in DuckDB over the folder's tables, registered as views.

    Of the four extracts only rows that fulfil the condition `landed` are seen.
    """
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            where = landed if t in TABLES[:4] else "true"
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}') WHERE {where}")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df, columns=None) -> list[tuple]:
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def sort_key(row):
    return tuple((x is None, str(type(x)),
                  round(x, 6) if isinstance(x, float) else (x if x is not None else 0))
                 for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, oracle: list[dict], columns=None, ordered=False):
    """Spark rows equal the rows the SQL returns, as a multiset (or in order)."""
    cols = columns or spark_df.columns
    got = rows_of(spark_df, cols)
    want = [tuple(_norm(r[c]) for c in cols) for r in oracle]
    if not ordered:
        got, want = sorted(got, key=sort_key), sorted(want, key=sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _same(g, w), f"\n got  {g}\n want {w}"
