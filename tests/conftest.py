"""Shared fixtures: one local session, the table folders and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from gymcast.session import build_session

TABLES = (
    "meet_scores", "price_pages", "schedule_lines", "team_aliases", "home_factors",
    "lineup_scenarios", "status_overrides",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]",
        app_name="gymcast-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_root() -> str:
    return data_dir("sf0.01")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _scalar(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (bool,)) or type(v).__name__ == "bool_":
        return str(bool(v))
    return str(v)


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, bool) or type(v).__name__ == "bool_":
        return str(bool(v))
    if isinstance(v, (int, float)) or type(v).__name__ in ("float64", "float32", "int64", "int32", "int16", "int8"):
        return float(v) + 0.0
    return _scalar(v)


def _key(row: tuple, digits: int) -> tuple:
    return tuple(
        (x is None, round(x, digits - 2) if isinstance(x, float) else str(x)) for x in row
    )


def rows_of(df: pd.DataFrame, digits: int) -> list[tuple]:
    rows = [tuple(_cell(v) for v in r) for r in df.astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda r: _key(r, digits))


def _same(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def assert_matches_sql(spark_df, root: str, sql: str, digits: int = 6) -> None:
    """The Spark result equals the DuckDB reference query as a multiset of rows.

    Doubles compare within 10^-digits (absolute or relative); rows are paired after sorting.
    """
    got = spark_df.toPandas()
    want = duck(root).execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got, digits), rows_of(want, digits)
    assert len(g) == len(w), (len(g), len(w))
    tol = 10.0 ** -digits
    diff = [(a, b) for a, b in zip(g, w) if not all(_same(x, y, tol) for x, y in zip(a, b))]
    assert not diff, diff[:5]
