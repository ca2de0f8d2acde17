"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB runner."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pytest

from notaflow.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    # The shared work folder comes from the session's spark.checkpoint.dir; without one, a local
    # session falls back to a folder of its own.
    session = build_session(
        "local[4]",
        "notaflow-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL over the three source tables of a folder, registered as views."""
    con = duckdb.connect()
    for t in ("workbooks", "exam_rows", "resit_rows"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v, digits: int = 6):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def as_bag(rows, digits: int = 6) -> list:
    return sorted((tuple(norm(v, digits) for v in r) for r in rows), key=repr)


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, expected, tol: float = 1e-9) -> None:
    """Equal as multisets of rows, floats equal within ``tol`` (sums may differ in order)."""
    def key(r):
        return repr(tuple(round(v, 2) if isinstance(v, float) else v for v in (norm(x) for x in r)))

    a = sorted((tuple(norm(v, 12) for v in r) for r in got), key=key)
    b = sorted((tuple(norm(v, 12) for v in r) for r in expected), key=key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert _close(x, y, tol), (x, y)
