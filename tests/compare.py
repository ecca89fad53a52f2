"""Comparing Spark results with DuckDB oracle results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "starloom" / "plans" / "sql"


def oracle_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every ``<table>.parquet`` of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (1, repr(v)) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    """Equal as multisets, floats within a relative 1e-9."""
    actual = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    expected = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e) and all(_same(x, y) for x, y in zip(a, e)), f"{label}: {a} != {e}"
