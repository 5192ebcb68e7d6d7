"""Comparison helpers: Spark results against DuckDB reference queries."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

INPUT_TABLES = [
    "food_records", "feed_lines", "recipe_lines", "intake_log", "meal_labels",
    "declared_labels", "search_terms", "food_requests", "recipe_servings", "diary_users", "daily_reference",
]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def _split(row: tuple) -> tuple[tuple, tuple]:
    """Exact part (everything but floats) and float part of a row."""
    exact, floats = [], []
    for v in row:
        if isinstance(v, float):
            exact.append("<float>")
            floats.append(v)
        else:
            exact.append(v)
    return tuple(exact), tuple(floats)


def _close(a: tuple, b: tuple, abs_tol: float = 1e-9) -> bool:
    return all(
        (x == y) or math.isclose(x, y, rel_tol=1e-9, abs_tol=abs_tol)
        for x, y in zip(a, b)
    )


def same_multiset(s: list[tuple], d: list[tuple], abs_tol: float = 1e-9) -> tuple[bool, str]:
    """Rows equal as multisets; floats compared with a relative tolerance."""
    if len(s) != len(d):
        return False, f"{len(s)} vs {len(d)} rows"
    groups_s: dict = {}
    groups_d: dict = {}
    for r in s:
        k, f = _split(r)
        groups_s.setdefault(k, []).append(f)
    for r in d:
        k, f = _split(r)
        groups_d.setdefault(k, []).append(f)
    if groups_s.keys() != groups_d.keys():
        only_s = [k for k in groups_s if k not in groups_d][:3]
        only_d = [k for k in groups_d if k not in groups_s][:3]
        return False, f"spark only: {only_s}\nduckdb only: {only_d}"
    for k, fs in groups_s.items():
        fd = groups_d[k]
        if len(fs) != len(fd):
            return False, f"group {k}: {len(fs)} vs {len(fd)}"
        for a, b in zip(sorted(fs), sorted(fd)):
            if not _close(a, b, abs_tol):
                return False, f"group {k}: {a} vs {b}"
    return True, ""


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False, abs_tol: float = 1e-9
) -> int:
    """Assert the Spark result equals the DuckDB result as a multiset (or list)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = [tuple(_norm(v) for v in r) for r in s_rows]
    d = [tuple(_norm(v) for v in r) for r in d_rows]
    if ordered:
        ok, why = same_multiset(s, d, abs_tol)
        assert ok and [_split(r)[0] for r in s] == [_split(r)[0] for r in d], why
    else:
        ok, why = same_multiset(s, d, abs_tol)
        assert ok, why
    return len(s)
