"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["daily_sales", "products", "product_categories", "forecast_grid"]


def duckdb_result(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Columns and rows of ``sql`` over the folder's tables; NULL and NaN stay distinct."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _key(r: tuple) -> tuple:
    return tuple(
        (x is None, str(type(x)), round(x, 6) if isinstance(x, float) else (x if x is not None else 0)) for x in r
    )


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of(records: list[tuple], digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(x, digits) for x in rec) for rec in records), key=_key)


def spark_rows(sdf, digits: int = 6) -> tuple[list[str], list[tuple]]:
    rows = sdf.collect()
    cols = sdf.columns
    recs = [tuple(_norm(r[c], digits) for c in cols) for r in rows]
    return cols, sorted(recs, key=_key)


def assert_same(sdf, tables_dir: str, sql: str, digits: int = 6) -> int:
    cols, got = spark_rows(sdf, digits)
    exp_cols, exp_rows = duckdb_result(tables_dir, sql)
    assert exp_cols == cols, f"columns differ: {cols} vs {exp_cols}"
    exp = rows_of(exp_rows, digits)
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if len(g) != len(e) or not all(_same(x, y) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(got)
