"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

RAW_VIEWS = ["regions", "products", "owner_map", "customers", "sales_orders", "support_tickets", "customer_changes"]


def duck_rows(raw_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_VIEWS:
        path = os.path.join(raw_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel)
    return a == b


def assert_same_rows(df: DataFrame, raw_dir: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duck_rows(raw_dir, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"{len(got)} rows != {len(exp)} rows"
    if not ordered:
        # Sort on non-float columns first so float noise cannot reorder rows.
        float_cols = {i for r in exp + got for i, v in enumerate(r) if isinstance(v, float)}
        def sort_key(r):
            return _key(tuple(v for i, v in enumerate(r) if i not in float_cols)) + _key(r)
        got.sort(key=sort_key)
        exp.sort(key=sort_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            assert _close(a, b), f"row {g} != {e}"
