"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import Row

TABLES = ("crypto_ticks", "post_files", "instruments")


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return {k: norm(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [norm(x) for x in v]
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    return v


def _sort_key(row):
    return tuple("\x00" if v is None else f"{v:.6g}" if isinstance(v, float) else str(v) for v in row)


def _equal(a, b, rel) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_equal(a[k], b[k], rel) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_equal(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sql: str, tables_dir: str, columns=None, rel: float = 1e-9) -> int:
    """Assert the Spark result and the SQL result hold the same multiset of rows."""
    columns = list(columns or spark_df.columns)
    left = [tuple(norm(r[c]) for c in columns) for r in spark_df.select(*columns).collect()]
    names, right_raw = duckdb_rows(sql, tables_dir)
    idx = [names.index(c) for c in columns]
    right = [tuple(norm(r[i]) for i in idx) for r in right_raw]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    left.sort(key=_sort_key)
    right.sort(key=_sort_key)
    for a, b in zip(left, right):
        assert all(_equal(x, y, rel) for x, y in zip(a, b)), f"rows differ:\n spark {a}\n sql   {b}"
    return len(left)
