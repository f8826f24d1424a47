"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{root}/{name}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) \
            and not isinstance(b, bool):
        return _close(float(a), float(b), rel)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel) for k in a)
    return a == b


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_matches(df, sql: str, root: str, rel: float = 1e-9, key: list[str] | None = None):
    """Assert the Spark DataFrame equals the SQL result as a multiset of rows."""
    con = duck(root)
    res = con.sql(sql)
    duck_cols = list(res.columns)
    assert df.columns == duck_cols, f"columns differ: {df.columns} vs {duck_cols}"
    expect = [tuple(_norm(v) for v in row) for row in res.fetchall()]
    got = [tuple(_norm(v) for v in row) for row in df.collect()]
    assert len(got) == len(expect), f"row counts differ: spark {len(got)} vs sql {len(expect)}"
    if key:
        idx = [df.columns.index(k) for k in key]
        kf = lambda r: tuple((r[i] is None, repr(r[i])) for i in idx)
    else:
        kf = _sort_key
    got.sort(key=kf)
    expect.sort(key=kf)
    for g, e in zip(got, expect):
        assert _close(list(g), list(e), rel), f"row differs:\n spark {g}\n   sql {e}"
