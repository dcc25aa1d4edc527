"""Comparing a Spark result with DuckDB SQL stating the expected result."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ("transactions", "txn_landing", "score_requests", "model_registry")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist"):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, bool):
        return int(v)
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def assert_same(spark_df, con, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9,
                key: list[str] | None = None, max_mismatch: int = 0) -> int:
    """Assert the Spark frame equals the SQL result as a multiset of rows.
    Returns the number of rows compared."""
    cols = spark_df.columns
    got = rows_of([r.asDict(recursive=True) for r in spark_df.collect()], cols)
    cur = con.execute(sql)
    ref_cols = [d[0] for d in cur.description]
    assert ref_cols == cols, f"columns differ: {ref_cols} vs {cols}"
    want = rows_of([dict(zip(ref_cols, r)) for r in cur.fetchall()], cols)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs SQL {len(want)}"
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def sort_key(row):
        return tuple((v is None, str(v)) for v in (row[i] for i in idx))

    got.sort(key=sort_key)
    want.sort(key=sort_key)
    bad = [(g, w) for g, w in zip(got, want)
           if not all(_close(a, b, rel, abs_tol) for a, b in zip(g, w))]
    assert len(bad) <= max_mismatch, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(got)
