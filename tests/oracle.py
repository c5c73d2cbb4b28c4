"""Compare a Spark job's rows with an independent DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("flow_records", "capture_lines", "flow_messages", "metric_points", "alert_messages", "batch_progress")


def duckdb_connection(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(sql: str, root: str):
    cur = duckdb_connection(root).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    out = []
    for x in row:
        if x is None:
            out.append((1, ""))
        elif isinstance(x, (int, float)) and not isinstance(x, bool):
            out.append((0, f"{x:+030.9e}"))
        else:
            out.append((0, str(x)))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, sql: str, root: str, rel: float = 1e-9, ordered: bool = False):
    got_cols = spark_df.columns
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    want_cols, want = duckdb_rows(sql, root)
    want = [tuple(_norm(x) for x in r) for r in want]
    assert list(got_cols) == list(want_cols), (got_cols, want_cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for i, (a, b) in enumerate(zip(got, want)):
        assert _close(a, b, rel), f"row {i} differs:\n spark  {a}\n duckdb {b}"
    return len(got)
