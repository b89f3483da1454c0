"""Compare a Spark result with DuckDB running the stated SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = duck_connection(folder).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    return v


def same(a, b, rtol: float = 1e-6, atol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            same(x, y, rtol, atol) for x, y in zip(a, b)
        )
    if isinstance(a, dict) or isinstance(b, dict):
        return isinstance(a, dict) and isinstance(b, dict) and a.keys() == b.keys() and all(
            same(a[k], b[k], rtol, atol) for k in a
        )
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= atol + rtol * abs(fb)
    return a == b


def _sort_key(row, idx):
    out = []
    for i in idx:
        v = row[i]
        out.append((v is None, "" if v is None else v))
    return out


def assert_rows_match(cols_a, rows_a, cols_e, rows_e, key, rtol=1e-6, atol=1e-9):
    assert sorted(cols_a) == sorted(cols_e), (cols_a, cols_e)
    order = [cols_a.index(c) for c in cols_e]
    rows_a = [[_norm(r[i]) for i in order] for r in rows_a]
    rows_e = [[_norm(v) for v in r] for r in rows_e]
    assert len(rows_a) == len(rows_e), f"{len(rows_a)} rows, expected {len(rows_e)}"
    kidx = [cols_e.index(k) for k in key] if key else list(range(len(cols_e)))
    rows_a.sort(key=lambda r: _sort_key(r, kidx) if key else repr(r))
    rows_e.sort(key=lambda r: _sort_key(r, kidx) if key else repr(r))
    bad, first = 0, None
    for x, y in zip(rows_a, rows_e):
        for c, a, b in zip(cols_e, x, y):
            if not same(a, b, rtol, atol):
                bad += 1
                if first is None:
                    first = (c, a, b, [x[i] for i in kidx])
    assert bad == 0, f"{bad} cells differ; first: column {first[0]}: {first[1]!r} vs {first[2]!r} at {first[3]}"


def check(spark_df, folder: str, sql: str, key: list[str], **tol):
    rows = spark_df.collect()
    cols = spark_df.columns
    cols_e, rows_e = duck_rows(folder, sql)
    assert_rows_match(cols, [tuple(r) for r in rows], cols_e, rows_e, key, **tol)
    return rows
