"""Helpers for comparing a Spark result with an independent DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd


def duckdb_tables(root: str, names) -> "object":
    """A DuckDB connection with the Parquet tables of ``root`` as views."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.bool_):
        v = bool(v)
    elif isinstance(v, np.integer):
        v = int(v)
    elif isinstance(v, np.floating):
        v = float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None) if v.tzinfo is None else \
            v.tz_convert("UTC").tz_localize(None).to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return decimal.Decimal(repr(float(v))).normalize() if isinstance(v, float) else decimal.Decimal(v)
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def compare_frames(actual: pd.DataFrame, expected: pd.DataFrame, key, rel_tol=1e-9):
    """Return a list of differences between two frames matched on ``key``."""
    cols = list(expected.columns)
    problems = []
    if list(actual.columns) != cols:
        problems.append(f"columns differ: {list(actual.columns)} != {cols}")
        cols = [c for c in cols if c in actual.columns]
    a = {tuple(r[i] for i in [cols.index(k) for k in key]): r for r in rows_of(actual, cols)}
    e = {tuple(r[i] for i in [cols.index(k) for k in key]): r for r in rows_of(expected, cols)}
    if len(a) != len(actual):
        problems.append(f"duplicate keys in actual: {len(actual) - len(a)}")
    for k in sorted(set(e) - set(a), key=str)[:5]:
        problems.append(f"missing {k}")
    for k in sorted(set(a) - set(e), key=str)[:5]:
        problems.append(f"unexpected {k}")
    bad = 0
    for k in set(a) & set(e):
        for c, x, y in zip(cols, a[k], e[k]):
            try:
                if x == y:
                    continue
            except TypeError:
                pass
            if isinstance(x, decimal.Decimal) and isinstance(y, decimal.Decimal):
                if abs(float(x) - float(y)) <= rel_tol * max(1.0, abs(float(y))):
                    continue
            bad += 1
            if bad <= 5:
                problems.append(f"{k} {c}: {x!r} != {y!r}")
    if bad > 5:
        problems.append(f"... {bad} differing cells")
    return problems
