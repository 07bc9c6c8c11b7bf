"""Comparison helpers: Spark results against DuckDB SQL or expected rows, with a tolerance."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duck_rows(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    return v


def _key(row):
    return tuple(
        (v is None, "" if isinstance(v, (int, float)) else str(v), v if isinstance(v, (int, float)) and not isinstance(v, bool) else 0)
        for v in row
    )


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows(pdf: pd.DataFrame, ordered: bool = False) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return out if ordered else sorted(out, key=_key)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False, rel=1e-9):
    assert list(actual.columns) == list(expected.columns)
    a, b = rows(actual, ordered), rows(expected, ordered)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    for ra, rb in zip(a, b):
        assert all(close(x, y, rel) for x, y in zip(ra, rb)), f"\n{ra}\n{rb}"
