"""Comparison helpers: rows as order-free multisets with normalised values."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = ["cust_snapshot", "acct_snapshot", "txn_snapshot", "cust_changes", "acct_changes",
              "txn_changes", "activity_records", "landed_files", "sync_control"]


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((0, "") if x is None else (1, str(type(x).__name__), x)
                 if not isinstance(x, tuple) else (1, "tuple", str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same(got, expected, label=""):
    """Equal as multisets; floats equal within a relative 1e-9."""
    g = sorted((tuple(norm(x) for x in r) for r in got), key=_sort_key)
    e = sorted((tuple(norm(x) for x in r) for r in expected), key=_sort_key)
    same = len(g) == len(e) and all(
        len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)) for a, b in zip(g, e))
    if not same:
        gb, eb = bag(g), bag(e)
        missing = list((eb - gb).items())[:5]
        extra = list((gb - eb).items())[:5]
        raise AssertionError(f"{label}: {len(g)} rows vs {len(e)} expected;"
                             f" missing {missing}; extra {extra}")
