"""Compare Spark results with plain SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    rel = con.sql(sql)
    return rel.columns, [tuple(norm(x) for x in r) for r in rel.fetchall()]


def assert_matches(df, folder: str, sql: str) -> None:
    cols, want = duck(folder, sql)
    assert list(df.columns) == list(cols)
    got = rows(df)
    g, w = Counter(got), Counter(want)
    assert g == w, f"got {len(got)} rows, want {len(want)}; extra {list((g - w).elements())[:3]}; missing {list((w - g).elements())[:3]}"
