"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ["query_log", "corpus_lines", "skip_patterns", "movie_catalog", "rating_log",
          "message_log", "latency_log", "cell_puts", "warehouse_rows", "svm_lines",
          "housing_rows"]


def duck(sf_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(f"{float(v):.9g}")
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(left: list[tuple], right: list[tuple]) -> bool:
    a = Counter(repr(tuple(_norm(v) for v in r)) for r in left)
    b = Counter(repr(tuple(_norm(v) for v in r)) for r in right)
    if a == b:
        return True
    missing = list((b - a).elements())[:5]
    extra = list((a - b).elements())[:5]
    print("rows", sum(a.values()), sum(b.values()), "missing", missing, "extra", extra)
    return False


def assert_matches(df, sf_dir: str, sql: str) -> None:
    assert same_rows(rows_of(df), duck(sf_dir, sql))
