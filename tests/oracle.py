"""Helpers comparing a Spark result with DuckDB running reference SQL over the same tables.

Both sides are compared as exact Python values (``collect`` and ``fetchall``), never through
pandas, which would turn 64-bit ids next to NULLs into floats.
"""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = [
    "tweets",
    "hashtags",
    "tweet_hashtags",
    "tweet_messages",
    "timing_lines",
    "language_counts",
    "count_updates",
    "delete_requests",
    "batch_progress",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(r):
    return tuple((0, "") if v is None else (1, str(type(v)), v) for v in r)


def assert_same(spark_df, con, sql: str, ordered: bool = False) -> None:
    got_rows = spark_df.collect()
    result = con.execute(sql)
    want_columns = [d[0] for d in result.description]
    want_rows = result.fetchall()
    assert want_columns == spark_df.columns, (want_columns, spark_df.columns)
    g = [tuple(_norm(v) for v in r) for r in got_rows]
    w = [tuple(_norm(v) for v in r) for r in want_rows]
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
