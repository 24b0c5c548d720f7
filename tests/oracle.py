"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["cell_log", "cell_sites", "url_log", "access_log", "ip_rules", "people",
          "text_lines", "messages", "consumer_commits", "agent_events", "documents"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits=9):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    cols = df.columns
    assert len(got) == len(want), f"row count {len(got)} != {len(want)} for {cols}"
    diff_a = Counter(got) - Counter(want)
    diff_b = Counter(want) - Counter(got)
    assert not diff_a and not diff_b, (
        f"columns {cols}\nonly in spark: {list(diff_a.items())[:5]}\n"
        f"only in duckdb: {list(diff_b.items())[:5]}")
