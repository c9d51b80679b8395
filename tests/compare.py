"""Helpers to compare a Spark result with a DuckDB reference query, on
plain Python rows (None for null, float('nan') for NaN)."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("locations", "provider_responses", "messages", "weather_stats")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


class Rows:
    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = rows


def duck_frame(con, sql: str) -> Rows:
    rel = con.sql(sql)
    return Rows(rel.columns, rel.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel):
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return False
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(a)), abs(float(b)))
    return False


def _sort_key(r):
    return tuple((x is None, type(x).__name__, str(x)) for x in r)


def assert_same_rows(spark_df, expected: Rows, rel: float = 1e-9):
    """Same columns and the same multiset of rows, doubles within ``rel``."""
    assert spark_df.columns == expected.columns, (spark_df.columns, expected.columns)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected.rows), key=_sort_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    bad = [(a, b) for a, b in zip(got, exp) if not _close(a, b, rel)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
