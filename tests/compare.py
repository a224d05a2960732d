"""Helpers to compare Spark results with DuckDB results of the same SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("flights", "airlines", "airports", "aircraft", "flight_updates", "feed_lines", "flight_times", "utc_offsets")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) if not isinstance(v, float) else (2, "") for v in row)


def assert_same_rows(spark_rows, duck_rows, rel=1e-9, abs_=1e-9):
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    a.sort(key=_key)
    b.sort(key=_key)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    assert u is None and v is None, (x, y)
                else:
                    assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_), (x, y)
            else:
                assert u == v, (x, y)
