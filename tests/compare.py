"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("business", "review", "lexicon", "comments", "arrivals")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def sql_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    got, want = spark_rows(df), sql_rows(con, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(want.values())} expected;\n"
                             f"unexpected: {extra}\nmissing: {missing}")
