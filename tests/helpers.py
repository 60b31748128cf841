"""Shared test helpers: DuckDB views over the Parquet tables and
order-insensitive comparison of result sets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["interactions", "activity_log", "watchlist", "posts", "rule_updates", "stopwords",
          "word_bags", "word_lines", "link_lines", "examples", "matrix_entries", "counter_readings"]


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def rows(values, places=6):
    return sorted((tuple(_norm(x, places) for x in r) for r in values), key=repr)


def spark_rows(df, places=6):
    return rows(df.collect(), places)


def duck_rows(con, sql, places=6):
    return rows(con.execute(sql).fetchall(), places)


def assert_same(df, con, sql, places=6):
    got = spark_rows(df, places)
    want = duck_rows(con, sql, places)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:5]
