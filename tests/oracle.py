"""Run SQL in DuckDB over the parquet tables and compare results with Spark as multisets."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = [
    "event_catalog",
    "spectator_roll",
    "ticket_book",
    "cancel_log",
    "ticket_requests",
    "event_updates",
    "event_csv_lines",
    "command_lines",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    return v


def _key(r):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in r)


def spark_rows(df) -> tuple[list[tuple], list[str]]:
    data = [tuple(_norm(v) for v in r) for r in df.collect()]
    return sorted(data, key=_key), df.columns


def duck_rows(sql: str, data_dir: str) -> tuple[list[tuple], list[str]]:
    cur = duck(data_dir).execute(sql)
    cols = [d[0] for d in cur.description]
    data = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    return sorted(data, key=_key), cols


def assert_same(df, sql: str, data_dir: str) -> int:
    got, cols = spark_rows(df)
    expected, expected_cols = duck_rows(sql, data_dir)
    assert expected_cols == cols, (expected_cols, cols)
    if got != expected:
        missing = [r for r in expected if r not in got][:5]
        extra = [r for r in got if r not in expected][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
    return len(got)
