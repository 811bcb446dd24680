"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, decimal.Decimal):
        return norm(float(v), places)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    if isinstance(v, (datetime.datetime, datetime.date, int, str, bytes)):
        return v
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    return v


def rows_of(records, places: int = 6):
    return sorted((tuple(norm(x, places) for x in r) for r in records), key=repr)


def assert_matches_sql(df, sql: str, data_dir: str, places: int = 6) -> None:
    con = duck(data_dir)
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns), (df.columns, rel.columns)
    got = rows_of(df.collect(), places)
    want = rows_of(rel.fetchall(), places)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        diff = [(a, b) for a, b in zip(got, want) if a != b][:5]
        raise AssertionError(f"rows differ, first: {diff}")
