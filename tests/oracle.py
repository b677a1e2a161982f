"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
from pyspark.sql import DataFrame, Row


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(sorted(((k, _norm(x)) for k, x in v.asDict().items()), key=repr))
    if isinstance(v, dict):
        return tuple(sorted(((_norm(k), _norm(x)) for k, x in v.items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(sql).fetchall()
    con.close()
    return [tuple(_norm(x) for x in r) for r in rows]


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(df: DataFrame, tables_dir: str, sql: str) -> None:
    got = sorted(spark_rows(df), key=repr)
    want = sorted(duck_rows(tables_dir, sql), key=repr)
    if got != want:
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nunexpected: {extra}\nmissing: {missing}")
