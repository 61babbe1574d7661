"""Test helpers: build small DataFrames and compare bags of rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import duckdb

D = decimal.Decimal


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (decimal.Decimal, float, int)):
        return ("n", round(float(v), 6))
    if isinstance(v, (dt.date, dt.datetime)):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return ("s", str(v))


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(canon(x) for x in r) for r in rows)


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck(sf_dir: str, tables: list[str]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return con
