"""Run the DuckDB statements of ``kwhouse.plans.duckdb_sql`` over a data
folder and compare them with Spark results as multisets of rows."""

from __future__ import annotations

import collections
import datetime
import decimal

import duckdb


def norm(v):
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    return v


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ("charge_sessions", "session_landing", "vehicle_dim_v1"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def rows_of(df) -> tuple[list[str], collections.Counter]:
    return df.columns, collections.Counter(tuple(norm(v) for v in r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], collections.Counter]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, collections.Counter(tuple(norm(v) for v in r) for r in res.fetchall())
