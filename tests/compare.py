"""Helpers to compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

from cardledger.schemas import TABLE_SCHEMAS


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return Decimal(str(value))
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duckdb_rows(data_dir: str, sql: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    result = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    return Counter(tuple(_norm(v) for v in row) for row in result)
