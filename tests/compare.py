"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["yellow_trips", "green_trips", "fhv_trips", "taxi_zones", "payment_types", "trip_csv_lines"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"create view {t} as select * from read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_rows, duck_rows, spark_cols=None, duck_cols=None, context=""):
    if spark_cols is not None and duck_cols is not None:
        assert list(spark_cols) == list(duck_cols), f"{context}: columns {spark_cols} != {duck_cols}"
    a, b = normalize(spark_rows), normalize(duck_rows)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{context}: {len(a)} vs {len(b)} rows; only in Spark: {sorted(sa - sb, key=repr)[:3]}; "
            f"only in DuckDB: {sorted(sb - sa, key=repr)[:3]}"
        )
