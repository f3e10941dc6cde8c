"""Run a Spark query and its DuckDB statement over the same tables and
compare the results as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

TABLES = ("receipt_txns", "ship_headers", "ship_lines", "po_conv_headers", "po_conv_lines",
          "legacy_dists", "ref_codes", "target_pos", "stg_headers", "stg_lines", "target_rcv",
          "import_errors")


def duck(base: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() or True else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def diff(spark_rows: list[tuple], sql_rows: list[tuple]) -> tuple[list, list]:
    a = collections.Counter(tuple(norm(x) for x in r) for r in spark_rows)
    b = collections.Counter(tuple(norm(x) for x in r) for r in sql_rows)
    return list((a - b).elements()), list((b - a).elements())
