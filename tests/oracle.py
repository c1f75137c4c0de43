"""Compare a Spark result with a DuckDB reference query over the same input tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("aqi_readings", "station_measures", "bronze_snapshots", "landed_files", "feed_responses")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((v is None, repr(type(v)), v if v is not None else 0) for v in row)


def compare(spark_df, tables_dir: str, sql: str, ordered: bool = False) -> tuple[bool, str]:
    cols, expected = duckdb_rows(tables_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != cols:
        return False, f"columns differ: spark={spark_df.columns} duckdb={cols}"
    g, e = normalize(got), normalize(expected)
    if not ordered:
        g, e = sorted(g, key=sort_key), sorted(e, key=sort_key)
    if g == e:
        return True, f"{len(g)} rows match"
    diff = [(a, b) for a, b in zip(g, e) if a != b][:3]
    return False, f"spark {len(g)} rows vs duckdb {len(e)} rows; first differences: {diff}"
