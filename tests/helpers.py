"""Shared helpers: build Bronze rows by hand and compare with DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from transitlake import schema as S

TABLES = ("bronze_positions", "feed_pages", "trip_schedule", "trip_stops", "feed_fetches", "events")


def bronze_rows(spark, rows):
    """Bronze frame from tuples in landed column order (text payload)."""
    return spark.createDataFrame(rows, S.BRONZE_SCHEMA)


def norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (2, round(v, 6) + 0.0)
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    if isinstance(v, dict):
        return (6, tuple(sorted((k, str(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return (7, tuple(norm(x) for x in v))
    return (8, str(v))


def multiset(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def same_as_sql(df, con, sql):
    got = multiset(df.collect())
    want = multiset(con.sql(sql).fetchall())
    return got == want, (got - want), (want - got)
