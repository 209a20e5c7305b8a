"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

INPUT_TABLES = ["event_lines", "series_lines", "feed_files", "search_terms", "index_fields"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v).hex())
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df, columns):
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = [c.lower() for c in rel.columns]
    idx = [names.index(c.lower()) for c in columns]
    return Counter(tuple(norm(row[i]) for i in idx) for row in rel.fetchall())


def diff(df, con, sql, limit=5):
    """Rows only in Spark and rows only in DuckDB (empty lists when equal)."""
    columns = df.columns
    got, want = spark_rows(df, columns), duck_rows(con, sql, columns)
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return extra, missing, sum(got.values()), sum(want.values())
