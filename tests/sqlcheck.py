"""Comparing a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["book_ratings", "rating_lines", "book_meta", "meta_lines", "search_requests", "request_users", "app_ratings"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def duck_for(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def rows_of(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql):
    rel = con.sql(sql)
    return [tuple(norm(v) for v in r) for r in rel.fetchall()], list(rel.columns)


def same_rows(got, expected):
    return Counter(got) == Counter(expected)
