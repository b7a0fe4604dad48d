"""Multiset comparison of Spark rows with DuckDB rows.

Values are normalized before comparing: instants to UTC microseconds, dates
to ISO text, floating point values rounded, lists to tuples.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

INPUT_TABLES = (
    "review_rows",
    "review_batches",
    "lookup_requests",
    "relayed_reviews",
    "column_tags",
    "tag_masks",
    "access_grants",
    "quality_rules",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return ("ts", delta // dt.timedelta(microseconds=1))
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    return value


def multiset(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def difference(spark_rows, duck_rows, limit: int = 5) -> str:
    """Empty when both sides hold the same rows, else a short description."""
    a, b = multiset(spark_rows), multiset(duck_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows\n"
        f"only in spark: {only_a}\nonly in duckdb: {only_b}"
    )
