"""Helpers to compare a Spark job's answer with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("purchases", "shoppers", "products", "order_log", "change_feed")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the lake tables under ``root`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", v)
    if hasattr(v, "asDict"):
        return ("struct", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    return (type(v).__name__, v)


def normalise(rows) -> Counter:
    """Rows as an order-insensitive multiset of normalised tuples."""
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    """A short description of how two multisets of rows differ ('' when equal)."""
    a, b = normalise(spark_rows), normalise(sql_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark rows {sum(a.values())}, sql rows {sum(b.values())}\n only spark: {only_a}\n only sql: {only_b}"
