"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("bill_rows", "tenant_report_lines", "unit_register", "export_log", "orders", "customer", "part")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def multiset(cols: list[str], rows, order: list[str]) -> Counter:
    idx = [cols.index(c) for c in order]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def diff(spark_df, data_dir: str, sql: str) -> tuple[int, int, list, list]:
    """(spark rows, duckdb rows, rows only in Spark, rows only in DuckDB), by column name."""
    cols, drows = duckdb_rows(data_dir, sql)
    srows = [tuple(r) for r in spark_df.collect()]
    names = spark_df.columns
    a = multiset(names, srows, names)
    b = multiset(cols, drows, names)
    only_s = list((a - b).elements())
    only_d = list((b - a).elements())
    return len(srows), len(drows), only_s[:5], only_d[:5]
