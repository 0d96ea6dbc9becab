"""Helpers to compare Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "craft_market_wide",
    "craft_market_masters_products",
    "craft_market_orders_customers",
    "craft_market_orders",
    "craft_market_craftsmans",
    "craft_market_customers",
    "craft_products_orders",
    "external_customers",
    "next_craft_market_wide",
    "next_craft_products_orders",
    "next_external_customers",
    "d_craftsman",
    "d_product",
    "d_customer",
    "f_order",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, Decimal)):
        f = float(v)
        if f != f:
            return None
        return round(f, 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def normalise(rows, cols=None, all_cols=None) -> Counter:
    out = Counter()
    for r in rows:
        values = list(r)
        if cols is not None:
            values = [values[all_cols.index(c)] for c in cols]
        out[tuple(_norm(v) for v in values)] += 1
    return out


def assert_same_rows(df, folder: str, sql: str, ignore: tuple[str, ...] = ()):
    """Assert a Spark DataFrame and a DuckDB statement return the same multiset of rows."""
    dcols, drows = duckdb_rows(folder, sql)
    scols = df.columns
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    keep = [c for c in scols if c not in ignore]
    left = normalise(df.collect(), keep, scols)
    right = normalise(drows, keep, dcols)
    missing = right - left
    extra = left - right
    assert not missing and not extra, (
        f"{sum(missing.values())} rows only in DuckDB, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} only in Spark, e.g. {list(extra)[:3]}"
    )
