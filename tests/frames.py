"""Comparing a Spark result with rows computed by DuckDB, as plain Python values."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "shop_runs listings listing_pages product_allowlist category_fixes dim_product_history "
    "fact_sales_history part lineitem events"
).split()


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (decimal.Decimal, np.floating, float)):
        return round(float(v), 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def rows_of_pandas(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(norm(x) for x in rec))
    return out


def rows_of_spark(df, columns) -> list[tuple]:
    out = []
    for r in df.select(*columns).collect():
        out.append(tuple(norm(r[c]) for c in columns))
    return out


def sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], columns) -> None:
    a = sorted(actual, key=sort_key)
    e = sorted(expected, key=sort_key)
    if a != e:
        extra = [r for r in a if r not in e][:3]
        missing = [r for r in e if r not in a][:3]
        raise AssertionError(
            f"{len(a)} rows vs {len(e)} expected over {list(columns)}\n"
            f"unexpected: {extra}\nmissing: {missing}"
        )
