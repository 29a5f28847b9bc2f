"""Helpers for comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (pd.Timestamp, dt.datetime)):
        v = v.item()
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() and abs(v) < 2**53 else round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def mismatch(spark_df, tables_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when the Spark DataFrame and the SQL give the same rows (as multisets), else a report."""
    ours = spark_df.toPandas()
    ref = duckdb_result(tables_dir, sql)
    if list(ref.columns) != list(ours.columns):
        return f"columns differ: {list(ours.columns)} vs {list(ref.columns)}"
    a, b = rows_of(ours, list(ours.columns)), rows_of(ref, list(ref.columns))
    if a == b:
        return None
    sa, sb = set(a), set(b)
    return (
        f"{len(a)} vs {len(b)} rows; only ours: {sorted(sa - sb, key=str)[:limit]}; "
        f"only reference: {sorted(sb - sa, key=str)[:limit]}"
    )
