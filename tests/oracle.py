"""Comparing Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = (
    "compras",
    "entregas_farmacia",
    "hc_registros",
    "facturacion",
    "raw_compras",
    "raw_entregas_farmacia",
    "raw_hc_registros",
    "raw_facturacion",
    "rejected_compras",
    "rejected_entregas_farmacia",
    "rejected_hc_registros",
    "rejected_facturacion",
    "ingest_state",
    "source_row_counts",
    "insumos",
    "lineitem",
    "part",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (x is pd.NaT) else x) for x in rec))
    return out


def compare(spark_df, sql: str, tables_dir: str, ordered: bool = False) -> tuple[bool, str]:
    """Whether the Spark frame and the DuckDB statement give the same rows (as multisets)."""
    got = spark_df.toPandas()
    want = duck(tables_dir).execute(sql).df()
    if list(got.columns) != list(want.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    a, b = rows(got), rows(want)
    if ordered:
        return (a == b), ("same order" if a == b else f"order differs: {a[:3]} vs {b[:3]}")
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return True, f"{len(a)} rows equal"
    extra = list((ca - cb).elements())[:3]
    missing = list((cb - ca).elements())[:3]
    return False, f"{len(a)} vs {len(b)} rows; spark only {extra}; duckdb only {missing}"
