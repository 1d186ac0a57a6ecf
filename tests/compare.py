"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["listings", "bookings", "guests", "listing_changes", "fm_factors"]


def duckdb_rows(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{Path(data_dir) / (t + '.parquet')}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if not isinstance(v, (list, tuple)) and not hasattr(v, "__len__") or isinstance(v, str):
        try:
            if pd.isna(v):
                return None
        except (TypeError, ValueError):
            pass
    if isinstance(v, float):
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        # pandas turns DATE columns into midnight timestamps
        return v.date() if v.time() == dt.time(0) else v
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def same_rows(spark_pdf: pd.DataFrame, sql_pdf: pd.DataFrame, tol: float = 1e-9) -> str | None:
    """None when both frames hold the same rows (any order, floats within
    ``tol``), else a description of the first difference."""
    cols = list(spark_pdf.columns)
    if [c.lower() for c in cols] != [c.lower() for c in sql_pdf.columns]:
        return f"columns differ: {cols} vs {list(sql_pdf.columns)}"
    if len(spark_pdf) != len(sql_pdf):
        return f"row counts differ: {len(spark_pdf)} vs {len(sql_pdf)}"
    a = sorted((tuple(_norm(v) for v in r) for r in spark_pdf.itertuples(index=False)), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in sql_pdf.itertuples(index=False)), key=_key)
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if va is None or vb is None:
                if va is not vb and not (va is None and vb is None):
                    return f"row differs: {ra} vs {rb}"
            elif isinstance(va, float) or isinstance(vb, float):
                if not math.isclose(float(va), float(vb), rel_tol=tol, abs_tol=tol):
                    return f"row differs: {ra} vs {rb}"
            elif va != vb:
                return f"row differs: {ra} vs {rb}"
    return None
