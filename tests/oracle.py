"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
import re

import duckdb
import pandas as pd


def duckdb_result(sql: str, base: str) -> pd.DataFrame:
    con = duckdb.connect()
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            name = f[:-8]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(base, f)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        t = v.tolist()
        return tuple(_norm(x) for x in t) if isinstance(t, list) else _norm(t)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        if not (isinstance(a, tuple) and isinstance(b, tuple)) or len(a) != len(b):
            return False
        return all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:26] == str(b)[:26] or pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, round(float(v), 6)))
        else:
            out.append((2, str(v)))
    return out


def compare(spark_pdf: pd.DataFrame, oracle_pdf: pd.DataFrame, tol: float = 1e-6) -> str | None:
    """None when both hold the same multiset of rows (columns by name, floats within tol)."""
    if list(spark_pdf.columns) != list(oracle_pdf.columns):
        return f"columns differ: {list(spark_pdf.columns)} vs {list(oracle_pdf.columns)}"
    if len(spark_pdf) != len(oracle_pdf):
        return f"row counts differ: {len(spark_pdf)} vs {len(oracle_pdf)}"
    a = sorted((tuple(_norm(v) for v in r) for r in spark_pdf.itertuples(index=False)), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in oracle_pdf.itertuples(index=False)), key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if not all(_close(p, q, tol) for p, q in zip(x, y)):
            return f"row {i} differs: {x} vs {y}"
    return None


def spark_pdf(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=True) for r in rows], columns=df.columns) if rows else \
        pd.DataFrame(columns=df.columns)
