"""Runs a job on Spark and its reference SQL on DuckDB over the same
Parquet tables, and compares the two results row by row."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("stock_bars", "index_bars", "landing")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat() if not isinstance(v, str) else v
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame, cols: list[str], nan_is_null: set[str] = frozenset()) -> list[tuple]:
    """Rows as tuples; in ``nan_is_null`` columns (integers that pandas
    widened to floats to hold nulls) NaN means null."""
    out = []
    for rec in df[cols].astype(object).itertuples(index=False):
        row = []
        for c, v in zip(cols, rec):
            if c in nan_is_null and isinstance(v, float) and math.isnan(v):
                row.append(None)
            elif not isinstance(v, (str, float)) and pd.isna(v):
                row.append(None)
            else:
                row.append(_norm(v))
        out.append(tuple(row))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if isinstance(v, str) else (2, v) for v in row)


def _close(a, b, rel: float) -> bool:
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return False


def compare(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rel: float = 1e-9) -> list[str]:
    """Differences between the two frames (empty when they agree)."""
    problems = []
    if list(spark_df.columns) != list(duck_df.columns):
        return [f"columns differ: {list(spark_df.columns)} vs {list(duck_df.columns)}"]
    if len(spark_df) != len(duck_df):
        problems.append(f"row count {len(spark_df)} vs {len(duck_df)}")
    cols = list(spark_df.columns)
    not_float = {c for c in cols if duck_df[c].dtype.kind != "f"}
    a = sorted(_rows(spark_df, cols, not_float), key=_key)
    b = sorted(_rows(duck_df, cols, not_float), key=_key)
    for ra, rb in zip(a, b):
        if len(problems) > 5:
            break
        if not all(_close(x, y, rel) for x, y in zip(ra, rb)):
            problems.append(f"row differs: {ra} vs {rb}")
    return problems
