"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duckdb_rows(data_dir: str, sql: str, tables=("position_reports", "report_lines", "control_sections")) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return (1, v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 6))
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return (1, round(v, 6))
    if pd.isna(v) if not isinstance(v, (list, tuple, dict)) else False:
        return (0, "")
    return (1, v)


def as_multiset(df: pd.DataFrame, columns) -> list:
    rows = []
    for rec in df[list(columns)].itertuples(index=False):
        rows.append(tuple(_norm(v) for v in rec))
    return sorted(rows, key=repr)


def assert_same_rows(spark_df, expected: pd.DataFrame, float_tol: float = 1e-9):
    columns = spark_df.columns
    got = spark_df.toPandas()
    assert list(expected.columns) == list(columns), (list(expected.columns), columns)
    a = as_multiset(got, columns)
    b = as_multiset(expected, columns)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert x == y, (x, y)
