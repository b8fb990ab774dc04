"""Multiset comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import pandas as pd

import tidemark

TABLES = (
    "price_files",
    "price_lines",
    "refresh_requests",
    "fetch_batches",
    "vendor_bars",
    "service_requests",
)
SQL_ROOT = Path(tidemark.__file__).parent


def reference_sql(name: str) -> str:
    (path,) = list(SQL_ROOT.rglob(f"{name}.sql"))
    return path.read_text()


def run_sql(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, (pd.Timestamp, datetime.date)):
        return str(pd.Timestamp(v))
    return v


def rows_of(df: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        vals = []
        for v in rec:
            if v is not None and not isinstance(v, (list, tuple, str)) and pd.isna(v) is True:
                v = None
            vals.append(_norm(v, digits))
        out.append(tuple(vals))
    return sorted(out, key=repr)


def spark_rows(df) -> pd.DataFrame:
    data = [tuple(r) for r in df.collect()]
    return pd.DataFrame(data, columns=df.columns, dtype=object)


def assert_same(spark_df, expected: pd.DataFrame, digits: int = 9) -> None:
    got = spark_rows(spark_df)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got, digits), rows_of(expected.astype(object), digits)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:5]
