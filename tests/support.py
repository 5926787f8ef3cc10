"""Comparing a Spark result with expected-answer SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for fname in os.listdir(data_dir):
        if fname.endswith(".parquet"):
            name = fname[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{fname}')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb_connection(data_dir)
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _canon(v, float_digits: int):
    if v is None:
        return "NULL"
    if isinstance(v, np.float32):
        if math.isnan(v):
            return "NULL"
        if float(v).is_integer():
            return str(int(v))
        return format(float(v), ".7g")
    if isinstance(v, (float, np.floating, decimal.Decimal)):
        v = float(v)
        if math.isnan(v):
            return "NULL"
        if v.is_integer() and abs(v) < 2**53:
            return str(int(v))
        return format(v, f".{float_digits}g")
    if isinstance(v, (pd.Timestamp, dt.datetime, np.datetime64)):
        v = pd.Timestamp(v)
        if v is pd.NaT:
            return "NULL"
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        # Dates and midnight timestamps print alike on both sides.
        if v == v.normalize():
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (np.integer,)):
        return str(int(v))
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    if v is pd.NaT:
        return "NULL"
    try:
        if pd.isna(v):
            return "NULL"
    except (TypeError, ValueError):
        pass
    return str(v)


def rows_of(pdf: pd.DataFrame, float_digits: int = 12) -> Counter:
    cols = list(pdf.columns)
    out = Counter()
    for rec in pdf.itertuples(index=False, name=None):
        out[tuple(_canon(v, float_digits) for v in rec)] += 1
    assert len(cols) == len(set(cols))
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, float_digits: int = 12) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got, float_digits), rows_of(expected, float_digits)
    missing = b - a
    extra = a - b
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}")


def assert_matches_sql(spark_df, data_dir: str, sql: str, float_digits: int = 12) -> None:
    assert_same_rows(spark_df, run_sql(data_dir, sql), float_digits)
