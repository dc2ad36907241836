"""Order-insensitive comparison of result rows from Spark and DuckDB."""

import datetime
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.7g}")
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def _sort(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df):
    return _sort([tuple(norm(x) for x in r) for r in df.collect()])


def duck_connection(data_dir):
    con = duckdb.connect()
    for p in glob.glob(os.path.join(data_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    return con


def duck_rows(con, sql):
    return _sort([tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()])
