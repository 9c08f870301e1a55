"""Multiset comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb
import pandas as pd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{tables_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        return (ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts).isoformat()
    return v


def rows(df: pd.DataFrame) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.itertuples(index=False))


def assert_same(spark_df, con, sql: str) -> int:
    got = spark_df.toPandas()
    exp = con.sql(sql).df()[list(got.columns)]
    g, e = rows(got), rows(exp)
    only_g, only_e = g - e, e - g
    assert not only_g and not only_e, (
        f"{sum(only_g.values())} rows only in Spark, e.g. {list(only_g)[:2]}; "
        f"{sum(only_e.values())} only in SQL, e.g. {list(only_e)[:2]}"
    )
    return sum(g.values())
