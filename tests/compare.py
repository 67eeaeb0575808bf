"""Order-insensitive comparison of a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row

TABLES = ("user_records", "message_records", "feed_responses", "vault_keys")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def canon(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, Row):
        return canon(v.asDict())
    if isinstance(v, dict):
        return {k: canon(x) for k, x in v.items()}
    if isinstance(v, (list, tuple, np.ndarray)):
        return [canon(x) for x in v]
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        rounded = round(float(v), 6)  # sums differ in their last digits with the order of their terms
        return int(rounded) if rounded.is_integer() else rounded
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        text = str(ts.to_datetime64().astype("datetime64[us]"))
        return text[:10] if text.endswith("T00:00:00.000000") else text
    if isinstance(v, datetime.date):
        return str(v)
    return v


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    out = df.astype(object).copy()
    for c in out.columns:
        out[c] = out[c].map(lambda v: repr(canon(v)))
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same(result: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    got = result.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    a, b = normalized(got), normalized(want)
    if not a.equals(b):
        merged = a.merge(b, how="outer", indicator=True)
        raise AssertionError("rows differ:\n" + merged[merged["_merge"] != "both"].head(10).to_string())
