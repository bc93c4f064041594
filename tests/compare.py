"""Order-insensitive comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def spark_rows(df: DataFrame) -> pd.DataFrame:
    """Collect with instants as UTC microseconds, so the session time zone cannot matter."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols).toPandas()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return "<null>"
    if isinstance(v, float):
        if math.isnan(v):
            # pandas turns nulls of numeric columns into NaN, so the two cannot be told apart here.
            return "<null>"
        if v.is_integer():
            return str(int(v))
        return repr(round(v, 9))
    if isinstance(v, pd.Timestamp):
        return str(int(v.value // 1000))
    if isinstance(v, dt.datetime):
        return str(int(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bytes):
        return v.hex()
    if hasattr(v, "item"):
        return _norm(v.item())
    return str(v)


def as_bag(frame: pd.DataFrame, columns) -> pd.Series:
    rows = frame[list(columns)].astype(object)
    keys = ["\x1f".join(_norm(v) for v in row) for row in rows.itertuples(index=False, name=None)]
    return pd.Series(keys).value_counts()


def bag_diff(got: pd.DataFrame, expected: pd.DataFrame, columns) -> pd.DataFrame:
    g = as_bag(got, columns).rename("got")
    e = as_bag(expected, columns).rename("expected")
    m = pd.concat([g, e], axis=1).fillna(0)
    return m[m["got"] != m["expected"]]


def assert_same_bag(got_df: DataFrame, expected: pd.DataFrame, columns=None) -> None:
    columns = list(columns or got_df.columns)
    got = spark_rows(got_df)
    diff = bag_diff(got, expected, columns)
    assert diff.empty, f"{len(diff)} differing rows, e.g.\n{diff.head(10)}"
