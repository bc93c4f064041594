"""The user export: UTF-8 CSV with a header line, read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriopulse.schemas import USER_COLUMNS, USERS_SCHEMA

# CSV settings shared by the writer and the reader so that a round trip is exact:
# blanks are kept, nulls are empty fields, and text is always quoted when needed.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
}


def read_users_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed user rows from CSV; no inference, so ids and dates never change type."""
    opts = dict(CSV_OPTIONS)
    opts["enforceSchema"] = "true"
    return spark.read.options(**opts).schema(USERS_SCHEMA).csv(path).select(*USER_COLUMNS)


def write_users_csv(users: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write users as UTF-8 CSV with a header; fields holding commas or quotes are quoted."""
    opts = {k: v for k, v in CSV_OPTIONS.items() if k not in ("multiLine", "mode")}
    users.select(*[F.col(c) for c in USER_COLUMNS]).write.mode(mode).options(**opts).csv(path)
