"""Layer tables addressed by path, read back with their declared schema and column order."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barriopulse.schemas import BRONZE_SCHEMA, SILVER_SCHEMA


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a stored table; with ``schema``, partition values get their declared types and order.

    Partitioned Parquet stores partition columns in folder names, so their types
    would otherwise be inferred and the columns would come back last.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if schema is not None:
        df = df.select(*[F.col(f.name) for f in schema.fields])
    return df


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether a table has been written at ``path`` yet."""
    try:
        spark.read.format(fmt).load(path).schema
    except AnalysisException:
        return False
    return True


def read_bronze(
    spark: SparkSession,
    path: str,
    first_date: dt.date | str | None = None,
    last_date: dt.date | str | None = None,
    fmt: str = "parquet",
    newer_than: int | None = None,
    with_file: bool = False,
) -> DataFrame:
    """The Bronze table, optionally limited to an inclusive range of UTC event dates.

    ``newer_than`` leaves out files that were written up to that time (microseconds since 1970)
    without opening them. ``with_file`` adds each row's data file as ``file``.

    The range is also expressed on the year/month/day partition columns so that
    the scan skips folders outside it, a day wider since they may follow another
    time zone; rows with a null event time never match.
    """
    df = spark.read.format(fmt).schema(BRONZE_SCHEMA).load(path)
    if newer_than is not None:
        df = df.filter(F.col("_metadata.file_modification_time") > F.timestamp_micros(F.lit(newer_than)))
    df = df.select(*BRONZE_SCHEMA.names, *([F.col("_metadata.file_path").alias("file")] if with_file else []))
    if first_date is None and last_date is None:
        return df
    lo = dt.date.fromisoformat(str(first_date)) if first_date is not None else None
    hi = dt.date.fromisoformat(str(last_date)) if last_date is not None else None
    cond = F.col("event_ts").isNotNull()
    day = dt.timedelta(days=1)
    part_date = F.make_date("year", "month", "day")
    if lo is not None:
        start = dt.datetime.combine(lo, dt.time(), dt.timezone.utc)
        cond &= (F.col("event_ts") >= F.lit(start)) & (F.col("year") >= (lo - day).year) & (part_date >= F.lit(lo - day))
    if hi is not None:
        end = dt.datetime.combine(hi + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        cond &= (F.col("event_ts") < F.lit(end)) & (F.col("year") <= (hi + day).year) & (part_date <= F.lit(hi + day))
    return df.filter(cond)


def newest_file(spark: SparkSession, path: str, fmt: str = "parquet") -> int | None:
    """When the table's newest file was written, in microseconds since 1970; None without a table or rows."""
    if not table_exists(spark, path, fmt):
        return None
    return spark.read.format(fmt).load(path).agg(F.max(F.unix_micros("_metadata.file_modification_time"))).first()[0]


def read_silver(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, SILVER_SCHEMA, fmt)
