"""Writers for the layer tables.

Partitioned writes first ask Spark to rebalance rows on the partition columns,
so each folder receives few, well-sized files; adaptive execution splits a
partition that a hot value (one busy date or zone) would otherwise make huge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barriopulse.schemas import BRONZE_COLUMNS, PARTITION_COLUMNS


def _writer(df: DataFrame, mode: str, partition_by: Sequence[str], fmt: str, options: dict | None):
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.format(fmt).mode(mode)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def append_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = PARTITION_COLUMNS,
    fmt: str = "parquet",
    options: dict | None = None,
) -> None:
    """Append rows under partition folders; null partition values go to the null folder."""
    _writer(df, "append", partition_by, fmt, options).save(path)


def append_bronze(bronze: DataFrame, path: str, fmt: str = "parquet") -> None:
    append_partitioned(bronze.select(*BRONZE_COLUMNS), path, PARTITION_COLUMNS, fmt)


def append_if_rows(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> bool:
    """Append ``df`` only when it has at least one row; returns whether it wrote.

    The emptiness check reads at most one row, so an empty reject set never
    creates a table and a non-empty one costs a single extra short job.
    """
    if df.isEmpty():
        return False
    _writer(df, "append", (), fmt, options).save(path)
    return True


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    options: dict | None = None,
) -> None:
    """Overwrite a whole table, its rows and its schema, in static partition-overwrite mode.

    Every partition of the old table disappears, including those absent from
    ``df``. Table formats with schema enforcement are told to replace the schema.
    """
    opts = dict(options or {})
    opts.setdefault("partitionOverwriteMode", "static")
    if fmt == "delta":
        opts.setdefault("overwriteSchema", "true")
    _writer(df, "overwrite", partition_by, fmt, opts).save(path)
