"""One row per event id: the earliest broker arrival wins, ties broken on the other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barriopulse.operators.validation import ACCEPTED_SQL as _ACCEPTED
from barriopulse.schemas import BRONZE_COLUMNS


def arrival_order(key: str = "event_id", columns=BRONZE_COLUMNS) -> list[Column]:
    """Earliest ``kafka_timestamp`` first, then the remaining columns in order, nulls first."""
    rest = [c for c in columns if c not in (key, "kafka_timestamp")]
    return [F.col("kafka_timestamp").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in rest]


def is_kept_copy(key: str = "event_id", columns=BRONZE_COLUMNS) -> Column:
    """True on the row that deduplication keeps within its ``key`` group."""
    w = Window.partitionBy(key).orderBy(*arrival_order(key, columns))
    return F.row_number().over(w) == 1


def dedup_events(valid: DataFrame, key: str = "event_id") -> DataFrame:
    """Keep one row per ``key``, choosing deterministically.

    The rows are shuffled once by ``key`` and ranked inside each group; Spark
    limits each group to its first row before the shuffle where it can. Run the
    required-field check first: all null keys would otherwise form one group.
    """
    cols = valid.columns
    return valid.withColumn("_keep", is_kept_copy(key, cols)).filter("_keep").drop("_keep")


# Reference SQL (DuckDB dialect, over geo_messages): the copy each event id keeps.

DEDUP_EVENTS_SQL = f"""
SELECT event_id, user_id, "timestamp", latitude, longitude, device_type, app_version,
       kafka_timestamp, event_ts, year, month, day, hour
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY kafka_timestamp ASC NULLS FIRST, user_id ASC NULLS FIRST, "timestamp" ASC NULLS FIRST,
             latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, device_type ASC NULLS FIRST,
             app_version ASC NULLS FIRST
  ) AS rn
  FROM ({_ACCEPTED})
) WHERE rn = 1
"""
