"""Topic envelopes to Bronze rows: decode the payload, parse device time, add partition values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriopulse.functions.payload import decoded_payload, payload_fields
from barriopulse.functions.timefields import local_date, local_hour, parse_instant
from barriopulse.schemas import BRONZE_COLUMNS


def decode_events(envelope: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Seven flat payload columns plus ``kafka_timestamp`` (the broker time) per message.

    ``keep`` names envelope columns to carry along, e.g. ``partition`` and ``offset``.

    The parsed struct is produced by a generator (``inline`` of a one-element
    array). Filters on payload fields, such as the required-field check, then
    stay above it; through a plain projection the optimizer would copy
    ``from_json`` into every such predicate and parse each message once per
    field.
    """
    row = F.struct(decoded_payload("value").alias("payload"), F.col("timestamp").alias("kafka_timestamp"))
    return envelope.select(*[F.col(c) for c in keep], F.inline(F.array(row))).select(
        *[F.col(c) for c in keep], *payload_fields("payload"), "kafka_timestamp"
    )


def with_event_time(df: DataFrame, text_col: str = "timestamp", out_col: str = "event_ts") -> DataFrame:
    return df.withColumn(out_col, parse_instant(text_col))


def with_partition_columns(df: DataFrame, ts_col: str = "event_ts", time_zone: str = "UTC") -> DataFrame:
    """year, month, day and hour of the event time in ``time_zone``; all null for a null time."""
    d = local_date(ts_col, time_zone)
    return df.withColumns(
        {
            "year": F.year(d),
            "month": F.month(d),
            "day": F.dayofmonth(d),
            "hour": local_hour(ts_col, time_zone),
        }
    )


def to_bronze(envelope: DataFrame, time_zone: str = "UTC", keep: tuple[str, ...] = ()) -> DataFrame:
    """The 13 Bronze columns for every message; nothing is dropped or merged."""
    df = with_partition_columns(with_event_time(decode_events(envelope, keep)), time_zone=time_zone)
    return df.select(*[F.col(c) for c in keep], *BRONZE_COLUMNS)


# Reference SQL (DuckDB dialect, over a view named geo_messages) for the Bronze rows: the payload
# fields by JSON type, the device time when it has the ISO layout with a zone, and UTC calendar parts.
BRONZE_ROWS_SQL = r"""
WITH raw AS (
  SELECT "partition", "offset", "timestamp" AS kafka_timestamp, try(decode(value)) AS s FROM geo_messages
), obj AS (
  SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS o FROM raw
), fields AS (
  SELECT "partition", "offset",
    CASE WHEN json_type(o, '$.event_id') = 'VARCHAR' THEN json_extract_string(o, '$.event_id') END AS event_id,
    CASE WHEN json_type(o, '$.user_id') = 'VARCHAR' THEN json_extract_string(o, '$.user_id') END AS user_id,
    CASE WHEN json_type(o, '$.timestamp') = 'VARCHAR' THEN json_extract_string(o, '$.timestamp') END AS "timestamp",
    CASE WHEN json_type(o, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(o, '$.latitude') AS DOUBLE) END AS latitude,
    CASE WHEN json_type(o, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(o, '$.longitude') AS DOUBLE) END AS longitude,
    CASE WHEN json_type(o, '$.device_type') = 'VARCHAR' THEN json_extract_string(o, '$.device_type') END AS device_type,
    CASE WHEN json_type(o, '$.app_version') = 'VARCHAR' THEN json_extract_string(o, '$.app_version') END AS app_version,
    kafka_timestamp
  FROM obj
), timed AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
         THEN try_cast("timestamp" AS TIMESTAMPTZ) END AS event_ts
  FROM fields
)
SELECT *,
  CAST(year(event_ts AT TIME ZONE 'UTC') AS INTEGER) AS year,
  CAST(month(event_ts AT TIME ZONE 'UTC') AS INTEGER) AS month,
  CAST(day(event_ts AT TIME ZONE 'UTC') AS INTEGER) AS day,
  CAST(hour(event_ts AT TIME ZONE 'UTC') AS INTEGER) AS hour
FROM timed
"""

_BRONZE_COLS_SQL = (
    'event_id, user_id, "timestamp", latitude, longitude, device_type, app_version, '
    "kafka_timestamp, event_ts, year, month, day, hour"
)

DECODE_EVENTS_SQL = f"""
SELECT "partition", "offset", event_id, user_id, "timestamp", latitude, longitude, device_type, app_version, kafka_timestamp
FROM ({BRONZE_ROWS_SQL})
"""

PARSE_EVENT_TIME_SQL = f'SELECT "partition", "offset", "timestamp", event_ts FROM ({BRONZE_ROWS_SQL})'

PARTITION_COLUMNS_SQL = f'SELECT "partition", "offset", event_ts, year, month, day, hour FROM ({BRONZE_ROWS_SQL})'

CALENDAR_COLUMNS_SQL = f"""
SELECT "partition", "offset", event_ts,
  CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS fecha,
  CAST(hour(event_ts AT TIME ZONE 'UTC') AS INTEGER) AS hora_del_dia,
  dayname(event_ts AT TIME ZONE 'UTC') AS dia_semana
FROM ({BRONZE_ROWS_SQL})
"""

BRONZE_INGEST_SQL = f"SELECT {_BRONZE_COLS_SQL} FROM ({BRONZE_ROWS_SQL})"
