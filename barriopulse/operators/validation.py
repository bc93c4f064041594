"""Quality gates of Silver: required fields, then the city box.

The checks that accept rows are plain predicates, so Spark pushes them into the Parquet scan.
``status`` turns both into one label per row for the reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriopulse.operators.bronze import BRONZE_INGEST_SQL as _BRONZE
from barriopulse.schemas import PAYLOAD_COLUMNS
from barriopulse.settings import CITY_LAT_RANGE, CITY_LON_RANGE, REQUIRED_FIELDS

INVALID = "invalid"
OUTSIDE = "outside"
INSIDE = "inside"


def has_required(fields=REQUIRED_FIELDS) -> Column:
    """True iff every required field is non-null (empty text and NaN count as present)."""
    return reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in fields])


def accepts_point(lat_range=CITY_LAT_RANGE, lon_range=CITY_LON_RANGE) -> Column:
    """Both coordinates lie in their inclusive ranges; null for a null one. As a filter, this reaches the scan."""
    return F.col("latitude").between(*lat_range) & F.col("longitude").between(*lon_range)


def in_box(lat_range=CITY_LAT_RANGE, lon_range=CITY_LON_RANGE) -> Column:
    """Like ``accepts_point``, but false for a null coordinate, so that it can be negated."""
    return F.coalesce(accepts_point(lat_range, lon_range), F.lit(False))


def status(fields=REQUIRED_FIELDS, lat_range=CITY_LAT_RANGE, lon_range=CITY_LON_RANGE) -> Column:
    return (
        F.when(~has_required(fields), F.lit(INVALID))
        .when(~in_box(lat_range, lon_range), F.lit(OUTSIDE))
        .otherwise(F.lit(INSIDE))
    )


def reject_reason(fields=REQUIRED_FIELDS, lat_range=CITY_LAT_RANGE, lon_range=CITY_LON_RANGE) -> Column:
    """First reason a row fails validation, or null when it passes both checks."""
    all_null = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in PAYLOAD_COLUMNS])
    chain = F.when(all_null, F.lit("unreadable_payload"))
    for f in fields:
        chain = chain.when(F.col(f).isNull(), F.lit(f"missing_{f}"))
    return chain.when(~in_box(lat_range, lon_range), F.lit("outside_box"))


def reject_reasons(bronze: DataFrame, fields=REQUIRED_FIELDS, lat_range=CITY_LAT_RANGE, lon_range=CITY_LON_RANGE) -> DataFrame:
    return (
        bronze.select(reject_reason(fields, lat_range, lon_range).alias("reason"))
        .filter(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


# Reference SQL (DuckDB dialect, over geo_messages) for the two checks, built on the Bronze rows.

REQUIRED_SQL = (
    "(event_id IS NOT NULL AND user_id IS NOT NULL AND \"timestamp\" IS NOT NULL "
    "AND latitude IS NOT NULL AND longitude IS NOT NULL)"
)
IN_BOX_SQL = "coalesce(latitude BETWEEN -34.70 AND -34.53 AND longitude BETWEEN -58.53 AND -58.35, false)"

SPLIT_REQUIRED_SQL = f"SELECT *, {REQUIRED_SQL} AS passes FROM ({_BRONZE})"

SPLIT_BBOX_SQL = f"SELECT *, {IN_BOX_SQL} AS inside FROM ({_BRONZE}) WHERE {REQUIRED_SQL}"

ACCEPTED_SQL = f"SELECT * FROM ({_BRONZE}) WHERE {REQUIRED_SQL} AND {IN_BOX_SQL}"

REJECT_REASONS_SQL = f"""
SELECT reason, CAST(count(*) AS BIGINT) AS n_rows FROM (
  SELECT CASE
    WHEN event_id IS NULL AND user_id IS NULL AND "timestamp" IS NULL AND latitude IS NULL AND longitude IS NULL
         AND device_type IS NULL AND app_version IS NULL THEN 'unreadable_payload'
    WHEN event_id IS NULL THEN 'missing_event_id'
    WHEN user_id IS NULL THEN 'missing_user_id'
    WHEN "timestamp" IS NULL THEN 'missing_timestamp'
    WHEN latitude IS NULL THEN 'missing_latitude'
    WHEN longitude IS NULL THEN 'missing_longitude'
    WHEN NOT {IN_BOX_SQL} THEN 'outside_box'
  END AS reason
  FROM ({_BRONZE})
) WHERE reason IS NOT NULL
GROUP BY reason
"""
