"""Data-quality and inspection reports over Bronze, Silver, the user export and the zone map."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barriopulse.operators.bronze import BRONZE_INGEST_SQL as _BRONZE
from barriopulse.operators.dedup import DEDUP_EVENTS_SQL as _DEDUP
from barriopulse.operators.dedup import dedup_events
from barriopulse.operators.validation import ACCEPTED_SQL as _ACCEPTED
from barriopulse.operators.validation import INSIDE, INVALID, OUTSIDE, status
from barriopulse.schemas import PAYLOAD_COLUMNS
from barriopulse.settings import PipelineSettings

_MICROS_PER_HOUR = 3_600_000_000


def top_k(df: DataFrame, order: Sequence[Column], k: int, columns: Sequence[str]) -> DataFrame:
    """The first ``k`` rows under ``order`` with their 1-based ``rank``.

    Each task keeps only its own best ``k`` rows before they are merged, so the
    ranking never sorts the whole input; the rank is numbered over those k rows.
    """
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *columns)


def latest_events(bronze: DataFrame, k: int = 20) -> DataFrame:
    """Bronze rows with the greatest device-time *text* (not the parsed time), nulls last."""
    order = [F.col("timestamp").desc_nulls_last(), F.col("event_id").asc_nulls_last(), F.col("user_id").asc_nulls_last()]
    return bronze.select("event_id", "user_id", "timestamp").orderBy(*order).limit(k)


def preview_rows(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """A handful of rows projected to ``columns``, values copied unchanged."""
    return df.select(*columns).limit(k)


def bronze_partition_counts(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy("year", "month", "day", "hour").agg(F.count(F.lit(1)).alias("n_rows"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding an instant, independent of the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def quality_by_hour(bronze: DataFrame, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    """Validation outcome of every Bronze row per UTC hour of broker arrival.

    Only partial aggregates are shuffled: status counts per hour, and per hour
    the copies that deduplication keeps (whose window limits each event id to
    one row per task before its shuffle). Duplicates are the accepted rows of
    an hour minus its kept copies, so no event id, however often repeated, is
    ever gathered in one task.
    """
    st = status(settings.required_fields, settings.lat_range, settings.lon_range)
    hour = utc_hour_start("kafka_timestamp").alias("hour_start")
    counts = bronze.groupBy(hour).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(st == INVALID).alias("invalid"),
        F.count_if(st == OUTSIDE).alias("outside"),
        F.count_if(st == INSIDE).alias("_accepted"),
    )
    accepted = bronze.filter(st == INSIDE)
    kept = dedup_events(accepted).groupBy(hour).agg(F.count(F.lit(1)).alias("_kept"))
    kept_n = F.coalesce(F.col("_kept"), F.lit(0))
    return counts.join(kept, "hour_start", "left").select(
        "hour_start",
        "rows_read",
        "invalid",
        "outside",
        (F.col("_accepted") - kept_n).alias("duplicate"),
        kept_n.alias("kept"),
    )


def duplicate_events_report(bronze: DataFrame) -> DataFrame:
    """Event ids on two or more Bronze rows, before validation.

    Distinct payloads compare the seven fields with nulls equal to nulls and NaN
    equal to NaN, which is how Spark groups values.
    """
    payload = F.struct(*[F.col(c) for c in PAYLOAD_COLUMNS])
    return (
        bronze.filter(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(payload).alias("distinct_payloads"),
            F.min("kafka_timestamp").alias("first_arrival"),
            F.max("kafka_timestamp").alias("last_arrival"),
        )
        .filter(F.col("copies") >= 2)
    )


def _seconds_between(later: str, earlier: str) -> Column:
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1_000_000.0)


def late_arrivals(events: DataFrame, threshold_seconds: float = 3600) -> DataFrame:
    lag = _seconds_between("kafka_timestamp", "event_ts")
    return events.filter(F.col("event_ts").isNotNull() & (lag > threshold_seconds)).select(
        "event_id", "event_ts", "kafka_timestamp", lag.alias("lag_seconds")
    )


def future_events(events: DataFrame, threshold_seconds: float = 3600) -> DataFrame:
    lead = _seconds_between("event_ts", "kafka_timestamp")
    return events.filter(F.col("event_ts").isNotNull() & (lead > threshold_seconds)).select(
        "event_id", "user_id", "event_ts", "kafka_timestamp", lead.alias("lead_seconds")
    )


def unparseable_time_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("timestamp").isNotNull() & F.col("event_ts").isNull()).select("event_id", "timestamp")


def zone_geometry_check(zones: DataFrame) -> DataFrame:
    """Parts, rings, positions and ring closure of every feature's geometry."""
    g = F.col("geometry")
    rings = F.flatten(g)
    closed = F.forall(
        rings, lambda r: (F.size(r) >= 4) & (F.get(r, 0) == F.get(r, F.size(r) - 1))
    )
    return zones.select(
        "zone_order",
        "nombre",
        "geometry_type",
        F.when(g.isNull(), 0).otherwise(F.size(g)).cast("int").alias("n_parts"),
        F.when(g.isNull(), 0).otherwise(F.size(rings)).cast("int").alias("n_rings"),
        F.when(g.isNull(), 0)
        .otherwise(F.aggregate(rings, F.lit(0), lambda acc, r: acc + F.size(r)))
        .cast("int")
        .alias("n_vertices"),
        F.when(g.isNotNull(), closed).alias("all_closed"),
    )


def zone_profile(features: DataFrame, zones: DataFrame) -> DataFrame:
    """One row describing the map: features, property names, geometry types and zone names.

    The map is a small dimension (tens to thousands of features), so its names
    are gathered into one row on purpose.
    """
    props = F.from_json(F.get_json_object("feature", "$.properties"), "map<string,string>")
    keys = features.select(F.explode(F.map_keys(props)).alias("k")).agg(
        F.array_join(F.array_sort(F.collect_set("k")), "|").alias("property_names")
    )
    summary = zones.agg(
        F.count(F.lit(1)).alias("n_features"),
        F.array_join(F.array_sort(F.collect_set("geometry_type")), "|").alias("geometry_types"),
        F.array_join(F.array_sort(F.collect_list("nombre")), "|").alias("zone_names"),
        F.count_if(F.col("geometry").isNull()).alias("null_geometries"),
    )
    return summary.select(
        "n_features",
        keys.select("property_names").scalar().alias("property_names"),
        "geometry_types",
        "zone_names",
        "null_geometries",
    )


# Reference SQL (DuckDB dialect, over a view named zone_features) for the map checks above.
ZONE_GEOMETRY_CHECK_SQL = """
WITH f AS (
  SELECT feature_pos AS zone_order,
         json_extract_string(feature, '$.properties.nombre') AS nombre,
         json_extract_string(feature, '$.geometry.type') AS geometry_type,
         CASE json_extract_string(feature, '$.geometry.type')
           WHEN 'Polygon' THEN [CAST(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][][])]
           WHEN 'MultiPolygon' THEN CAST(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][][][])
         END AS parts
  FROM zone_features
), r AS (
  SELECT *, flatten(parts) AS rings FROM f
)
SELECT zone_order, nombre, geometry_type,
       CAST(coalesce(len(parts), 0) AS INTEGER) AS n_parts,
       CAST(coalesce(len(rings), 0) AS INTEGER) AS n_rings,
       CAST(coalesce(list_sum(list_transform(rings, lambda x: len(x))), 0) AS INTEGER) AS n_vertices,
       CASE WHEN parts IS NULL THEN NULL
            ELSE coalesce(list_bool_and(list_transform(rings, lambda x: len(x) >= 4 AND x[1] = x[len(x)])), true) END AS all_closed
FROM r
"""

ZONE_PROFILE_SQL = """
WITH keys AS (
  SELECT DISTINCT unnest(json_keys(feature, '$.properties')) AS k FROM zone_features
)
SELECT CAST(count(*) AS BIGINT) AS n_features,
       (SELECT string_agg(k, '|' ORDER BY k) FROM keys) AS property_names,
       (SELECT string_agg(DISTINCT t, '|' ORDER BY t)
          FROM (SELECT json_extract_string(feature, '$.geometry.type') AS t FROM zone_features) WHERE t IS NOT NULL)
         AS geometry_types,
       string_agg(json_extract_string(feature, '$.properties.nombre'), '|'
                  ORDER BY json_extract_string(feature, '$.properties.nombre')) AS zone_names,
       CAST(count(*) FILTER (WHERE json_extract_string(feature, '$.geometry.type') IS NULL) AS BIGINT) AS null_geometries
FROM zone_features
"""


# Reference SQL (DuckDB dialect, over geo_messages) for the Bronze reports above.
BRONZE_PARTITION_COUNTS_SQL = f"SELECT year, month, day, hour, CAST(count(*) AS BIGINT) AS n_rows FROM ({_BRONZE}) GROUP BY ALL"

LATEST_EVENTS_SQL = f"""
SELECT event_id, user_id, "timestamp" FROM ({_BRONZE})
ORDER BY "timestamp" DESC NULLS LAST, event_id ASC NULLS LAST, user_id ASC NULLS LAST
LIMIT 20
"""

DUPLICATE_EVENTS_REPORT_SQL = f"""
SELECT event_id,
       CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT struct_pack(event_id, user_id, "timestamp", latitude, longitude, device_type, app_version))
            AS BIGINT) AS distinct_payloads,
       min(kafka_timestamp) AS first_arrival,
       max(kafka_timestamp) AS last_arrival
FROM ({_BRONZE})
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) >= 2
"""

UNPARSEABLE_TIME_EVENTS_SQL = f'SELECT event_id, "timestamp" FROM ({_DEDUP}) WHERE "timestamp" IS NOT NULL AND event_ts IS NULL'

LATE_ARRIVALS_SQL = f"""
SELECT event_id, event_ts, kafka_timestamp, (epoch_us(kafka_timestamp) - epoch_us(event_ts)) / 1000000.0 AS lag_seconds
FROM ({_DEDUP})
WHERE event_ts IS NOT NULL AND (epoch_us(kafka_timestamp) - epoch_us(event_ts)) / 1000000.0 > 3600
"""

FUTURE_EVENTS_SQL = f"""
SELECT event_id, user_id, event_ts, kafka_timestamp, (epoch_us(event_ts) - epoch_us(kafka_timestamp)) / 1000000.0 AS lead_seconds
FROM ({_DEDUP})
WHERE event_ts IS NOT NULL AND (epoch_us(event_ts) - epoch_us(kafka_timestamp)) / 1000000.0 > 3600
"""

QUALITY_BY_HOUR_SQL = f"""
WITH kept AS (
  SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY kafka_timestamp ASC NULLS FIRST, user_id ASC NULLS FIRST, "timestamp" ASC NULLS FIRST,
             latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, device_type ASC NULLS FIRST,
             app_version ASC NULLS FIRST
  ) AS rn
  FROM ({_ACCEPTED})
), labelled AS (
  SELECT kafka_timestamp, CASE WHEN rn = 1 THEN 'kept' ELSE 'duplicate' END AS st FROM kept
  UNION ALL
  SELECT kafka_timestamp,
         CASE WHEN event_id IS NULL OR user_id IS NULL OR "timestamp" IS NULL OR latitude IS NULL OR longitude IS NULL
              THEN 'invalid' ELSE 'outside' END
  FROM ({_BRONZE}) b
  WHERE NOT (event_id IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL AND latitude IS NOT NULL
             AND longitude IS NOT NULL
             AND coalesce(latitude BETWEEN -34.70 AND -34.53 AND longitude BETWEEN -58.53 AND -58.35, false))
)
SELECT to_timestamp((epoch_us(kafka_timestamp) // 3600000000) * 3600) AS hour_start,
       CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE st = 'invalid') AS BIGINT) AS invalid,
       CAST(count(*) FILTER (WHERE st = 'outside') AS BIGINT) AS outside,
       CAST(count(*) FILTER (WHERE st = 'duplicate') AS BIGINT) AS duplicate,
       CAST(count(*) FILTER (WHERE st = 'kept') AS BIGINT) AS kept
FROM labelled
GROUP BY 1
"""
