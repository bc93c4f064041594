"""Bronze to Silver as one lazy plan: validate, deduplicate, add calendar, zone and user columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriopulse.functions.timefields import local_date, local_hour, weekday_name
from barriopulse.operators.dedup import dedup_events
from barriopulse.operators.spatial import ZONE_HITS_SQL, locate_zones
from barriopulse.operators.users import join_users
from barriopulse.operators.validation import accepts_point, has_required
from barriopulse.schemas import SILVER_COLUMNS
from barriopulse.settings import PipelineSettings


def with_calendar(df: DataFrame, ts_col: str = "event_ts", time_zone: str = "UTC") -> DataFrame:
    """fecha, hora_del_dia and the English weekday name of the event time in ``time_zone``."""
    fecha = local_date(ts_col, time_zone)
    return df.withColumns(
        {"fecha": fecha, "hora_del_dia": local_hour(ts_col, time_zone), "dia_semana": weekday_name(fecha)}
    )


def accepted(bronze: DataFrame, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    """Bronze rows passing both checks, before deduplication."""
    return bronze.filter(has_required(settings.required_fields) & accepts_point(settings.lat_range, settings.lon_range))


def enrich(kept: DataFrame, users: DataFrame, zones: DataFrame, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    """Calendar, zone and user columns for deduplicated (or streamed) Bronze rows.

    Points are located before the user join, so each event is tested once even
    when its user id is on several user rows.
    """
    cal = with_calendar(kept, time_zone=settings.time_zone)
    placed = locate_zones(cal, zones, settings)
    return join_users(placed, users, settings).select(*SILVER_COLUMNS)


def build_silver(
    bronze: DataFrame, users: DataFrame, zones: DataFrame, settings: PipelineSettings = PipelineSettings()
) -> DataFrame:
    return enrich(dedup_events(accepted(bronze, settings)), users, zones, settings)


def silver_report(silver: DataFrame, users: DataFrame) -> DataFrame:
    """Events whose user is unknown (by key) and events without a zone, in one row."""
    known = users.select("user_id").distinct().withColumn("_known", F.lit(True))
    flagged = silver.join(known, "user_id", "left")
    return flagged.agg(
        F.count_if(F.col("_known").isNull()).alias("unknown_user_events"),
        F.count_if(F.col("barrio").isNull()).alias("unlocated_events"),
    )


# Reference SQL (DuckDB dialect, over geo_messages, app_users and zone_features): the Silver rows.
SILVER_SQL = f"""
SELECT h.user_id, h.event_id, h."timestamp", h.latitude, h.longitude, h.device_type, h.app_version,
       h.kafka_timestamp, h.event_ts, h.year, h.month, h.day, h.hour,
       CAST(h.event_ts AT TIME ZONE 'UTC' AS DATE) AS fecha,
       CAST(hour(h.event_ts AT TIME ZONE 'UTC') AS INTEGER) AS hora_del_dia,
       dayname(h.event_ts AT TIME ZONE 'UTC') AS dia_semana,
       u.nombre, u.edad, u.rango_etario, u.genero, u.segmento, u.fecha_alta, u.provincia,
       h.barrio, h.comuna
FROM ({ZONE_HITS_SQL}) h
LEFT JOIN app_users u ON h.user_id = u.user_id
"""
