"""Audience metrics over Silver.

Every metric is a ``groupBy`` with partial aggregation, so at most one row per
group and task crosses the shuffle whatever the skew of the input. Exact
distinct counts are rewritten by Spark into a two-step aggregation keyed first
by (group, user), which also collapses a user who sends a large share of pings
before the second shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriopulse.operators.silver import SILVER_SQL


def located(silver: DataFrame) -> DataFrame:
    """Silver rows that a neighbourhood contains: the input of every Gold table."""
    return silver.filter(F.col("barrio").isNotNull())


def unlocated(silver: DataFrame) -> DataFrame:
    return silver.filter(F.col("barrio").isNull())


def _events() -> F.Column:
    return F.count(F.lit(1)).alias("total_eventos")


def metrics_by_barrio(silver: DataFrame) -> DataFrame:
    return (
        located(silver)
        .groupBy("fecha", "barrio", "comuna")
        .agg(_events(), F.count_distinct("user_id").alias("usuarios_unicos"))
    )


def metrics_by_segment_hour(silver: DataFrame) -> DataFrame:
    return located(silver).groupBy("segmento", "hora_del_dia", "barrio").agg(_events())


def metrics_by_age_weekday(silver: DataFrame) -> DataFrame:
    return located(silver).groupBy("rango_etario", "dia_semana", "barrio").agg(_events())


def metrics_by_comuna_day(silver: DataFrame) -> DataFrame:
    """Events and distinct users per date and district, recounted over the whole district."""
    return (
        located(silver)
        .groupBy("fecha", "comuna")
        .agg(_events(), F.count_distinct("user_id").alias("usuarios_unicos"))
    )


def daily_active_users(silver: DataFrame) -> DataFrame:
    return silver.groupBy("fecha").agg(_events(), F.count_distinct("user_id").alias("usuarios_unicos"))


def zone_distribution(silver: DataFrame) -> DataFrame:
    """Silver rows per neighbourhood, with events in no zone as a null group."""
    return silver.groupBy("barrio").agg(F.count(F.lit(1)).alias("count"))


def zone_coverage(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Every zone name on the map with its Silver event count, zero included."""
    names = zones.filter(F.col("nombre").isNotNull()).groupBy("nombre").agg(F.min("comuna").alias("comuna"))
    counts = located(silver).groupBy("barrio").agg(F.count(F.lit(1)).alias("events"))
    return (
        names.join(counts, names["nombre"] == counts["barrio"], "left")
        .select(names["nombre"].alias("barrio"), "comuna", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))
    )


def night_or_weekend(silver: DataFrame, night_hours, weekend_days) -> DataFrame:
    """Silver rows at night or at the weekend, with or without a zone."""
    cond = F.col("hora_del_dia").isin(*night_hours) | F.col("dia_semana").isin(*weekend_days)
    return silver.filter(cond).select("event_id", "segmento", "rango_etario", "hora_del_dia", "dia_semana", "barrio")


# Reference SQL (DuckDB dialect, over the three input tables) for the metrics above.
_LOCATED = f"SELECT * FROM ({SILVER_SQL}) WHERE barrio IS NOT NULL"

METRICS_BY_BARRIO_SQL = f"""
SELECT fecha, barrio, comuna, CAST(count(*) AS BIGINT) AS total_eventos,
       CAST(count(DISTINCT user_id) AS BIGINT) AS usuarios_unicos
FROM ({_LOCATED}) GROUP BY ALL
"""

METRICS_BY_SEGMENT_HOUR_SQL = f"""
SELECT segmento, hora_del_dia, barrio, CAST(count(*) AS BIGINT) AS total_eventos FROM ({_LOCATED}) GROUP BY ALL
"""

METRICS_BY_AGE_WEEKDAY_SQL = f"""
SELECT rango_etario, dia_semana, barrio, CAST(count(*) AS BIGINT) AS total_eventos FROM ({_LOCATED}) GROUP BY ALL
"""

METRICS_BY_COMUNA_DAY_SQL = f"""
SELECT fecha, comuna, CAST(count(*) AS BIGINT) AS total_eventos,
       CAST(count(DISTINCT user_id) AS BIGINT) AS usuarios_unicos
FROM ({_LOCATED}) GROUP BY ALL
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT fecha, CAST(count(*) AS BIGINT) AS total_eventos, CAST(count(DISTINCT user_id) AS BIGINT) AS usuarios_unicos
FROM ({SILVER_SQL}) GROUP BY ALL
"""

ZONE_DISTRIBUTION_SQL = f'SELECT barrio, CAST(count(*) AS BIGINT) AS "count" FROM ({SILVER_SQL}) GROUP BY ALL'

ZONE_COVERAGE_SQL = f"""
WITH names AS (
  SELECT json_extract_string(feature, '$.properties.nombre') AS barrio,
         min(json_extract_string(feature, '$.properties.comuna')) AS comuna
  FROM zone_features GROUP BY 1 HAVING barrio IS NOT NULL
), counts AS (
  SELECT barrio, count(*) AS n FROM ({_LOCATED}) GROUP BY barrio
)
SELECT names.barrio, names.comuna, CAST(coalesce(counts.n, 0) AS BIGINT) AS events
FROM names LEFT JOIN counts ON names.barrio = counts.barrio
"""

LOCATED_EVENTS_SQL = _LOCATED

UNLOCATED_EVENTS_SQL = f"SELECT event_id, user_id, latitude, longitude FROM ({SILVER_SQL}) WHERE barrio IS NULL"

NIGHT_OR_WEEKEND_SQL = f"""
SELECT event_id, segmento, rango_etario, hora_del_dia, dia_semana, barrio FROM ({SILVER_SQL})
WHERE hora_del_dia >= 22 OR hora_del_dia <= 5 OR dia_semana IN ('Saturday', 'Sunday')
"""

INACTIVE_USERS_SQL = f"""
SELECT DISTINCT user_id FROM app_users
WHERE user_id NOT IN (SELECT user_id FROM ({SILVER_SQL}) WHERE user_id IS NOT NULL)
"""
