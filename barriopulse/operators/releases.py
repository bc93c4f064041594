"""Tables for readers outside the lake: a dashboard's cube of counts, and daily counts without small groups."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriopulse.operators.metrics import LOCATED_EVENTS_SQL, located
from barriopulse.operators.spatial import ZONE_HITS_SQL

CUBE_COLUMNS = ("fecha", "comuna", "barrio", "segmento", "rango_etario")
#: Every choice of filters: with or without date, tier and age band, for the city, a district or a neighbourhood.
CUBE_LEVELS = tuple(
    (*date, *place, *tier, *band)
    for date, place, tier, band in product(
        ((), ("fecha",)), ((), ("comuna",), ("comuna", "barrio")), ((), ("segmento",)), ((), ("rango_etario",))
    )
)


def dashboard_cube(silver: DataFrame) -> DataFrame:
    """Events and exact distinct users at every level of detail: nivel, the five columns, total_eventos, usuarios_unicos.

    ``nivel`` names the columns in use, joined by "+", or is "total"; the others are null. Distinct
    users can't be summed from one level to the next, so each level counts its own. Events are
    first reduced to one row per user and group, and only these rows are repeated for every level.
    """
    visits = located(silver).groupBy(*CUBE_COLUMNS, "user_id").agg(F.count("*").alias("n"))
    levels = F.explode(F.array(*(F.array(*map(F.lit, level)).cast("array<string>") for level in CUBE_LEVELS)))
    leveled = visits.withColumn("level", levels)
    used = [F.when(F.array_contains("level", c), F.col(c)).alias(c) for c in CUBE_COLUMNS]
    name = F.when(F.size("level") == 0, "total").otherwise(F.array_join("level", "+")).alias("nivel")
    people = leveled.select(name, *used, "user_id", "n").groupBy("nivel", *CUBE_COLUMNS, "user_id").agg(F.sum("n").alias("n"))
    return people.groupBy("nivel", *CUBE_COLUMNS).agg(
        F.sum("n").alias("total_eventos"), F.count("user_id").alias("usuarios_unicos")
    )


def daily_visits(placed: DataFrame) -> DataFrame:
    """Events per date, neighbourhood and person: fecha, comuna, barrio, persona, eventos.

    User ids that differ only in case or outer spaces are one person.
    """
    dated = placed.filter("barrio IS NOT NULL AND event_ts IS NOT NULL")
    person = F.lower(F.trim("user_id")).alias("persona")
    return dated.groupBy("fecha", "comuna", "barrio", person).agg(F.count("*").alias("eventos"))


def partner_daily_counts(visits: DataFrame, k: int = 10) -> DataFrame:
    """Daily counts in which no row stands for fewer than ``k`` people: nivel, fecha, comuna, barrio, total_eventos, personas.

    Neighbourhoods with fewer are pooled by district, districts that still have fewer by
    date; what then remains is left out. No event counts twice. ``visits`` is a
    stored table as ``daily_visits`` makes it, since every level reads it.
    """
    released = []
    keys = ["fecha", "comuna", "barrio"]
    for level in ("barrio", "comuna", "ciudad"):
        groups = visits.groupBy(*keys).agg(F.sum("eventos").alias("total_eventos"), F.count_distinct("persona").alias("personas"))
        unused = [F.lit(None).cast("string").alias(c) for c in ("comuna", "barrio") if c not in keys]
        columns = [F.lit(level).alias("nivel"), *keys, *unused, "total_eventos", "personas"]
        released.append(groups.filter(F.col("personas") >= k).select(*columns))
        small = groups.filter(F.col("personas") < k).select(*(F.col(c).alias(f"small_{c}") for c in keys))
        same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"small_{c}")) for c in keys))
        visits = visits.join(small, same, "left_semi")
        keys = keys[:-1]
    return reduce(DataFrame.unionByName, released)


# Reference SQL (DuckDB dialect, over geo_messages, app_users and zone_features) for the tables above.

_SETS = ", ".join(f"({', '.join(level)})" for level in CUBE_LEVELS)
_NAMES = ", ".join(f"CASE WHEN GROUPING({c}) = 0 THEN '{c}' END" for c in CUBE_COLUMNS)

DASHBOARD_CUBE_SQL = f"""
SELECT coalesce(nullif(concat_ws('+', {_NAMES}), ''), 'total') AS nivel, {", ".join(CUBE_COLUMNS)},
       CAST(count(*) AS BIGINT) AS total_eventos, CAST(count(DISTINCT user_id) AS BIGINT) AS usuarios_unicos
FROM ({LOCATED_EVENTS_SQL})
GROUP BY GROUPING SETS ({_SETS})
"""

PARTNER_DAILY_COUNTS_SQL = f"""
WITH v AS (
  SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS fecha, comuna, barrio, lower(trim(user_id, ' ')) AS persona
  FROM ({ZONE_HITS_SQL}) WHERE barrio IS NOT NULL AND event_ts IS NOT NULL
), b AS (
  SELECT fecha, comuna, barrio, count(*) AS n, count(DISTINCT persona) AS p FROM v GROUP BY ALL
), v2 AS (
  SELECT v.* FROM v JOIN b ON v.fecha = b.fecha AND v.comuna IS NOT DISTINCT FROM b.comuna AND v.barrio = b.barrio WHERE p < 10
), c AS (
  SELECT fecha, comuna, count(*) AS n, count(DISTINCT persona) AS p FROM v2 GROUP BY ALL
), v3 AS (
  SELECT v2.* FROM v2 JOIN c ON v2.fecha = c.fecha AND v2.comuna IS NOT DISTINCT FROM c.comuna WHERE p < 10
), d AS (
  SELECT fecha, count(*) AS n, count(DISTINCT persona) AS p FROM v3 GROUP BY ALL
)
SELECT 'barrio' AS nivel, fecha, comuna, barrio, CAST(n AS BIGINT) AS total_eventos, CAST(p AS BIGINT) AS personas FROM b WHERE p >= 10
UNION ALL SELECT 'comuna', fecha, comuna, NULL, CAST(n AS BIGINT), CAST(p AS BIGINT) FROM c WHERE p >= 10
UNION ALL SELECT 'ciudad', fecha, NULL, NULL, CAST(n AS BIGINT), CAST(p AS BIGINT) FROM d WHERE p >= 10
"""
