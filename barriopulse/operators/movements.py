"""Where people live, how they move between neighbourhoods, and how busy each one is by the hour.

All functions take deduplicated pings with the neighbourhood (``barrio``) that holds them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barriopulse.operators.spatial import ZONE_HITS_SQL
from barriopulse.operators.users import RESOLVE_USERS_SQL
from barriopulse.settings import NIGHT_HOURS

#: Length of the spans of time that a user's pings are cut into.
SPAN = dt.timedelta(days=1)


def zone_hourly_rollup(placed: DataFrame) -> DataFrame:
    """Pings per neighbourhood and UTC hour: window_start, window_end, barrio, pings."""
    dated = placed.filter("barrio IS NOT NULL AND event_ts IS NOT NULL")
    counts = dated.groupBy(F.window("event_ts", "1 hour").alias("w"), "barrio").agg(F.count("*").alias("pings"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "barrio", "pings")


def zone_flows(placed: DataFrame, longest_gap: dt.timedelta = dt.timedelta(hours=4)) -> DataFrame:
    """Movements between neighbourhoods: origen, destino, movimientos, usuarios_unicos.

    A movement is two successive pings of one user in different neighbourhoods, no further apart than
    ``longest_gap``. Pings without a neighbourhood or a time are left out first.

    Each user's pings are paired within spans of time, so that a user with a large share of all pings is
    spread over many tasks. What lies within the gap before the end of a span goes to
    the next one as well, where it can only be left, not entered.
    """
    gap = int(longest_gap.total_seconds() * 1_000_000)
    span = max(int(SPAN.total_seconds() * 1_000_000), gap)
    at = F.unix_micros("event_ts")
    pings = placed.filter("barrio IS NOT NULL AND event_ts IS NOT NULL").select("user_id", "event_id", "barrio", at.alias("at"))
    own, reached = F.floor(F.col("at") / span), F.floor((F.col("at") + gap) / span)
    spans = pings.withColumn("own", own).withColumn("span", F.explode(F.sequence("own", reached)))
    before = Window.partitionBy("user_id", "span").orderBy("at", "event_id")
    pairs = spans.select("user_id", "own", "span", "barrio", "at", F.lag(F.struct("barrio", "at")).over(before).alias("last"))
    moves = pairs.filter((F.col("own") == F.col("span")) & (F.col("last.barrio") != F.col("barrio")) & (F.col("at") - F.col("last.at") <= gap))
    return moves.groupBy(F.col("last.barrio").alias("origen"), F.col("barrio").alias("destino")).agg(
        F.count("*").alias("movimientos"), F.count_distinct("user_id").alias("usuarios_unicos")
    )


def homes(placed: DataFrame) -> DataFrame:
    """Every user's home, the neighbourhood of their pings on the most nights: user_id, barrio.

    A night runs from 22:00 to 05:59 UTC of the next day. Ties go to more night pings,
    then to the first name. Users without a located night ping have no home. Pings are counted
    before they meet, so a very active user costs a few rows per night.
    """
    local = F.col("event_ts") - F.expr("INTERVAL 6 HOURS")
    at_night = placed.filter(F.col("barrio").isNotNull() & F.col("hora_del_dia").isin(*NIGHT_HOURS))
    nightly = at_night.groupBy("user_id", "barrio", F.floor(F.unix_seconds(local) / 86_400).alias("night")).agg(F.count("*").alias("pings"))
    places = nightly.groupBy("user_id", "barrio").agg(F.count("*").alias("nights"), F.sum("pings").alias("pings"))
    best = F.min(F.struct(-F.col("nights"), -F.col("pings"), "barrio")).alias("best")
    return places.groupBy("user_id").agg(best).select("user_id", "best.barrio")


def residents_by_zone(placed: DataFrame, resolved_users: DataFrame) -> DataFrame:
    """Users by home and customer tier: barrio, segmento, residentes. Unknown users have a null tier."""
    tiers = resolved_users.select("user_id", "segmento")
    return homes(placed).join(tiers, "user_id", "left").groupBy("barrio", "segmento").agg(F.count("*").alias("residentes"))


# Reference SQL (DuckDB dialect, over geo_messages, app_users and zone_features) for the functions above.

ZONE_HOURLY_ROLLUP_SQL = f"""
SELECT to_timestamp(floor(epoch(event_ts) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(event_ts) / 3600) * 3600 + 3600) AS window_end, barrio, CAST(count(*) AS BIGINT) AS pings
FROM ({ZONE_HITS_SQL}) WHERE barrio IS NOT NULL AND event_ts IS NOT NULL
GROUP BY ALL
"""

ZONE_FLOWS_SQL = f"""
SELECT origen, barrio AS destino, CAST(count(*) AS BIGINT) AS movimientos, CAST(count(DISTINCT user_id) AS BIGINT) AS usuarios_unicos
FROM (
  SELECT user_id, barrio, event_ts, lag(barrio) OVER w AS origen, lag(event_ts) OVER w AS left_at
  FROM ({ZONE_HITS_SQL}) WHERE barrio IS NOT NULL AND event_ts IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)
)
WHERE origen <> barrio AND event_ts - left_at <= INTERVAL 4 HOURS
GROUP BY ALL
"""

RESIDENTS_BY_ZONE_SQL = f"""
WITH nightly AS (
  SELECT user_id, barrio, CAST((event_ts AT TIME ZONE 'UTC') - INTERVAL 6 HOURS AS DATE) AS night
  FROM ({ZONE_HITS_SQL})
  WHERE barrio IS NOT NULL AND (hour(event_ts AT TIME ZONE 'UTC') >= 22 OR hour(event_ts AT TIME ZONE 'UTC') <= 5)
), places AS (
  SELECT user_id, barrio, count(DISTINCT night) AS nights, count(*) AS pings FROM nightly GROUP BY ALL
), homes AS (
  SELECT * FROM places QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY nights DESC, pings DESC, barrio) = 1
)
SELECT h.barrio, u.segmento, CAST(count(*) AS BIGINT) AS residentes
FROM homes h LEFT JOIN ({RESOLVE_USERS_SQL}) u ON h.user_id = u.user_id
GROUP BY ALL
"""
