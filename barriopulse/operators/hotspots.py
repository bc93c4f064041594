"""Places where pings crowd together, whatever the neighbourhood borders: connected dense cells of a fine grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriopulse.operators.dedup import DEDUP_EVENTS_SQL

#: Side of a cell in thousandths of a degree, about 200 m.
CELL_MILLI = 2
#: How many times the mean number of pings a dense cell has at least.
DENSE = 3

Cell = tuple[int, int]


def cell_edge(coordinate: Column) -> Column:
    """Lower edge of a coordinate's cell in thousandths of a degree, exact for the decimal number that the coordinate denotes."""
    return (F.floor(coordinate.cast("decimal(20,15)") * (1000 // CELL_MILLI)) * CELL_MILLI).cast("int")


def visits_by_cell(pings: DataFrame) -> DataFrame:
    """Pings per cell and user: lat_milli, lon_milli, user_id, pings."""
    cell = cell_edge(F.col("latitude")).alias("lat_milli"), cell_edge(F.col("longitude")).alias("lon_milli")
    return pings.groupBy(*cell, "user_id").agg(F.count("*").alias("pings"))


def dense_cells(visits: DataFrame) -> DataFrame:
    """Cells with at least ``DENSE`` times the mean of all cells with any ping."""
    cells = visits.groupBy("lat_milli", "lon_milli").agg(F.sum("pings").alias("pings"))
    whole = cells.agg(F.count("*").alias("cells"), F.sum("pings").alias("pings")).first()
    return cells.filter(F.col("pings") * whole["cells"] >= DENSE * (whole["pings"] or 0))


def touching(cells: set[Cell]) -> dict[Cell, int]:
    """A number for every cell, equal for those that sides or corners connect."""
    group: dict[Cell, int] = {}
    for first in sorted(cells):
        reached = [] if first in group else [first]
        for lat, lon in reached:  # grows while cells are reached
            if (lat, lon) not in group:
                group[lat, lon] = len(group) if (lat, lon) == first else group[first]
                steps = (-CELL_MILLI, 0, CELL_MILLI)
                reached += [(lat + a, lon + b) for a in steps for b in steps if (lat + a, lon + b) in cells]
    return group


def hotspots(visits: DataFrame) -> DataFrame:
    """One row per hotspot: its busiest cell (lat_milli, lon_milli), celdas, total_eventos and usuarios_unicos.

    ``visits`` comes from ``visits_by_cell`` and is read twice, so store it first. Dense cells are joined up
    on the Spark driver: pings lie inside the city's box, which has some 8,000 cells, and at most a third of them are dense.
    """
    dense = {(row["lat_milli"], row["lon_milli"]) for row in dense_cells(visits).collect()}
    numbered = [(*cell, number) for cell, number in touching(dense).items()]
    labels = visits.sparkSession.createDataFrame(numbered, "lat_milli int, lon_milli int, hotspot int")
    inside = visits.join(F.broadcast(labels), ["lat_milli", "lon_milli"])
    cells = inside.groupBy("hotspot", "lat_milli", "lon_milli").agg(F.sum("pings").alias("pings"))
    busiest = F.min(F.struct(-F.col("pings"), "lat_milli", "lon_milli")).alias("busiest")
    sizes = cells.groupBy("hotspot").agg(busiest, F.count("*").alias("celdas"), F.sum("pings").alias("total_eventos"))
    people = inside.groupBy("hotspot").agg(F.count_distinct("user_id").alias("usuarios_unicos"))
    return sizes.join(people, "hotspot").select("busiest.lat_milli", "busiest.lon_milli", "celdas", "total_eventos", "usuarios_unicos")


# Reference SQL (DuckDB dialect, over geo_messages).

PING_HOTSPOTS_SQL = f"""
WITH RECURSIVE placed AS (
  SELECT user_id, CAST(floor(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(20, 15)) * 500) AS INTEGER) * 2 AS lat,
         CAST(floor(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(20, 15)) * 500) AS INTEGER) * 2 AS lon
  FROM ({DEDUP_EVENTS_SQL})
), cells AS (
  SELECT lat, lon, count(*) AS n FROM placed GROUP BY ALL
), dense AS (
  SELECT * FROM cells WHERE n >= 3 * (SELECT avg(n) FROM cells)
), reach AS (
  SELECT lat, lon, lat AS lat2, lon AS lon2 FROM dense
  UNION
  SELECT r.lat, r.lon, d.lat, d.lon FROM reach r JOIN dense d ON abs(r.lat2 - d.lat) <= 2 AND abs(r.lon2 - d.lon) <= 2
), grouped AS (
  SELECT lat, lon, min((lat2, lon2)) AS hotspot FROM reach GROUP BY ALL
), ranked AS (
  SELECT g.*, row_number() OVER (PARTITION BY hotspot ORDER BY n DESC, lat, lon) AS place FROM grouped g JOIN dense USING (lat, lon)
)
SELECT max(CASE WHEN place = 1 THEN lat END) AS lat_milli, max(CASE WHEN place = 1 THEN lon END) AS lon_milli,
       CAST(count(DISTINCT (lat, lon)) AS BIGINT) AS celdas, CAST(count(*) AS BIGINT) AS total_eventos,
       CAST(count(DISTINCT user_id) AS BIGINT) AS usuarios_unicos
FROM ranked JOIN placed USING (lat, lon) GROUP BY hotspot
"""
