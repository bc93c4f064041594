"""Point-in-polygon join of pings to neighbourhoods, as a grid-cell equi-join.

Spark has no spatial join, and testing every point against every zone does not
scale, so the zone map is turned into a small grid index:

1. Each zone part (a polygon of a MultiPolygon) becomes the array of edges of
   all its rings.
2. The part's bounding box is cut into square cells of ``cell_size`` degrees.
   For each cell the part keeps only the edges a horizontal ray from a point of
   that cell could meet: edges whose latitude span reaches the cell's row and
   that do not lie wholly to the left of the cell's column. Cell numbers come
   from one monotonic ``floor(coordinate / cell_size)`` on both sides, so no
   rounding can drop a needed edge.
3. Per cell, the candidate parts are collected into one array sorted by the
   zone's position in the map file.

Points join the index on their cell (one index row per cell, so points never
multiply) and run the exact test of ``barriopulse.functions.geometry`` on the
few candidates, natively in the JVM. The first strictly containing candidate is
the zone: overlapping zones resolve to the earliest in file order.

The index size depends only on the map and the cell size, never on the events;
it is measured before it is broadcast, and a map too large to broadcast is
joined by a salted shuffle instead, so busy cells spread over several tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriopulse.functions.geometry import on_boundary, polygon_edges, strictly_inside
from barriopulse.operators.dedup import DEDUP_EVENTS_SQL as _DEDUP
from barriopulse.settings import PipelineSettings

_CANDIDATES = "_zone_candidates"


def zone_parts(zones: DataFrame) -> DataFrame:
    """One row per polygon part with its edges; null geometries contribute nothing."""
    parts = zones.select(
        "zone_order", "nombre", "comuna", F.posexplode("geometry").alias("part", "rings")
    ).filter(F.col("rings").isNotNull())
    return parts.select(
        "zone_order", "nombre", "comuna", "part", polygon_edges(F.col("rings")).alias("edges")
    ).filter(F.size("edges") > 0)


def _cell(v: Column, cell_size: float) -> Column:
    return F.floor(v / F.lit(float(cell_size))).cast("bigint")


def build_zone_index(zones: DataFrame, cell_size: float = 0.01) -> DataFrame:
    """Grid index ``(cx, cy, candidates)`` over the zone map, candidates sorted by zone order."""
    parts = zone_parts(zones)
    xs = F.transform("edges", lambda e: F.least(e["x1"], e["x2"]))
    xe = F.transform("edges", lambda e: F.greatest(e["x1"], e["x2"]))
    ys = F.transform("edges", lambda e: F.least(e["y1"], e["y2"]))
    ye = F.transform("edges", lambda e: F.greatest(e["y1"], e["y2"]))
    boxed = parts.select(
        "*",
        _cell(F.array_min(xs), cell_size).alias("cx0"),
        _cell(F.array_max(xe), cell_size).alias("cx1"),
        _cell(F.array_min(ys), cell_size).alias("cy0"),
        _cell(F.array_max(ye), cell_size).alias("cy1"),
    )
    cells = boxed.select(
        "zone_order",
        "nombre",
        "comuna",
        "part",
        "edges",
        F.explode(F.sequence("cx0", "cx1")).alias("cx"),
        "cy0",
        "cy1",
    ).select(
        "zone_order", "nombre", "comuna", "part", "edges", "cx", F.explode(F.sequence("cy0", "cy1")).alias("cy")
    )
    cx, cy = F.col("cx"), F.col("cy")
    kept = cells.select(
        "cx",
        "cy",
        "zone_order",
        "nombre",
        "comuna",
        "part",
        F.filter(
            "edges",
            lambda e: (_cell(F.least(e["y1"], e["y2"]), cell_size) <= cy)
            & (_cell(F.greatest(e["y1"], e["y2"]), cell_size) >= cy)
            & (_cell(F.greatest(e["x1"], e["x2"]), cell_size) >= cx),
        ).alias("edges"),
    ).filter(F.size("edges") > 0)
    return kept.groupBy("cx", "cy").agg(
        F.array_sort(
            F.collect_list(F.struct("zone_order", "part", "nombre", "comuna", "edges"))
        ).alias("candidates")
    )


@dataclass(frozen=True)
class IndexSize:
    cells: int
    edges: int

    @property
    def estimated_bytes(self) -> int:
        # Generous per-row and per-edge sizes of the unsafe-row encoding.
        return self.cells * 256 + self.edges * 48


def measure_index(index: DataFrame) -> IndexSize:
    row = index.agg(
        F.count(F.lit(1)).alias("cells"),
        F.coalesce(F.sum(F.aggregate("candidates", F.lit(0), lambda acc, c: acc + F.size(c["edges"]))), F.lit(0)).alias(
            "edges"
        ),
    ).first()
    return IndexSize(int(row["cells"]), int(row["edges"]))


def with_candidates(
    points: DataFrame,
    index: DataFrame,
    settings: PipelineSettings = PipelineSettings(),
    lon: str = "longitude",
    lat: str = "latitude",
) -> DataFrame:
    """Left-join each point to the candidate zone parts of its grid cell."""
    cs = settings.cell_size
    keyed = points.withColumns({"_cx": _cell(F.col(lon), cs), "_cy": _cell(F.col(lat), cs)})
    idx = index.select(F.col("cx").alias("_cx"), F.col("cy").alias("_cy"), F.col("candidates").alias(_CANDIDATES))
    size = measure_index(index)
    if size.estimated_bytes <= settings.max_broadcast_bytes:
        joined = keyed.join(F.broadcast(idx), ["_cx", "_cy"], "left")
    else:
        n = settings.salt_buckets
        salted = keyed.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in points.columns]), F.lit(n)))
        idx = idx.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>")))
        joined = salted.join(idx, ["_cx", "_cy", "_salt"], "left").drop("_salt")
    return joined.drop("_cx", "_cy")


def _containing(lon: str, lat: str) -> Column:
    x, y = F.col(lon), F.col(lat)
    return F.filter(_CANDIDATES, lambda c: strictly_inside(c["edges"], x, y))


def _touching(lon: str, lat: str) -> Column:
    x, y = F.col(lon), F.col(lat)
    return F.filter(_CANDIDATES, lambda c: on_boundary(c["edges"], x, y))


def locate_zones(
    points: DataFrame,
    zones: DataFrame,
    settings: PipelineSettings = PipelineSettings(),
    lon: str = "longitude",
    lat: str = "latitude",
    with_order: bool = False,
) -> DataFrame:
    """Add ``barrio`` and ``comuna`` of the first zone, in file order, strictly containing each point.

    Both labels come from the same feature. Points in no zone, on a boundary or
    in a hole keep null labels; no point is dropped or repeated.
    """
    index = build_zone_index(zones, settings.cell_size)
    joined = with_candidates(points, index, settings, lon, lat)
    first = F.get(_containing(lon, lat), 0)
    out = joined.withColumns(
        {"_zone_order": first["zone_order"], "barrio": first["nombre"], "comuna": first["comuna"]}
    ).drop(_CANDIDATES)
    if with_order:
        return out.withColumnRenamed("_zone_order", "zone_order")
    return out.drop("_zone_order")


def zone_hits(
    points: DataFrame,
    zones: DataFrame,
    settings: PipelineSettings = PipelineSettings(),
    lon: str = "longitude",
    lat: str = "latitude",
) -> DataFrame:
    """Add the sorted zone orders containing each point (``containing``), those whose
    boundary holds it (``touching``), and the winning zone's ``zone_order`` and ``barrio``."""
    index = build_zone_index(zones, settings.cell_size)
    joined = with_candidates(points, index, settings, lon, lat)
    containing = _containing(lon, lat)
    return joined.withColumns(
        {
            "containing": F.coalesce(
                F.array_distinct(F.transform(containing, lambda c: c["zone_order"])), F.array().cast("array<bigint>")
            ),
            "touching": F.coalesce(
                F.array_distinct(F.transform(_touching(lon, lat), lambda c: c["zone_order"])),
                F.array().cast("array<bigint>"),
            ),
            "zone_order": F.get(containing, 0)["zone_order"],
            "barrio": F.get(containing, 0)["nombre"],
        }
    ).drop(_CANDIDATES)


# Reference SQL (DuckDB dialect, over geo_messages and zone_features): every deduplicated point is
# range-joined to the edges whose latitude span holds it, and the same exact even-odd and on-edge
# tests decide strict containment per polygon part; the smallest containing position wins.

ZONE_HITS_SQL = f"""
WITH zones AS (
  SELECT feature_pos AS zone_order,
         json_extract_string(feature, '$.properties.nombre') AS nombre,
         json_extract_string(feature, '$.properties.comuna') AS comuna,
         CASE json_extract_string(feature, '$.geometry.type')
           WHEN 'Polygon' THEN [CAST(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][][])]
           WHEN 'MultiPolygon' THEN CAST(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][][][])
         END AS parts
  FROM zone_features
), parts AS (
  SELECT zone_order, unnest(range(1, len(parts) + 1)) AS part, parts FROM zones WHERE parts IS NOT NULL
), rings AS (
  SELECT zone_order, part, unnest(parts[part]) AS r FROM parts
), edges AS (
  SELECT zone_order, part,
         unnest(list_transform(range(1, len(r) + 1), lambda i: {{
           'x1': r[i][1], 'y1': r[i][2], 'x2': r[(i % len(r)) + 1][1], 'y2': r[(i % len(r)) + 1][2]}})) AS e
  FROM rings WHERE len(r) >= 2
), flat AS (
  SELECT zone_order, part, e.x1 AS x1, e.y1 AS y1, e.x2 AS x2, e.y2 AS y2,
         least(e.y1, e.y2) AS ylo, greatest(e.y1, e.y2) AS yhi
  FROM edges
), pts AS (
  SELECT event_id, longitude AS x, latitude AS y FROM ({_DEDUP})
), tested AS (
  SELECT p.event_id, f.zone_order, f.part,
         sum(CASE WHEN ((f.y1 > p.y) <> (f.y2 > p.y))
                   AND (((f.x2 - f.x1) * (p.y - f.y1) - (p.x - f.x1) * (f.y2 - f.y1) > 0) = (f.y2 > f.y1))
                  THEN 1 ELSE 0 END) AS crossings,
         bool_or((f.x2 - f.x1) * (p.y - f.y1) - (p.x - f.x1) * (f.y2 - f.y1) = 0
                 AND p.x BETWEEN least(f.x1, f.x2) AND greatest(f.x1, f.x2)) AS on_edge
  FROM pts p JOIN flat f ON p.y BETWEEN f.ylo AND f.yhi
  GROUP BY ALL
), per_zone AS (
  SELECT event_id, zone_order, bool_or(crossings % 2 = 1 AND NOT on_edge) AS inside, bool_or(on_edge) AS touching
  FROM tested GROUP BY ALL
), summary AS (
  SELECT event_id,
         min(zone_order) FILTER (WHERE inside) AS zone_order,
         CAST(count(*) FILTER (WHERE inside) AS BIGINT) AS n_zones,
         string_agg(CAST(zone_order AS VARCHAR), '|' ORDER BY zone_order) FILTER (WHERE inside) AS zone_orders,
         CAST(count(*) FILTER (WHERE touching) AS BIGINT) AS zones_touching
  FROM per_zone GROUP BY event_id
)
SELECT d.*, s.zone_order, coalesce(s.n_zones, 0) AS n_zones, s.zone_orders, coalesce(s.zones_touching, 0) AS zones_touching,
       z.nombre AS barrio, z.comuna AS comuna
FROM ({_DEDUP}) d
LEFT JOIN summary s ON d.event_id = s.event_id
LEFT JOIN zones z ON z.zone_order = s.zone_order
"""

LOCATE_BARRIO_SQL = f"SELECT event_id, latitude, longitude, zone_order, barrio FROM ({ZONE_HITS_SQL})"

LOCATE_COMUNA_SQL = f"SELECT event_id, barrio, comuna FROM ({ZONE_HITS_SQL})"

BOUNDARY_EVENTS_SQL = f"SELECT event_id, latitude, longitude, zones_touching, barrio FROM ({ZONE_HITS_SQL}) WHERE zones_touching > 0"

OVERLAP_EVENTS_SQL = f"SELECT event_id, n_zones, zone_orders, barrio FROM ({ZONE_HITS_SQL}) WHERE n_zones >= 2"
