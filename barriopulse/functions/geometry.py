"""Planar point-in-polygon tests written as native higher-order array expressions.

A polygon part is an array of edges ``struct<x1, y1, x2, y2>`` gathered from all
of its rings (outer ring and holes). A horizontal ray from the point towards +x
crosses an edge when the edge straddles the point's y and the point lies left of
it; an odd number of crossings means inside (holes need no special case). A
point on any edge is on the boundary and therefore not strictly inside.

No division is used, so nothing can fail under ANSI mode, and a point that sits
exactly on a vertex or on an axis-parallel edge is detected exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cross(e: Column, x: Column, y: Column) -> Column:
    # Orientation of the point relative to the directed edge.
    return (e["x2"] - e["x1"]) * (y - e["y1"]) - (x - e["x1"]) * (e["y2"] - e["y1"])


def ray_crosses(e: Column, x: Column, y: Column) -> Column:
    straddles = (e["y1"] > y) != (e["y2"] > y)
    return straddles & ((_cross(e, x, y) > 0) == (e["y2"] > e["y1"]))


def on_edge(e: Column, x: Column, y: Column) -> Column:
    within_x = (x >= F.least(e["x1"], e["x2"])) & (x <= F.greatest(e["x1"], e["x2"]))
    within_y = (y >= F.least(e["y1"], e["y2"])) & (y <= F.greatest(e["y1"], e["y2"]))
    return within_x & within_y & (_cross(e, x, y) == 0)


def on_boundary(edges: Column, x: Column, y: Column) -> Column:
    return F.exists(edges, lambda e: on_edge(e, x, y))


def strictly_inside(edges: Column, x: Column, y: Column) -> Column:
    crossings = F.size(F.filter(edges, lambda e: ray_crosses(e, x, y)))
    return (F.pmod(crossings, F.lit(2)) == 1) & ~on_boundary(edges, x, y)


def ring_edges(ring: Column) -> Column:
    """Edges of one ring (array of ``[x, y]``), closing it if its last vertex is not its first.

    A ring of fewer than two positions has no edges and gives null; a repeated
    closing vertex yields one zero-length edge, which never counts as a crossing.
    """
    n = F.size(ring)
    idx = F.sequence(F.lit(0), n - 1)
    return F.when(
        n >= 2,
        F.transform(
            idx,
            lambda i: F.struct(
                ring[i][0].alias("x1"),
                ring[i][1].alias("y1"),
                ring[F.pmod(i + 1, n)][0].alias("x2"),
                ring[F.pmod(i + 1, n)][1].alias("y2"),
            ),
        ),
    )


def polygon_edges(rings: Column) -> Column:
    """All edges of a polygon's rings (outer ring and holes) as one array."""
    per_ring = F.transform(rings, ring_edges)
    return F.flatten(F.filter(per_ring, lambda a: a.isNotNull()))
