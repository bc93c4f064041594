"""Property tests: the grid-indexed location equals an unindexed test of every point against every zone."""

import json

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import bruteforce as bf
from barriopulse.operators.spatial import zone_hits
from barriopulse.settings import PipelineSettings
from barriopulse.sources.zones import parse_features

coord = st.integers(min_value=0, max_value=40).map(lambda v: v / 4.0)


@st.composite
def polygons(draw):
    """Star-shaped polygons around a random centre, optionally with a square hole, in either direction."""
    cx, cy = draw(coord), draw(coord)
    n = draw(st.integers(min_value=3, max_value=8))
    radii = draw(st.lists(st.integers(min_value=1, max_value=12), min_size=n, max_size=n))
    angles = np.linspace(0, 2 * np.pi, n, endpoint=False)
    ring = [[round(cx + r / 4.0 * np.cos(a), 2), round(cy + r / 4.0 * np.sin(a), 2)] for r, a in zip(radii, angles)]
    if draw(st.booleans()):
        ring = ring[::-1]
    rings = [ring + [ring[0]]]
    if draw(st.booleans()) and min(radii) >= 4:
        h = 0.25
        rings.append([[cx - h, cy - h], [cx + h, cy - h], [cx + h, cy + h], [cx - h, cy + h], [cx - h, cy - h]])
    return rings


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    zones=st.lists(polygons(), min_size=1, max_size=4),
    points=st.lists(st.tuples(coord, coord), min_size=1, max_size=40),
    cell=st.sampled_from([0.3, 1.0, 2.5, 50.0]),
)
def test_index_equals_brute_force(spark, zones, points, cell):
    feats = [
        {"type": "Feature", "properties": {"nombre": f"Z{i}", "comuna": i}, "geometry": {"type": "Polygon", "coordinates": rings}}
        for i, rings in enumerate(zones)
    ]
    # Also test every polygon vertex, which lies on a boundary.
    vertices = [tuple(v) for rings in zones for ring in rings for v in ring]
    pts = list(points) + vertices
    zdf = parse_features(spark.createDataFrame([(i, json.dumps(f)) for i, f in enumerate(feats)], "feature_pos bigint, feature string"))
    pdf = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "pid int, longitude double, latitude double")
    got = {r["pid"]: (list(r["containing"]), list(r["touching"])) for r in zone_hits(pdf, zdf, PipelineSettings(cell_size=cell)).collect()}
    table = bf.zone_table_from_features(feats)
    x = np.array([p[0] for p in pts], dtype=float)
    y = np.array([p[1] for p in pts], dtype=float)
    contain, touch = bf.point_zone_flags(x, y, table)
    assert len(got) == len(pts)
    for i in range(len(pts)):
        want_c = [z for z in range(len(feats)) if contain[z][i]]
        want_t = [z for z in range(len(feats)) if touch[z][i]]
        assert got[i] == (want_c, want_t), pts[i]
