"""Point-in-polygon location against small made-up zone maps and against brute force."""

import json

import numpy as np
import pytest

import bruteforce as bf
from barriopulse.jobs import inputs
from barriopulse.operators.spatial import locate_zones, zone_hits
from barriopulse.settings import PipelineSettings
from barriopulse.sources.zones import parse_features

# A made-up map: a square with a hole, a concave zone, a MultiPolygon, and an overlapping square last.
FEATURES = [
    {"type": "Feature", "properties": {"nombre": "Hueco", "comuna": 1},
     "geometry": {"type": "Polygon", "coordinates": [
         [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [1, 3], [3, 3], [3, 1], [1, 1]]]}},
    {"type": "Feature", "properties": {"nombre": "Cóncavo", "comuna": "2"},
     "geometry": {"type": "Polygon", "coordinates": [[[4, 0], [8, 0], [8, 4], [6, 2], [4, 4], [4, 0]]]}},
    {"type": "Feature", "properties": {"nombre": "Partes", "comuna": 3},
     "geometry": {"type": "MultiPolygon", "coordinates": [
         [[[0, 5], [2, 5], [2, 7], [0, 7], [0, 5]]], [[[5, 5], [7, 5], [7, 7], [5, 7], [5, 5]]]]}},
    {"type": "Feature", "properties": {"nombre": "Nada", "comuna": 4}, "geometry": None},
    {"type": "Feature", "properties": {"nombre": "Encima", "comuna": 5},
     "geometry": {"type": "Polygon", "coordinates": [[[3.5, 3.5], [3.5, 4.5], [4.5, 4.5], [4.5, 3.5], [3.5, 3.5]]]}},
]

CASES = [
    ("interior", 0.5, 0.5, "Hueco"),
    ("in the hole", 2.0, 2.0, None),
    ("on the hole's edge", 1.0, 2.0, None),
    ("on an outer vertex", 0.0, 0.0, None),
    ("on the shared edge", 4.0, 1.0, None),
    ("inside the concave zone", 5.0, 1.0, "Cóncavo"),
    ("in the concave notch", 6.0, 3.5, None),
    ("second part of a MultiPolygon", 6.0, 6.0, "Partes"),
    ("between the parts", 3.5, 6.0, None),
    ("overlap resolved by file order", 3.8, 3.8, "Hueco"),
    ("only in the last zone", 4.2, 4.2, "Encima"),
    ("outside every zone", 9.0, 9.0, None),
]


@pytest.fixture(scope="module")
def toy_zones(spark):
    rows = [(i, json.dumps(f)) for i, f in enumerate(FEATURES)]
    return parse_features(spark.createDataFrame(rows, "feature_pos bigint, feature string"))


@pytest.mark.parametrize("cell_size", [0.5, 1.0, 3.0, 100.0])
def test_toy_cases(spark, toy_zones, cell_size):
    pts = spark.createDataFrame([(n, x, y) for n, x, y, _ in CASES], "name string, longitude double, latitude double")
    out = locate_zones(pts, toy_zones, PipelineSettings(cell_size=cell_size)).collect()
    got = {r["name"]: r["barrio"] for r in out}
    assert len(out) == len(CASES)
    for name, _, _, want in CASES:
        assert got[name] == want, name
    comunas = {r["barrio"]: r["comuna"] for r in out if r["barrio"]}
    assert comunas["Cóncavo"] == "2" and comunas["Hueco"] == "1"


def test_ring_direction_does_not_matter(spark):
    ring = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]
    feats = [{"type": "Feature", "properties": {"nombre": "A", "comuna": 1},
              "geometry": {"type": "Polygon", "coordinates": [list(reversed(ring))]}}]
    zones = parse_features(spark.createDataFrame([(0, json.dumps(feats[0]))], "feature_pos bigint, feature string"))
    pts = spark.createDataFrame([(1.0, 1.0), (4.0, 2.0)], "longitude double, latitude double")
    assert [r["barrio"] for r in locate_zones(pts, zones).orderBy("longitude").collect()] == ["A", None]


def test_salted_shuffle_join_matches_broadcast(spark, toy_zones):
    pts = spark.createDataFrame([(n, x, y) for n, x, y, _ in CASES], "name string, longitude double, latitude double")
    small = {r["name"]: r["barrio"] for r in locate_zones(pts, toy_zones, PipelineSettings(cell_size=1.0)).collect()}
    forced = PipelineSettings(cell_size=1.0, max_broadcast_bytes=0, salt_buckets=4)
    salted = {r["name"]: r["barrio"] for r in locate_zones(pts, toy_zones, forced).collect()}
    assert small == salted


def test_real_map_matches_brute_force(spark, data_dir):
    events = inputs.deduplicated(spark, data_dir)
    hits = zone_hits(events, inputs.zones(spark, data_dir)).select(
        "event_id", "longitude", "latitude", "containing", "touching", "barrio"
    ).toPandas()
    zones = bf.zone_table(data_dir)
    contain, touch = bf.point_zone_flags(hits["longitude"].to_numpy(float), hits["latitude"].to_numpy(float), zones)
    order = zones["zone_order"].to_numpy()
    for i in range(len(hits)):
        want_c = [int(order[z]) for z in range(len(order)) if contain[z][i]]
        want_t = [int(order[z]) for z in range(len(order)) if touch[z][i]]
        assert list(hits["containing"].iloc[i]) == want_c
        assert list(hits["touching"].iloc[i]) == want_t
    assert int(np.sum([len(c) >= 2 for c in hits["containing"]])) > 0
    assert int(np.sum([len(t) >= 1 for t in hits["touching"]])) > 0


def test_shuffled_user_join_matches_plain_join(spark):
    from barriopulse.operators.joins import skew_safe_left_join

    # Made-up rows: one user sends most events, one user row is repeated, one event has an unknown user.
    events = spark.createDataFrame(
        [(f"e{i}", "hot" if i % 3 else f"u{i % 5}") for i in range(60)] + [("x", "nobody")], "event_id string, user_id string"
    )
    users = spark.createDataFrame([("hot", "H"), ("hot", "H2"), ("u0", "A"), ("u1", "B")], "user_id string, name string")
    plain = sorted(map(tuple, events.join(users, "user_id", "left").collect()), key=str)
    salted = sorted(map(tuple, skew_safe_left_join(events, users, "user_id", max_broadcast_rows=0).collect()), key=str)
    assert plain == salted
