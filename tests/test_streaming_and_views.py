"""Streaming results against batch answers, and small views checked against the brute-force model."""

import datetime as dt

from pyspark.sql import functions as F

import bruteforce as bf
from compare import bag_diff, spark_rows
from barriopulse.jobs import audience, inputs, steps, streams


def test_stream_dedup_keeps_one_accepted_row_per_event(spark, small_dir):
    got = spark_rows(streams.stream_dedup_events(spark, small_dir))
    ref = bf.bronze(small_dir)
    accepted = ref[bf.status(ref) == "inside"]
    assert got["event_id"].is_unique
    assert set(got["event_id"]) == set(accepted["event_id"])
    # Every kept row is one of that event's accepted rows.
    assert bag_diff(got, accepted, bf.BRONZE).query("expected == 0").empty


def test_stream_zone_hourly_counts_are_hour_windows_of_located_pings(spark, small_dir):
    rows = streams.stream_zone_hourly_counts(spark, small_dir).collect()
    assert rows
    zones = {r["nombre"] for r in inputs.zones(spark, small_dir).collect()}
    for r in rows:
        assert r["window_end"] - r["window_start"] == dt.timedelta(hours=1)
        assert r["window_start"].minute == 0 and r["window_start"].second == 0
        assert r["barrio"] in zones and r["pings"] > 0
    ids = steps.split_bbox(spark, small_dir).filter("inside AND event_ts IS NOT NULL").select("event_id").distinct().count()
    assert sum(r["pings"] for r in rows) <= ids


def test_preview_rows_are_a_sub_bag_of_silver(spark, small_dir):
    cols = ["event_id", "latitude", "longitude", "barrio", "comuna", "nombre", "segmento"]
    got = spark_rows(audience.preview_rows(spark, small_dir))
    assert len(got) == 10
    silver = spark_rows(inputs.silver(spark, small_dir).select(*cols))
    diff = bag_diff(got, silver, cols)
    assert (diff["got"] <= diff["expected"]).all()


def test_parsed_zones_match_the_map(spark, small_dir):
    got = {r["zone_order"]: r for r in steps.scan_zones_geojson(spark, small_dir).collect()}
    ref = bf.zone_table(small_dir)
    assert len(got) == len(ref)
    for _, z in ref.iterrows():
        row = got[z["zone_order"]]
        assert (row["nombre"], row["comuna"], row["geometry_type"]) == (z["nombre"], z["comuna"], z["geometry_type"])
        parts = [] if row["geometry"] is None else [[[list(p) for p in ring] for ring in part] for part in row["geometry"]]
        assert parts == [[[list(map(float, p)) for p in ring] for ring in part] for part in z["parts"]]


def test_unknown_users_stay_in_silver_with_null_attributes(spark, small_dir):
    silver = inputs.silver(spark, small_dir)
    users = inputs.users(spark, small_dir).select("user_id").distinct()
    orphans = silver.join(users, "user_id", "left_anti")
    assert orphans.count() > 0
    assert orphans.filter(F.col("nombre").isNotNull() | F.col("segmento").isNotNull()).count() == 0


def test_geojson_file_reads_like_feature_rows(spark, small_dir, tmp_path):
    import json

    from barriopulse.sources.zones import read_zones_geojson

    feats = bf.load(small_dir, "zone_features").sort_values("feature_pos")
    path = tmp_path / "zones.geojson"
    path.write_text(json.dumps({"type": "FeatureCollection", "features": [json.loads(f) for f in feats["feature"]]}))
    from_file = spark_rows(read_zones_geojson(spark, str(path)).drop("geometry"))
    from_rows = spark_rows(steps.scan_zones_geojson(spark, small_dir).drop("geometry"))
    assert bag_diff(from_file, from_rows, list(from_rows.columns)).empty


def test_stream_quarantine_equals_batch_rejects(spark, small_dir):
    from barriopulse.schemas import BRONZE_SCHEMA
    from barriopulse.sources.tables import read_table
    from barriopulse.streaming import queries as sq
    from barriopulse.workspace import new_run_folder

    root = new_run_folder(spark, "stream-quarantine")
    bronze = sq.bronze_stream(spark, inputs.topic_source(small_dir))
    for q in sq.enrich_stream(bronze, inputs.users(spark, small_dir), inputs.zones(spark, small_dir), root, f"{root}/_cp"):
        q.awaitTermination()
    split = spark_rows(steps.split_required(spark, small_dir))
    schema_rejects = split[~split["passes"].astype(bool)]
    bbox = spark_rows(steps.split_bbox(spark, small_dir))
    geo_rejects = bbox[~bbox["inside"].astype(bool)]
    for table, want in (("rejected_schema", schema_rejects), ("rejected_geo", geo_rejects)):
        got = spark_rows(read_table(spark, f"{root}/{table}", BRONZE_SCHEMA))
        assert len(got) == len(want) > 0
        assert bag_diff(got, want, bf.BRONZE).empty
