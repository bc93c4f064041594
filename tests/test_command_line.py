"""The command line runs the hourly chain from a map file and a CSV export."""

import json
import shutil

from barriopulse.__main__ import main
from barriopulse.jobs import inputs, storage
from barriopulse.plans import layers
from barriopulse.sources.users import write_users_csv
from barriopulse.workspace import new_run_folder

import bruteforce as bf


def test_hourly_command_matches_full_refresh(spark, small_dir, tmp_path):
    feats = bf.load(small_dir, "zone_features").sort_values("feature_pos")
    zones_file = tmp_path / "zones.geojson"
    zones_file.write_text(json.dumps({"type": "FeatureCollection", "features": [json.loads(f) for f in feats["feature"]]}))
    landing = tmp_path / "landing"
    landing.mkdir()
    shutil.copy(f"{small_dir}/geo_messages.parquet", landing / "part-0.parquet")
    users_dir = new_run_folder(spark, "cli-users")
    write_users_csv(inputs.users(spark, small_dir), users_dir)
    lake = new_run_folder(spark, "cli-lake")
    args = ["--lake", lake, "--topic-path", str(landing), "--users", users_dir, "--zones", str(zones_file)]
    main(["hourly"] + args)
    paths = layers.LayerPaths(lake)
    got = {r["table_name"]: r["n_rows"] for r in layers.table_counts(spark, paths).collect()}
    want = {r["table_name"]: r["n_rows"] for r in storage.refresh_layers(spark, small_dir).collect()}
    assert got == want
    # A second run finds no new message and changes nothing.
    main(["hourly"] + args)
    assert {r["table_name"]: r["n_rows"] for r in layers.table_counts(spark, paths).collect()} == want
