"""Round trips through the storage layer and repeatability of the layer runs."""

import datetime as dt

from pyspark.sql import functions as F

from compare import bag_diff, spark_rows
from barriopulse.jobs import audience, inputs, storage
from barriopulse.operators.bronze import decode_events
from barriopulse.plans import layers
from barriopulse.schemas import USERS_SCHEMA
from barriopulse.sources.users import read_users_csv, write_users_csv
from barriopulse.workspace import new_run_folder


def test_users_csv_round_trip_keeps_awkward_text(spark):
    # Made-up user rows with commas, quotes, blanks, decomposed accents and nulls.
    rows = [
        ("USR_00001", "Díaz, Ana", 30, "Joven", "Femenino", "Estándar", dt.date(2024, 1, 2), "Costa"),
        ("USR_00002 ", ' "Quoted" name ', None, None, None, "Esténdar", None, None),
        ("USR_00003", "O'Connell\nSecond line", 140, "Senior", "No binario", "premium", dt.date(2026, 9, 1), ""),
        ("USR_00003", "O'Connell\nSecond line", 140, "Senior", "No binario", "premium", dt.date(2026, 9, 1), ""),
    ]
    users = spark.createDataFrame(rows, USERS_SCHEMA)
    target = new_run_folder(spark, "csv-test")
    write_users_csv(users, target)
    back = read_users_csv(spark, target)
    want = [tuple(r) for r in rows]
    # An empty text field and a null both become an empty CSV field, which reads back as null.
    want = [tuple(None if v == "" else v for v in r) for r in want]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(want, key=str)


def test_users_csv_job_equals_table(spark, small_dir):
    got = spark_rows(storage.sink_users_csv(spark, small_dir))
    want = spark_rows(inputs.users(spark, small_dir))
    assert bag_diff(got, want, list(want.columns)).empty


def test_bronze_round_trips(spark, small_dir):
    want = spark_rows(inputs.bronze(spark, small_dir))
    for job in (storage.bronze_ingest_batch, storage.sink_bronze_append, storage.scan_bronze_table):
        got = job(spark, small_dir)
        assert got.columns == list(want.columns)
        assert bag_diff(spark_rows(got), want, list(want.columns)).empty
    assert inputs.bronze(spark, small_dir).filter(F.col("year").isNull()).count() > 0


def test_quarantine_holds_each_reject_once(spark, small_dir):
    got = spark_rows(storage.sink_quarantine(spark, small_dir))
    bronze = inputs.bronze(spark, small_dir)
    counts = storage.layers.silver_status_counts(bronze).first()
    assert (got["reject_table"] == "rejected_schema").sum() == counts["invalid"]
    assert (got["reject_table"] == "rejected_geo").sum() == counts["outside"]


def test_silver_replace_keeps_only_second_write(spark, small_dir):
    got = storage.sink_silver_replace(spark, small_dir)
    want = spark_rows(inputs.silver(spark, small_dir))
    assert got.columns == list(want.columns)
    assert bag_diff(spark_rows(got), want, list(want.columns)).empty


def test_gold_overwrite_drops_old_partitions(spark, small_dir):
    got = spark_rows(storage.sink_gold_overwrite(spark, small_dir))
    full = spark_rows(audience.metrics_by_barrio(spark, small_dir))
    want = full[full["fecha"].notna() & (full["fecha"] >= "2026-08-17")]
    assert bag_diff(got, want, list(want.columns)).empty


def test_publish_then_decode_gives_back_the_fields(spark, small_dir):
    published = storage.publish_events(spark, small_dir)
    envelope = published.select(F.col("event_id").alias("key_id"), "value", F.lit(None).cast("timestamp").alias("timestamp"))
    decoded = decode_events(envelope, keep=("key_id",))
    assert decoded.filter(F.col("key_id") != F.col("event_id")).count() == 0
    want = spark_rows(inputs.deduplicated(spark, small_dir).select(*storage.layers.BRONZE_COLUMNS[:7]))
    got = spark_rows(decoded.drop("key_id", "kafka_timestamp"))
    assert bag_diff(got, want, list(want.columns)).empty


def test_refresh_layers_twice_changes_nothing(spark, small_dir):
    paths = layers.LayerPaths(new_run_folder(spark, "repeat"))
    layers.ingest_batch(spark, inputs.topic_source(small_dir), paths)
    users, zones = inputs.users(spark, small_dir), inputs.zones(spark, small_dir)
    first = {r["table_name"]: r["n_rows"] for r in layers.refresh_layers(spark, paths, users, zones).collect()}
    second = {r["table_name"]: r["n_rows"] for r in layers.refresh_layers(spark, paths, users, zones).collect()}
    assert first == second
    silver = layers.read_layer(spark, paths, "geo_events_enriched")
    assert first["geo_events_enriched"] == inputs.silver(spark, small_dir).count() == silver.count()


def test_backfill_replaces_only_its_dates(spark, small_dir):
    got = spark_rows(storage.backfill_date_range(spark, small_dir, "2026-08-10", "2026-08-16"))
    full = spark_rows(audience.metrics_by_barrio(spark, small_dir))
    want = full[full["fecha"].notna() & (full["fecha"] >= "2026-08-10") & (full["fecha"] <= "2026-08-16")]
    assert bag_diff(got, want, list(want.columns)).empty


def test_bronze_date_range_read_prunes_and_filters_exactly(spark, small_dir):
    import pandas as pd

    import bruteforce as bf
    from barriopulse.sources.tables import read_bronze

    paths = layers.LayerPaths(new_run_folder(spark, "range"))
    layers.ingest_batch(spark, inputs.topic_source(small_dir), paths)
    got = read_bronze(spark, paths.bronze, "2026-08-10", "2026-08-16")
    ref = bf.bronze(small_dir)
    lo = pd.Timestamp("2026-08-10", tz="UTC")
    hi = pd.Timestamp("2026-08-17", tz="UTC")
    want = ref[ref["event_ts"].notna() & (ref["event_ts"] >= lo) & (ref["event_ts"] < hi)]
    assert len(want) > 0
    assert bag_diff(spark_rows(got), want, bf.BRONZE).empty
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        got.explain("formatted")
    pruned = [line for line in buf.getvalue().splitlines() if line.startswith("PartitionFilters")]
    assert pruned and "year" in pruned[0] and "day" in pruned[0]
