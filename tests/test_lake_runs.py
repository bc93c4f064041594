"""Runs that span several steps on one lake: ingest, hourly runs, backfills, retried merges and message drops."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import bag_diff, spark_rows
from barriopulse.functions.payload import decoded_payload
from barriopulse.functions.timefields import parse_instant
from barriopulse.jobs import inputs
from barriopulse.operators import movements
from barriopulse.operators.dedup import dedup_events
from barriopulse.operators.silver import accepted
from barriopulse.operators.spatial import locate_zones
from barriopulse.plans import layers, versions
from barriopulse.settings import PipelineSettings
from barriopulse.sources.topic import TopicSource, publish, read_topic, read_topic_stream
from barriopulse.streaming import queries as sq
from barriopulse.workspace import new_run_folder


def same(got, want):
    return bag_diff(spark_rows(got), spark_rows(want), list(want.columns)).empty


def test_gold_versions_change_together(spark, small_dir, monkeypatch):
    paths = layers.LayerPaths(new_run_folder(spark, "versions"))
    silver = inputs.silver(spark, small_dir)
    silver.write.parquet(paths.table("stored"))
    silver = spark.read.parquet(paths.table("stored"))
    with pytest.raises(ValueError):
        versions.read_gold(spark, paths)
    early = silver.filter("fecha < '2026-08-10'")
    assert versions.publish_gold(spark, paths, early) == 1
    with monkeypatch.context() as patch:
        patch.setattr(layers.rules, "campaign_recommendations", None)
        with pytest.raises(TypeError):
            versions.publish_gold(spark, paths, silver)
    assert same(versions.read_gold(spark, paths)["metrics_by_barrio"], layers.metrics.metrics_by_barrio(early))
    assert versions.publish_gold(spark, paths, silver) == 2
    for version, seen in ((1, early), (2, silver), (None, silver)):
        found = versions.read_gold(spark, paths, version)
        for name, want in layers.gold_tables(seen).items():
            assert same(found[name], want), (version, name)


def test_a_hot_user_is_paired_across_spans(spark):
    # Pings every three hours for ten days, between two places, with one gap that is too long.
    start = dt.datetime(2026, 8, 3, tzinfo=dt.timezone.utc)
    rows = [("u", f"{i:03d}", "ab"[i % 2], start + dt.timedelta(hours=3 * i + 2 * (i > 40))) for i in range(80)]
    rows += [("u", "x", None, start), ("u", "y", "a", None), ("v", "z", "b", start)]
    flows = movements.zone_flows(spark.createDataFrame(rows, "user_id string, event_id string, barrio string, event_ts timestamp"))
    assert {tuple(r) for r in flows.collect()} == {("a", "b", 39, 1), ("b", "a", 39, 1)}


def test_published_drop_is_read_by_batch_and_stream_without_other_topics(spark):
    folder = new_run_folder(spark, "drop")
    messages = spark.createDataFrame([(b"a",), (b"b",)], "value binary")
    for topic in ("mine", "other", "mine"):
        publish(messages, TopicSource(topic=topic, path=folder))
    source = TopicSource(topic="mine", path=folder)
    rows = read_topic(spark, source).collect()
    assert len({(r["partition"], r["offset"]) for r in rows}) == 4
    query = sq.start_file_sink(read_topic_stream(spark, source), f"{folder}-out", f"{folder}-checkpoint")
    query.awaitTermination()
    assert sorted(bytes(r["value"]) for r in spark.read.parquet(f"{folder}-out").collect()) == [b"a", b"a", b"b", b"b"]


def test_only_whole_json_objects_are_decoded(spark):
    # Made-up payloads, most of them broken on purpose.
    good, point = '{"event_id": "e"}', '{"latitude": %s, "event_id": "e"}'
    texts = [good, f" {good}\n", f"{good} more", good * 2, f"{good},{good}", "{'event_id': 'e'}", "[]", ""]
    texts += [point % value for value in ("NaN", '"NaN"', '"Infinity"', '"-34.6"', "-34.6")]
    rows = spark.createDataFrame([(t.encode(),) for t in texts], "value binary").select(decoded_payload("value").alias("p")).collect()
    assert [r["p"] and r["p"]["event_id"] for r in rows] == ["e", "e"] + [None] * 6 + ["e"] * 5
    points = [r["p"]["latitude"] for r in rows[8:]]
    assert points[0] != points[0] and points[1:] == [None, None, None, -34.6]
    times = spark.createDataFrame([("2026-08-03T10:00:00Z",), ("2026-08-03T10:00:00Z\n",)], "t string").select(parse_instant("t").alias("t"))
    assert [r["t"] is None for r in times.collect()] == [False, True]


def test_hourly_counts_of_many_batches_equal_a_batch_count(spark, small_dir):
    root = new_run_folder(spark, "hourly-counts")
    kept = dedup_events(accepted(inputs.bronze(spark, small_dir)))
    kept = kept.filter("event_ts IS NOT NULL")
    arrivals = kept.unionAll(kept.limit(5)).withColumn("part", F.ntile(12).over(Window.orderBy("kafka_timestamp"))).toPandas()
    for part, rows in arrivals.groupby("part"):
        spark.createDataFrame(rows.drop(columns="part"), kept.schema).coalesce(1).write.mode("append").parquet(f"{root}/in")
    zones = inputs.zones(spark, small_dir)
    stream = spark.readStream.schema(kept.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
    sq.start_batch_writer(sq.zone_hourly_counts(stream, zones), sq.overwrite_per_batch(f"{root}/out"), f"{root}/c", "update").awaitTermination()
    rows = spark.read.parquet(f"{root}/out")
    assert rows.select("batch_id").distinct().count() >= 10
    latest = rows.groupBy("window_start", "barrio").agg(F.max_by("pings", "batch_id").alias("pings"))
    placed = locate_zones(kept, zones, PipelineSettings()).filter("barrio IS NOT NULL")
    want = placed.groupBy(F.date_trunc("hour", "event_ts").alias("window_start"), "barrio").agg(F.count("*").alias("pings"))
    assert same(latest, want)


def test_streamed_enrichment_takes_a_user_table_of_any_size(spark, small_dir):
    root = new_run_folder(spark, "large-users")
    inputs.bronze(spark, small_dir).write.parquet(f"{root}/in")
    users, zones = inputs.users(spark, small_dir), inputs.zones(spark, small_dir)
    stream = sq.bronze_table_stream(spark, f"{root}/in")
    for query in sq.enrich_stream(stream, users, zones, root, f"{root}/c", PipelineSettings(max_broadcast_rows=0)):
        query.awaitTermination()
    assert spark.read.parquet(f"{root}/geo_events_enriched").count() >= inputs.silver(spark, small_dir).count()
