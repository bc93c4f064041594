"""Streaming jobs over a data folder: the topic file is consumed as a stream with ``availableNow``.

Each job runs its query to the end of the available input, then runs it a
second time from the same checkpoint, as a restart would; the second run must
find nothing new. What the sinks hold afterwards is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from barriopulse.jobs import inputs
from barriopulse.operators.validation import has_required, in_box
from barriopulse.plans import incremental, layers
from barriopulse.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from barriopulse.sources.tables import read_table
from barriopulse.streaming import queries as sq
from barriopulse.workspace import new_run_folder

S = inputs.DEFAULTS
REJECT_TABLES = ("rejected_schema", "rejected_geo")


def _twice(start) -> None:
    for _ in range(2):
        for q in start():
            q.awaitTermination()


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into Bronze as a stream, restart it, and return the Bronze table."""
    root = new_run_folder(spark, "stream-bronze")
    source = inputs.topic_source(data_dir)
    _twice(lambda: [sq.ingest_bronze(spark, source, f"{root}/geo_events", f"{root}/_checkpoints/bronze", S)])
    return read_table(spark, f"{root}/geo_events", BRONZE_SCHEMA, S.table_format)


def bronze_ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two checkpointed ingest runs over the topic; each message lands in Bronze once."""
    paths = layers.LayerPaths(new_run_folder(spark, "incremental-ingest"))
    for _ in range(2):
        incremental.ingest_available(spark, inputs.topic_source(data_dir), paths, S)
    return incremental.read_streamed_bronze(spark, paths, S)


def _streamed_bronze(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Bronze of the topic, ingested by the streaming query, then read as a stream of its files."""
    source = inputs.topic_source(data_dir)
    sq.ingest_bronze(spark, source, f"{root}/geo_events", f"{root}/_checkpoints/bronze", S).awaitTermination()
    return sq.bronze_table_stream(spark, f"{root}/geo_events", S.table_format)


def stream_silver_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_folder(spark, "stream-silver")
    bronze = _streamed_bronze(spark, data_dir, root)
    users, zones = inputs.users(spark, data_dir), inputs.zones(spark, data_dir)
    _twice(lambda: sq.enrich_stream(bronze, users, zones, root, f"{root}/_checkpoints", S))
    return read_table(spark, f"{root}/geo_events_enriched", SILVER_SCHEMA, S.table_format)


def stream_silver_enrich_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the streaming enrichment quarantined, across a restart: both reject tables."""
    root = new_run_folder(spark, "stream-rejects")
    bronze = _streamed_bronze(spark, data_dir, root)
    users, zones = inputs.users(spark, data_dir), inputs.zones(spark, data_dir)
    _twice(lambda: sq.enrich_stream(bronze, users, zones, root, f"{root}/_checkpoints", S))
    tables = [read_table(spark, f"{root}/{name}", BRONZE_SCHEMA).select(F.lit(name).alias("reject_table"), "*") for name in REJECT_TABLES]
    return tables[0].unionAll(tables[1])


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_folder(spark, "stream-dedup")
    bronze = _streamed_bronze(spark, data_dir, root)
    passing = bronze.filter(has_required(S.required_fields) & in_box(S.lat_range, S.lon_range))
    deduped = sq.dedup_stream(passing)
    _twice(lambda: [sq.start_file_sink(deduped, f"{root}/deduplicated", f"{root}/_checkpoints/dedup")])
    return read_table(spark, f"{root}/deduplicated", BRONZE_SCHEMA, S.table_format)


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_folder(spark, "stream-counters")
    bronze = _streamed_bronze(spark, data_dir, root)
    counters = sq.quality_counters(bronze, S)
    out = f"{root}/counters"
    _twice(lambda: [sq.start_batch_writer(counters, sq.overwrite_latest(out), f"{root}/_checkpoints/counters", "complete")])
    return spark.read.parquet(out).select("rows_read", "invalid", "outside", "inside")


def stream_zone_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings per zone and event-time hour, with a watermark; the latest count of each window is returned."""
    root = new_run_folder(spark, "stream-zone-hourly")
    bronze = _streamed_bronze(spark, data_dir, root)
    counts = sq.zone_hourly_counts(bronze, inputs.zones(spark, data_dir), S)
    out = f"{root}/zone_hourly"
    _twice(lambda: [sq.start_batch_writer(counts, sq.overwrite_per_batch(out), f"{root}/_checkpoints/zone_hourly", "update")])
    rows = spark.read.parquet(out)
    latest = Window.partitionBy("window_start", "barrio").orderBy(F.col("batch_id").desc())
    return (
        rows.withColumn("_r", F.row_number().over(latest))
        .filter("_r = 1")
        .select("window_start", "window_end", "barrio", F.col("pings").cast("bigint").alias("pings"))
    )

