"""Streaming queries over the message topic and the Bronze stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barriopulse.operators.bronze import to_bronze
from barriopulse.operators.silver import accepted, enrich
from barriopulse.operators.spatial import locate_zones
from barriopulse.operators.validation import has_required, in_box
from barriopulse.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, PARTITION_COLUMNS, SILVER_PARTITION_COLUMNS
from barriopulse.settings import PipelineSettings
from barriopulse.sources.topic import TopicSource, read_topic_stream


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def bronze_stream(
    spark: SparkSession,
    source: TopicSource,
    settings: PipelineSettings = PipelineSettings(),
    max_per_trigger=None,
    start_offsets: dict[int, int] | None = None,
) -> DataFrame:
    """Bronze rows of the topic as an unbounded stream; no watermark, so nothing is dropped as late."""
    return to_bronze(read_topic_stream(spark, source, max_per_trigger, start_offsets), settings.time_zone)


def bronze_table_stream(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A stored Bronze table read as a stream of newly committed files."""
    return spark.readStream.format(fmt).schema(BRONZE_SCHEMA).load(path).select(*BRONZE_COLUMNS)


def start_file_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by=(),
    fmt: str = "parquet",
    available_now: bool = True,
    interval: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a file table; the sink's own log makes every batch land exactly once."""
    w = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    return _trigger(w, available_now, interval).start(path)


def start_batch_writer(
    df: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "append",
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``write(batch_df, batch_id)`` per micro-batch; ``write`` must be idempotent per batch id."""
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(w, available_now, interval).start()


def ingest_bronze(
    spark: SparkSession,
    source: TopicSource,
    bronze_path: str,
    checkpoint: str,
    settings: PipelineSettings = PipelineSettings(),
    available_now: bool = True,
    max_per_trigger=None,
    start_offsets: dict[int, int] | None = None,
) -> StreamingQuery:
    """Continuously append the topic to Bronze, partitioned by event hour, each message once."""
    return start_file_sink(
        bronze_stream(spark, source, settings, max_per_trigger, start_offsets), bronze_path, checkpoint, PARTITION_COLUMNS,
        settings.table_format, available_now,
    )


def enrich_stream(
    bronze: DataFrame,
    users: DataFrame,
    zones: DataFrame,
    root: str,
    checkpoint_root: str,
    settings: PipelineSettings = PipelineSettings(),
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Quarantine and enrich a Bronze stream into three append-only tables.

    Three queries share the source, each with its own checkpoint: schema
    rejects, geographic rejects, and accepted rows with calendar, zone and user
    columns. Users and zones are static tables joined to every micro-batch; the
    zone index is broadcast after its size is checked. Rows are not
    deduplicated here, so re-sent copies stay.
    """
    required = has_required(settings.required_fields)
    inside = in_box(settings.lat_range, settings.lon_range)
    fmt = settings.table_format
    return [
        start_file_sink(bronze.filter(~required), f"{root}/rejected_schema", f"{checkpoint_root}/rejected_schema", (), fmt, available_now),
        start_file_sink(bronze.filter(required & ~inside), f"{root}/rejected_geo", f"{checkpoint_root}/rejected_geo", (), fmt, available_now),
        start_file_sink(
            enrich(accepted(bronze, settings), users, zones, settings),
            f"{root}/geo_events_enriched",
            f"{checkpoint_root}/geo_events_enriched",
            SILVER_PARTITION_COLUMNS,
            fmt,
            available_now,
        ),
    ]


def dedup_stream(accepted_bronze: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per event id over the whole stream.

    With no watermark the state holds every id ever seen, which is what
    exactly-once deduplication over all history needs; use a state store that
    spills to disk (RocksDB) for long-running queries.
    """
    return accepted_bronze.dropDuplicates([key])


def quality_counters(bronze: DataFrame, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    """Running validation totals: one global aggregate kept in the checkpointed state."""
    required = has_required(settings.required_fields)
    inside = in_box(settings.lat_range, settings.lon_range)
    return bronze.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~required).alias("invalid"),
        F.count_if(required & ~inside).alias("outside"),
        F.count_if(required & inside).alias("inside"),
    )


def zone_hourly_counts(
    bronze: DataFrame,
    zones: DataFrame,
    settings: PipelineSettings = PipelineSettings(),
    watermark: str = "3 hours",
    window: str = "1 hour",
) -> DataFrame:
    """Located pings per neighbourhood and event-time hour, deduplicated within the watermark.

    The watermark follows the broker's time, since a device clock may run days ahead and
    would make all other pings late. It bounds how long an event id is remembered,
    and must exceed the delay after which messages are sent again. Windows stay
    open for late pings: run the query in update mode. Pings with an unparseable time have
    no window and are left out.
    """
    rows = accepted(bronze, settings).filter(F.col("event_ts").isNotNull())
    rows = rows.withWatermark("kafka_timestamp", watermark).dropDuplicatesWithinWatermark(["event_id"])
    placed = locate_zones(rows, zones, settings).filter(F.col("barrio").isNotNull())
    return placed.groupBy(F.window("event_ts", window).alias("w"), "barrio").agg(F.count(F.lit(1)).alias("pings")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "barrio", "pings"
    )


def overwrite_per_batch(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that stores each batch under ``batch_id=<id>``, replacing any earlier attempt."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")

    return write


def overwrite_latest(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that replaces one table with the batch (for complete-mode results)."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").format(fmt).save(path)

    return write
