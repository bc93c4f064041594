"""Full rebuilds of the layers, as an hourly job runs them.

Each stage reads the previous stage's stored table rather than re-deriving it,
so lineage stays short and a lost executor only recomputes its own stage. A
full rebuild replaces the reject tables instead of appending to them, so
re-running it changes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barriopulse.operators import metrics, rules
from barriopulse.operators.bronze import to_bronze
from barriopulse.operators.silver import build_silver, silver_report
from barriopulse.operators.validation import has_required, in_box
from barriopulse.plans.merges import supersede_merge
from barriopulse.schemas import (
    BRONZE_COLUMNS,
    BRONZE_SCHEMA,
    METRICS_BY_AGE_WEEKDAY_SCHEMA,
    METRICS_BY_BARRIO_SCHEMA,
    METRICS_BY_SEGMENT_HOUR_SCHEMA,
    RECOMMENDATION_SCHEMA,
    SILVER_PARTITION_COLUMNS,
    SILVER_SCHEMA,
)
from barriopulse.settings import PipelineSettings
from barriopulse.sources import sinks
from barriopulse.sources.tables import read_bronze, read_table, table_exists
from barriopulse.sources.topic import TopicSource, read_topic

logger = logging.getLogger(__name__)

GOLD_TABLES = ("metrics_by_barrio", "metrics_by_segment_hour", "metrics_by_age_weekday", "campaign_recommendations")

#: Names the rejects of a full rebuild, beside those of merged slices.
REBUILD = "rebuild"
#: Small tables beside the layers: what batches have loaded of the topic, and what has been compacted.
LOADED_OFFSETS = "partition int, until long"
COMPACTIONS = "number int, folder string, newest long"

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "geo_events": BRONZE_SCHEMA,
    "rejected_schema": BRONZE_SCHEMA,
    "rejected_geo": BRONZE_SCHEMA,
    "geo_events_enriched": SILVER_SCHEMA,
    "metrics_by_barrio": METRICS_BY_BARRIO_SCHEMA,
    "metrics_by_segment_hour": METRICS_BY_SEGMENT_HOUR_SCHEMA,
    "metrics_by_age_weekday": METRICS_BY_AGE_WEEKDAY_SCHEMA,
    "campaign_recommendations": RECOMMENDATION_SCHEMA,
}


@dataclass(frozen=True)
class LayerPaths:
    """Table locations under one root folder."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def bronze(self) -> str:
        return self.table("geo_events")

    @property
    def bronze_stream(self) -> str:
        # Streaming file sinks keep their own log, so they never share a folder with batch appends.
        return self.table("geo_events_stream")

    @property
    def rejected_schema(self) -> str:
        return self.table("rejected_schema")

    @property
    def rejected_geo(self) -> str:
        return self.table("rejected_geo")

    @property
    def silver(self) -> str:
        return self.table("geo_events_enriched")

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def read_layer(spark: SparkSession, paths: LayerPaths, name: str, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    return read_table(spark, paths.table(name), TABLE_SCHEMAS[name], settings.table_format)


def ingest_batch(
    spark: SparkSession, source: TopicSource, paths: LayerPaths, settings: PipelineSettings = PipelineSettings()
) -> DataFrame:
    """Read the topic as a bounded batch and append it to Bronze; returns the appended rows.

    The offsets that it reached are kept, so that a later batch, and then the stream, go on from there. Once the stream
    has begun, there is nothing left for a batch to load.
    """
    if table_exists(spark, paths.bronze_stream, settings.table_format):
        raise ValueError("this lake ingests its topic incrementally; batches load history before that")
    loaded = loaded_offsets(spark, paths)
    reached = read_topic(spark, source, loaded).groupBy("partition").agg((F.max("offset") + 1).alias("until"))
    reached = {row["partition"]: row["until"] for row in reached.collect()}
    bronze = to_bronze(read_topic(spark, source, loaded, loaded | reached), settings.time_zone)
    sinks.append_bronze(bronze, paths.bronze, settings.table_format)
    if reached:
        record = spark.createDataFrame(list(reached.items()), LOADED_OFFSETS).coalesce(1)
        record.write.mode("append").parquet(paths.table("_loaded_offsets"))
    return bronze


def loaded_offsets(spark: SparkSession, paths: LayerPaths) -> dict[int, int]:
    """By partition of the topic, the first offset that no batch has loaded; one entry per partition."""
    table = paths.table("_loaded_offsets")
    if not table_exists(spark, table):
        return {}
    rows = spark.read.schema(LOADED_OFFSETS).parquet(table).groupBy("partition").agg(F.max("until").alias("until")).collect()
    return {row["partition"]: row["until"] for row in rows}


def latest_compaction(spark: SparkSession, paths: LayerPaths) -> Row | None:
    """Number and folder of the latest compaction, and the time of the newest file that went into it."""
    table = paths.table("_compactions")
    if not table_exists(spark, table):
        return None
    return spark.read.schema(COMPACTIONS).parquet(table).orderBy(F.desc("number")).first()


def all_bronze(
    spark: SparkSession,
    paths: LayerPaths,
    first_date: dt.date | None = None,
    last_date: dt.date | None = None,
    settings: PipelineSettings = PipelineSettings(),
    with_file: bool = False,
) -> DataFrame:
    """Every ingested message once, whether a bounded read or the checkpointed stream brought it in.

    The two kinds of ingest keep folders of their own, and the stream begins where the batches
    ended. After a compaction, its folder stands for all that was there before.
    """
    fmt = settings.table_format
    compacted = latest_compaction(spark, paths)
    parts = [(compacted["folder"] if compacted else paths.bronze, None), (paths.bronze_stream, compacted and compacted["newest"])]
    found = [
        read_bronze(spark, path, first_date, last_date, fmt, newer_than, with_file)
        for path, newer_than in parts
        if table_exists(spark, path, fmt)
    ]
    return reduce(DataFrame.unionAll, found) if found else read_bronze(spark, paths.bronze, first_date, last_date, fmt)


def replace_rejects(rejects: DataFrame, path: str, fmt: str) -> None:
    """Replace a whole reject table, with the folder layout to which merged slices add theirs."""
    rejects = rejects.select(*BRONZE_COLUMNS, F.lit(REBUILD).alias("slice"))
    sinks.replace_table(rejects, path, ("slice",), fmt)


def refresh_silver(
    spark: SparkSession,
    paths: LayerPaths,
    users: DataFrame,
    zones: DataFrame,
    settings: PipelineSettings = PipelineSettings(),
    bronze: DataFrame | None = None,
) -> DataFrame:
    """Rebuild both reject tables and Silver from Bronze; returns Silver as stored.

    The numbers of events with an unknown user and without a zone are logged and
    kept in the table ``silver_report``.
    """
    fmt = settings.table_format
    if bronze is None:
        bronze = all_bronze(spark, paths, settings=settings)
    supersede_merge(spark, paths.root)
    required = has_required(settings.required_fields)
    inside = in_box(settings.lat_range, settings.lon_range)
    replace_rejects(bronze.filter(~required), paths.rejected_schema, fmt)
    replace_rejects(bronze.filter(required & ~inside), paths.rejected_geo, fmt)
    silver = build_silver(bronze, users, zones, settings)
    sinks.replace_table(silver, paths.silver, SILVER_PARTITION_COLUMNS, fmt)
    report_silver(spark, paths, users, settings)
    return read_table(spark, paths.silver, SILVER_SCHEMA, fmt)


def report_silver(spark: SparkSession, paths: LayerPaths, users: DataFrame, settings: PipelineSettings = PipelineSettings()) -> None:
    """Log and store how many events of stored Silver have an unknown user, and how many have no zone."""
    fmt = settings.table_format
    silver = read_table(spark, paths.silver, SILVER_SCHEMA, fmt)
    sinks.replace_table(silver_report(silver, users), paths.table("silver_report"), (), fmt)
    report = spark.read.format(fmt).load(paths.table("silver_report")).first().asDict()
    logger.info("Silver: %(unknown_user_events)d events of unknown users, %(unlocated_events)d outside all zones", report)


def gold_tables(silver: DataFrame, threshold: int = 1) -> dict[str, DataFrame]:
    """The four Gold tables as lazy plans over ``silver``."""
    by_barrio = metrics.metrics_by_barrio(silver)
    seg_hour = metrics.metrics_by_segment_hour(silver)
    age_wd = metrics.metrics_by_age_weekday(silver)
    return {
        "metrics_by_barrio": by_barrio,
        "metrics_by_segment_hour": seg_hour,
        "metrics_by_age_weekday": age_wd,
        "campaign_recommendations": rules.campaign_recommendations(seg_hour, age_wd, threshold),
    }


def refresh_gold(
    spark: SparkSession, paths: LayerPaths, settings: PipelineSettings = PipelineSettings(), silver: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Replace the three metric tables, then derive the recommendations from the stored metrics."""
    fmt = settings.table_format
    if silver is None:
        silver = read_table(spark, paths.silver, SILVER_SCHEMA, fmt)
    plans = gold_tables(silver, settings.rule_threshold)
    sinks.replace_table(plans["metrics_by_barrio"], paths.table("metrics_by_barrio"), ("fecha",), fmt)
    for name in ("metrics_by_segment_hour", "metrics_by_age_weekday"):
        sinks.replace_table(plans[name], paths.table(name), (), fmt)
    seg_hour = read_layer(spark, paths, "metrics_by_segment_hour", settings)
    age_wd = read_layer(spark, paths, "metrics_by_age_weekday", settings)
    recs = rules.campaign_recommendations(seg_hour, age_wd, settings.rule_threshold)
    sinks.replace_table(recs, paths.table("campaign_recommendations"), (), fmt)
    return {name: read_layer(spark, paths, name, settings) for name in GOLD_TABLES}


REFRESHED_TABLES = ("rejected_schema", "rejected_geo", "geo_events_enriched") + GOLD_TABLES


def table_counts(spark: SparkSession, paths: LayerPaths, names=REFRESHED_TABLES, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    """(table_name, n_rows) of stored tables; each count is a small Spark job over file footers."""
    rows = [(name, read_layer(spark, paths, name, settings).count()) for name in names]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def refresh_layers(
    spark: SparkSession,
    paths: LayerPaths,
    users: DataFrame,
    zones: DataFrame,
    settings: PipelineSettings = PipelineSettings(),
    bronze: DataFrame | None = None,
) -> DataFrame:
    """Rebuild rejects, Silver and Gold from the stored Bronze table; report each table's rows.

    Counts are read back from the stored tables (Parquet footers) rather than observed during the
    writes: observed metrics are accumulators, which a stage re-run after a lost executor can inflate.
    """
    refresh_silver(spark, paths, users, zones, settings, bronze)
    refresh_gold(spark, paths, settings)
    return table_counts(spark, paths, settings=settings)


def silver_status_counts(bronze: DataFrame, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    required = has_required(settings.required_fields)
    inside = in_box(settings.lat_range, settings.lon_range)
    return bronze.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~required).alias("invalid"),
        F.count_if(required & ~inside).alias("outside"),
        F.count_if(required & inside).alias("inside"),
    )
