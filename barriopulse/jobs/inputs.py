"""Loading the raw inputs of a data folder and the layer plans shared by many jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barriopulse.operators.bronze import to_bronze
from barriopulse.operators.dedup import dedup_events
from barriopulse.operators.silver import accepted, build_silver
from barriopulse.schemas import USER_COLUMNS
from barriopulse.settings import PipelineSettings
from barriopulse.sources.topic import TopicSource, read_topic
from barriopulse.sources.zones import parse_features

DEFAULTS = PipelineSettings()


def topic_source(data_dir: str) -> TopicSource:
    """The topic as the ``geo_messages`` Parquet table of a data folder, one file or a folder of them, in batch or as a stream.

    The path is a pattern, since a stream takes a single file only from a pattern.
    """
    return TopicSource(path=f"{data_dir}/geo_messages.parque[t]")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, topic_source(data_dir))


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/app_users.parquet").select(*USER_COLUMNS)


def zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/zone_features.parquet")


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_features(zone_features(spark, data_dir))


def bronze(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze rows of the whole topic, as a batch ingest would append them."""
    return to_bronze(messages(spark, data_dir), DEFAULTS.time_zone, keep)


def deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_events(accepted(bronze(spark, data_dir), DEFAULTS))


def silver(spark: SparkSession, data_dir: str, settings: PipelineSettings = DEFAULTS) -> DataFrame:
    return build_silver(bronze(spark, data_dir), users(spark, data_dir), zones(spark, data_dir), settings)
