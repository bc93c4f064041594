"""The message topic: a bounded batch read or an unbounded stream of envelopes.

A topic is described by :class:`TopicSource`. With ``bootstrap_servers`` set it
is read through Spark's Kafka source; otherwise ``path`` names a folder (or
file) of envelope rows with the Kafka column layout, such as a landing zone that
a connector fills, which is read the same way in batch or as a stream.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriopulse.schemas import ENVELOPE_SCHEMA

ENVELOPE_COLUMNS = ("topic", "partition", "offset", "value", "timestamp")


@dataclass(frozen=True)
class TopicSource:
    topic: str = "geo-pings"
    bootstrap_servers: str | None = None
    path: str | None = None
    file_format: str = "parquet"
    options: dict = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None


def _offset_filter(df: DataFrame, start: dict[int, int] | None, end: dict[int, int] | None) -> DataFrame:
    cond = F.lit(True)
    for bound, op in ((start, "ge"), (end, "lt")):
        if not bound:
            continue
        parts = list(bound.items())
        expr = None
        for partition, off in parts:
            c = (F.col("partition") == partition) & (
                (F.col("offset") >= off) if op == "ge" else (F.col("offset") < off)
            )
            expr = c if expr is None else expr | c
        listed = F.col("partition").isin([p for p, _ in parts])
        cond = cond & (expr | ~listed)
    return df.filter(cond)


def read_topic(
    spark: SparkSession,
    source: TopicSource,
    start_offsets: dict[int, int] | None = None,
    end_offsets: dict[int, int] | None = None,
) -> DataFrame:
    """Bounded read of the topic between per-partition offsets (start inclusive, end exclusive).

    Defaults are the earliest and latest offsets, i.e. the whole topic. For
    envelope files, partitions absent from a bound are read in full on that side;
    Spark's Kafka source instead needs every partition listed once any is given.
    Nothing is decoded.
    """
    if source.is_kafka:
        reader = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", _kafka_offsets(source.topic, start_offsets, "earliest"))
            .option("endingOffsets", _kafka_offsets(source.topic, end_offsets, "latest"))
        )
        for k, v in source.options.items():
            reader = reader.option(k, v)
        return reader.load().select(*ENVELOPE_COLUMNS)
    df = spark.read.format(source.file_format).options(**source.options).load(source.path)
    df = df.filter(F.col("topic") == source.topic) if "topic" in df.columns and source.topic else df
    return _offset_filter(df, start_offsets, end_offsets).select(*ENVELOPE_COLUMNS)


def read_topic_stream(
    spark: SparkSession, source: TopicSource, max_per_trigger: int | None = None, start_offsets: dict[int, int] | None = None
) -> DataFrame:
    """Unbounded read of the topic, for Structured Streaming.

    Messages before the start offset of their partition are skipped; partitions without one are read from the beginning.
    """
    if source.is_kafka:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "true")
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
    else:
        reader = spark.readStream.format(source.file_format).schema(ENVELOPE_SCHEMA)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    for k, v in source.options.items():
        reader = reader.option(k, v)
    df = reader.load() if source.is_kafka else reader.load(source.path)
    if not source.is_kafka and source.topic:
        df = df.filter(F.col("topic") == source.topic)
    return _offset_filter(df, start_offsets, None).select(*ENVELOPE_COLUMNS)


def _kafka_offsets(topic: str, offsets: dict[int, int] | None, default: str) -> str:
    if not offsets:
        return default
    return json.dumps({topic: {str(p): o for p, o in offsets.items()}})


def publish(messages: DataFrame, target: TopicSource, mode: str = "append") -> None:
    """Write ``value`` (and optional ``key``) messages to the topic, or as envelope files to its path.

    With Kafka, each row becomes one record of ``target.topic``; a file
    drop gets the whole envelope, so that both readers consume it. Its offsets rise
    with the time of the drop.
    """
    cols = [c for c in ("key", "value") if c in messages.columns]
    if target.is_kafka:
        writer = (
            messages.select(*cols).write.format("kafka")
            .option("kafka.bootstrap.servers", target.bootstrap_servers)
            .option("topic", target.topic)
        )
        for k, v in target.options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    within_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    envelope = {
        "key": F.col("key").cast("binary") if "key" in cols else F.lit(None).cast("binary"),
        "value": F.col("value"),
        "topic": F.lit(target.topic),
        "partition": F.spark_partition_id(),
        "offset": F.unix_micros(F.current_timestamp()) + within_task,
        "timestamp": F.date_trunc("millisecond", F.current_timestamp()),
        "timestampType": F.lit(0),
    }
    files = messages.select(*[column.alias(name) for name, column in envelope.items()])
    files.write.mode(mode).format(target.file_format).save(target.path)
