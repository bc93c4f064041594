"""Round trips through the storage layer and full layer refreshes over a data folder.

Every job writes into a fresh folder under the session's shared checkpoint
folder (see ``barriopulse.workspace``) and returns what it reads back, so the
result proves the write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barriopulse.functions.payload import encoded_payload
from barriopulse.jobs import inputs
from barriopulse.operators import bronze as bronze_ops
from barriopulse.operators import metrics, rules, validation
from barriopulse.operators import silver as silver_ops
from barriopulse.operators.validation import has_required, in_box
from barriopulse.plans import backfill as backfill_plan
from barriopulse.plans import layers
from barriopulse.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, METRICS_BY_BARRIO_SCHEMA, SILVER_SCHEMA
from barriopulse.sources import sinks
from barriopulse.sources.tables import read_bronze, read_table
from barriopulse.sources.topic import TopicSource, publish, read_topic
from barriopulse.sources.users import read_users_csv, write_users_csv
from barriopulse.workspace import new_run_folder

S = inputs.DEFAULTS
SPLIT_INSTANT = dt.datetime(2026, 8, 17, tzinfo=dt.timezone.utc)
SPLIT_DATE = dt.date(2026, 8, 17)


def _paths(spark: SparkSession, label: str) -> layers.LayerPaths:
    return layers.LayerPaths(new_run_folder(spark, label))


def _ingested(spark: SparkSession, data_dir: str, label: str) -> layers.LayerPaths:
    paths = _paths(spark, label)
    layers.ingest_batch(spark, inputs.topic_source(data_dir), paths, S)
    return paths


def scan_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw envelope rows of the whole topic (earliest to latest offset), undecoded."""
    return read_topic(spark, inputs.topic_source(data_dir))


def bronze_ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the whole topic to a new Bronze table and return the table as stored."""
    paths = _ingested(spark, data_dir, "bronze-batch")
    return read_bronze(spark, paths.bronze, fmt=S.table_format)


def scan_bronze_table(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _ingested(spark, data_dir, "bronze-scan")
    return read_bronze(spark, paths.bronze, fmt=S.table_format)


def sink_bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append Bronze in two batches (before the split instant, then the rest) and read it back."""
    paths = _paths(spark, "bronze-append")
    bronze = inputs.bronze(spark, data_dir)
    early = F.col("event_ts") < F.lit(SPLIT_INSTANT)
    sinks.append_bronze(bronze.filter(early), paths.bronze, S.table_format)
    sinks.append_bronze(bronze.filter(~F.coalesce(early, F.lit(False))), paths.bronze, S.table_format)
    return read_bronze(spark, paths.bronze, fmt=S.table_format)


def sink_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each reject set to its own table only when non-empty, then read both back."""
    paths = _paths(spark, "quarantine")
    bronze = inputs.bronze(spark, data_dir)
    required = has_required(S.required_fields)
    inside = in_box(S.lat_range, S.lon_range)
    written = []
    for name, cond in (("rejected_schema", ~required), ("rejected_geo", required & ~inside)):
        if sinks.append_if_rows(bronze.filter(cond).select(*BRONZE_COLUMNS), paths.table(name), S.table_format):
            written.append(name)
    out = None
    for name in written:
        t = read_table(spark, paths.table(name), BRONZE_SCHEMA, S.table_format)
        t = t.select(F.lit(name).alias("reject_table"), *BRONZE_COLUMNS)
        out = t if out is None else out.unionByName(t)
    if out is None:
        schema = T.StructType([T.StructField("reject_table", T.StringType())] + list(BRONZE_SCHEMA.fields))
        out = spark.createDataFrame([], schema)
    return out


def sink_silver_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver without zones by date, then replace it (rows and schema) by date and zone."""
    paths = _ingested(spark, data_dir, "silver-replace")
    bronze = read_bronze(spark, paths.bronze, fmt=S.table_format)
    silver = layers.build_silver(bronze, inputs.users(spark, data_dir), inputs.zones(spark, data_dir), S)
    first = silver.drop("barrio", "comuna")
    sinks.replace_table(first, paths.silver, ("fecha",), S.table_format)
    sinks.replace_table(silver, paths.silver, ("fecha", "barrio"), S.table_format)
    return read_table(spark, paths.silver, SILVER_SCHEMA, S.table_format)


def sink_gold_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write metrics_by_barrio, then overwrite the whole table with the later dates only."""
    paths = _paths(spark, "gold-overwrite")
    silver = inputs.silver(spark, data_dir)
    staging = paths.table("metrics_staging")
    sinks.replace_table(metrics.metrics_by_barrio(silver), staging, (), S.table_format)
    stored = read_table(spark, staging, METRICS_BY_BARRIO_SCHEMA, S.table_format)
    target = paths.table("metrics_by_barrio")
    sinks.replace_table(stored, target, ("fecha",), S.table_format)
    sinks.replace_table(stored.filter(F.col("fecha") >= F.lit(SPLIT_DATE)), target, ("fecha",), S.table_format)
    return read_table(spark, target, METRICS_BY_BARRIO_SCHEMA, S.table_format)


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode deduplicated pings as JSON messages into a message-file drop and read them back."""
    target = TopicSource(topic="geo-pings", path=new_run_folder(spark, "publish"))
    messages = inputs.deduplicated(spark, data_dir).select(
        F.col("event_id").cast("binary").alias("key"), encoded_payload().alias("value")
    )
    publish(messages, target, mode="errorifexists")
    return spark.read.parquet(target.path).select(F.col("key").cast("string").alias("event_id"), "value")


def sink_users_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user export as UTF-8 CSV with a header and read it back with the declared schema."""
    target = new_run_folder(spark, "users-csv")
    write_users_csv(inputs.users(spark, data_dir), target)
    return read_users_csv(spark, target)


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _ingested(spark, data_dir, "silver-refresh")
    return layers.refresh_silver(spark, paths, inputs.users(spark, data_dir), inputs.zones(spark, data_dir), S)


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _ingested(spark, data_dir, "gold-refresh")
    layers.refresh_silver(spark, paths, inputs.users(spark, data_dir), inputs.zones(spark, data_dir), S)
    return layers.refresh_gold(spark, paths, S)["campaign_recommendations"]


def refresh_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _ingested(spark, data_dir, "refresh")
    return layers.refresh_layers(spark, paths, inputs.users(spark, data_dir), inputs.zones(spark, data_dir), S)


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and column list of the topic and of every layer table after a full refresh."""
    paths = _ingested(spark, data_dir, "summary")
    layers.refresh_layers(spark, paths, inputs.users(spark, data_dir), inputs.zones(spark, data_dir), S)
    topic = spark.read.parquet(f"{data_dir}/geo_messages.parquet")
    rows = [("geo_messages", topic.count(), ",".join(topic.columns))]
    for name in ("geo_events",) + layers.REFRESHED_TABLES:
        t = layers.read_layer(spark, paths, name, S)
        rows.append((name, t.count(), ",".join(t.columns)))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, column_list string")


def backfill_date_range(spark: SparkSession, data_dir: str, first: str = "2026-08-10", last: str = "2026-08-16") -> DataFrame:
    """Rebuild Silver and metrics_by_barrio for a date range after a full refresh; return that range."""
    paths = _ingested(spark, data_dir, "backfill")
    users, zones = inputs.users(spark, data_dir), inputs.zones(spark, data_dir)
    layers.refresh_silver(spark, paths, users, zones, S)
    layers.refresh_gold(spark, paths, S)
    lo, hi = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    backfill_plan.backfill_dates(spark, paths, users, zones, lo, hi, S)
    out = layers.read_layer(spark, paths, "metrics_by_barrio", S)
    return out.filter(F.col("fecha").between(F.lit(lo), F.lit(hi)))



# Reference SQL (DuckDB dialect, over the three input tables) of what the round trips above read back.
SCAN_TOPIC_SQL = 'SELECT topic, "partition", "offset", value, "timestamp" FROM geo_messages'

STORED_BRONZE_SQL = bronze_ops.BRONZE_INGEST_SQL

STORED_SILVER_SQL = silver_ops.SILVER_SQL

STORED_USERS_SQL = "SELECT user_id, nombre, edad, rango_etario, genero, segmento, fecha_alta, provincia FROM app_users"

GOLD_AFTER_OVERWRITE_SQL = f"SELECT * FROM ({metrics.METRICS_BY_BARRIO_SQL}) WHERE fecha >= DATE '2026-08-17'"

BACKFILLED_METRICS_SQL = f"SELECT * FROM ({metrics.METRICS_BY_BARRIO_SQL}) WHERE fecha BETWEEN DATE '2026-08-10' AND DATE '2026-08-16'"

QUARANTINE_SQL = f"""
SELECT 'rejected_schema' AS reject_table, * FROM ({bronze_ops.BRONZE_INGEST_SQL}) WHERE NOT {validation.REQUIRED_SQL}
UNION ALL
SELECT 'rejected_geo', * FROM ({bronze_ops.BRONZE_INGEST_SQL})
WHERE {validation.REQUIRED_SQL} AND NOT {validation.IN_BOX_SQL}
"""

LAYER_COUNTS_SQL = f"""
SELECT 'rejected_schema' AS table_name, CAST(count(*) AS BIGINT) AS n_rows
  FROM ({bronze_ops.BRONZE_INGEST_SQL}) WHERE NOT {validation.REQUIRED_SQL}
UNION ALL SELECT 'rejected_geo', CAST(count(*) AS BIGINT) FROM ({validation.SPLIT_BBOX_SQL}) WHERE NOT inside
UNION ALL SELECT 'geo_events_enriched', CAST(count(*) AS BIGINT) FROM ({silver_ops.SILVER_SQL})
UNION ALL SELECT 'metrics_by_barrio', CAST(count(*) AS BIGINT) FROM ({metrics.METRICS_BY_BARRIO_SQL})
UNION ALL SELECT 'metrics_by_segment_hour', CAST(count(*) AS BIGINT) FROM ({metrics.METRICS_BY_SEGMENT_HOUR_SQL})
UNION ALL SELECT 'metrics_by_age_weekday', CAST(count(*) AS BIGINT) FROM ({metrics.METRICS_BY_AGE_WEEKDAY_SQL})
UNION ALL SELECT 'campaign_recommendations', CAST(count(*) AS BIGINT) FROM ({rules.CAMPAIGN_RECOMMENDATIONS_SQL})
"""

_LISTS = {name: ",".join(f.name for f in schema.fields) for name, schema in layers.TABLE_SCHEMAS.items()}

TABLE_SUMMARY_SQL = f"""
SELECT 'geo_messages' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       'partition,offset,timestamp,timestampType,topic,key,value' AS column_list FROM geo_messages
UNION ALL SELECT 'geo_events', CAST(count(*) AS BIGINT), '{_LISTS["geo_events"]}' FROM geo_messages
UNION ALL SELECT table_name, n_rows, CASE table_name
    WHEN 'rejected_schema' THEN '{_LISTS["rejected_schema"]}'
    WHEN 'rejected_geo' THEN '{_LISTS["rejected_geo"]}'
    WHEN 'geo_events_enriched' THEN '{_LISTS["geo_events_enriched"]}'
    WHEN 'metrics_by_barrio' THEN '{_LISTS["metrics_by_barrio"]}'
    WHEN 'metrics_by_segment_hour' THEN '{_LISTS["metrics_by_segment_hour"]}'
    WHEN 'metrics_by_age_weekday' THEN '{_LISTS["metrics_by_age_weekday"]}'
    WHEN 'campaign_recommendations' THEN '{_LISTS["campaign_recommendations"]}'
  END
FROM ({LAYER_COUNTS_SQL})
"""
