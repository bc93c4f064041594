"""Ingestion-quality reports over the Bronze rows of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriopulse.jobs import inputs
from barriopulse.operators import bronze as bronze_ops
from barriopulse.operators import silver as silver_ops
from barriopulse.operators import validation
from barriopulse.operators import reports
from barriopulse.operators.dedup import dedup_events
from barriopulse.operators.joins import skew_safe_left_join
from barriopulse.operators.silver import accepted
from barriopulse.operators.spatial import locate_zones
from barriopulse.operators.validation import has_required, in_box, reject_reasons as reasons
from barriopulse.schemas import BRONZE_SCHEMA
from barriopulse.sources.tables import read_table
from barriopulse.workspace import new_run_folder

S = inputs.DEFAULTS


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return reasons(inputs.bronze(spark, data_dir), S.required_fields, S.lat_range, S.lon_range)


def latest_events(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return reports.latest_events(inputs.bronze(spark, data_dir), k)


def bronze_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bronze_partition_counts(inputs.bronze(spark, data_dir))


def quality_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quality_by_hour(inputs.bronze(spark, data_dir), S)


def duplicate_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_events_report(inputs.bronze(spark, data_dir))


def quality_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: how many pings were read, rejected at each check, deduplicated, left without user or zone.

    The topic is decoded once, into a stored table that both halves of the funnel read. Silver is
    not built for its counts: an event gives as many Silver rows as its user has records.
    """
    stored = new_run_folder(spark, "funnel-bronze")
    inputs.bronze(spark, data_dir).write.parquet(stored)
    bronze = read_table(spark, stored, BRONZE_SCHEMA)
    users = inputs.users(spark, data_dir)
    required = has_required(S.required_fields)
    inside = in_box(S.lat_range, S.lon_range)
    counts = bronze.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(required).alias("valid"),
        F.count_if(~required).alias("invalid"),
        F.count_if(required & inside).alias("inside"),
        F.count_if(required & ~inside).alias("outside"),
    )
    records = users.groupBy("user_id").agg(F.count("*").alias("records"))
    events = locate_zones(dedup_events(accepted(bronze, S)), inputs.zones(spark, data_dir), S).select("user_id", "barrio")
    rows = F.coalesce("records", F.lit(1))
    kept = skew_safe_left_join(events, records, "user_id", S.max_broadcast_rows).agg(
        F.count("*").alias("deduplicated"),
        F.coalesce(F.sum(rows), F.lit(0)).alias("silver_rows"),
        F.count_if(F.col("records").isNull()).alias("orphans"),
        F.coalesce(F.sum(F.when(F.col("barrio").isNull(), rows)), F.lit(0)).alias("unlocated"),
    )
    n_users = users.select(F.count("*")).scalar()
    kept = kept.select(F.struct("*")).scalar()
    return counts.select(
        "rows_read",
        "valid",
        "invalid",
        "inside",
        "outside",
        kept["deduplicated"].alias("deduplicated"),
        (F.col("inside") - kept["deduplicated"]).alias("duplicates_removed"),
        n_users.alias("users_loaded"),
        kept["silver_rows"].alias("silver_rows"),
        kept["orphans"].alias("orphans"),
        kept["unlocated"].alias("unlocated"),
    )


# Reference SQL (DuckDB dialect, over the three input tables) for the one-row funnel.
QUALITY_FUNNEL_SQL = f"""
WITH b AS ({bronze_ops.BRONZE_INGEST_SQL}),
s AS ({silver_ops.SILVER_SQL}),
c AS (
  SELECT count(*) AS rows_read,
         count(*) FILTER (WHERE {validation.REQUIRED_SQL}) AS valid,
         count(*) FILTER (WHERE NOT {validation.REQUIRED_SQL}) AS invalid,
         count(*) FILTER (WHERE {validation.REQUIRED_SQL} AND {validation.IN_BOX_SQL}) AS inside,
         count(*) FILTER (WHERE {validation.REQUIRED_SQL} AND NOT {validation.IN_BOX_SQL}) AS outside
  FROM b
)
SELECT CAST(rows_read AS BIGINT) AS rows_read, CAST(valid AS BIGINT) AS valid, CAST(invalid AS BIGINT) AS invalid,
       CAST(inside AS BIGINT) AS inside, CAST(outside AS BIGINT) AS outside,
       CAST((SELECT count(DISTINCT event_id) FROM s) AS BIGINT) AS deduplicated,
       CAST(inside - (SELECT count(DISTINCT event_id) FROM s) AS BIGINT) AS duplicates_removed,
       CAST((SELECT count(*) FROM app_users) AS BIGINT) AS users_loaded,
       CAST((SELECT count(*) FROM s) AS BIGINT) AS silver_rows,
       CAST((SELECT count(*) FROM s WHERE user_id NOT IN (SELECT user_id FROM app_users)) AS BIGINT) AS orphans,
       CAST((SELECT count(*) FROM s WHERE barrio IS NULL) AS BIGINT) AS unlocated
FROM c
"""

STREAM_COUNTERS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE NOT {validation.REQUIRED_SQL}) AS BIGINT) AS invalid,
       CAST(count(*) FILTER (WHERE {validation.REQUIRED_SQL} AND NOT {validation.IN_BOX_SQL}) AS BIGINT) AS outside,
       CAST(count(*) FILTER (WHERE {validation.REQUIRED_SQL} AND {validation.IN_BOX_SQL}) AS BIGINT) AS inside
FROM ({bronze_ops.BRONZE_INGEST_SQL})
"""
