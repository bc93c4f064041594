"""Single pipeline steps run over a data folder, for inspection and testing of each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriopulse.jobs import inputs
from barriopulse.operators import metrics, reports, users as users_ops
from barriopulse.operators.bronze import decode_events as decode, with_event_time, with_partition_columns
from barriopulse.operators.silver import with_calendar
from barriopulse.operators.spatial import locate_zones, zone_hits
from barriopulse.operators.validation import has_required, in_box
from barriopulse.schemas import BRONZE_COLUMNS, SILVER_COLUMNS

_KEY = ("partition", "offset")
S = inputs.DEFAULTS


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven payload fields and broker time per message, keyed by partition and offset."""
    return decode(inputs.messages(spark, data_dir), keep=_KEY)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_event_time(decode_events(spark, data_dir)).select(*_KEY, "timestamp", "event_ts")


def partition_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_partition_columns(parse_event_time(spark, data_dir), time_zone=S.time_zone)
    return df.select(*_KEY, "event_ts", "year", "month", "day", "hour")


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_calendar(parse_event_time(spark, data_dir), time_zone=S.time_zone)
    return df.select(*_KEY, "event_ts", "fecha", "hora_del_dia", "dia_semana")


def split_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Bronze row with ``passes``: true when all required fields are present."""
    return inputs.bronze(spark, data_dir).withColumn("passes", has_required(S.required_fields))


def split_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with all required fields, with ``inside``: true when the point is in the city box."""
    passing = inputs.bronze(spark, data_dir).filter(has_required(S.required_fields))
    return passing.withColumn("inside", in_box(S.lat_range, S.lon_range))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.deduplicated(spark, data_dir).select(*BRONZE_COLUMNS)


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return users_ops.with_age_band(inputs.users(spark, data_dir), S.age_limits).select("user_id", "edad", "age_band")


def user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return users_ops.user_cohorts(inputs.users(spark, data_dir))


def resolve_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean record per user, so that joining it to events repeats none."""
    return users_ops.resolve_users(inputs.users(spark, data_dir))


def user_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return users_ops.user_key_conflicts(inputs.users(spark, data_dir))


def user_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return users_ops.user_table_validation(inputs.users(spark, data_dir), S.age_limits)


def join_users(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = users_ops.join_users(inputs.deduplicated(spark, data_dir), inputs.users(spark, data_dir))
    return joined.select("event_id", "user_id", *users_ops.attribute_columns())


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    orphans = users_ops.orphan_events(inputs.deduplicated(spark, data_dir), inputs.users(spark, data_dir))
    return orphans.select("event_id", "user_id")


def locate_barrio(spark: SparkSession, data_dir: str) -> DataFrame:
    located = locate_zones(inputs.deduplicated(spark, data_dir), inputs.zones(spark, data_dir), S, with_order=True)
    return located.select("event_id", "latitude", "longitude", "zone_order", "barrio")


def locate_comuna(spark: SparkSession, data_dir: str) -> DataFrame:
    located = locate_zones(inputs.deduplicated(spark, data_dir), inputs.zones(spark, data_dir), S)
    return located.select("event_id", "barrio", "comuna")


def boundary_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events exactly on some zone's boundary, with how many zones' boundaries hold them."""
    hits = zone_hits(inputs.deduplicated(spark, data_dir), inputs.zones(spark, data_dir), S)
    return hits.filter(F.size("touching") > 0).select(
        "event_id", "latitude", "longitude", F.size("touching").cast("bigint").alias("zones_touching"), "barrio"
    )


def overlap_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events strictly inside two or more zones, where file order picks the winner."""
    hits = zone_hits(inputs.deduplicated(spark, data_dir), inputs.zones(spark, data_dir), S)
    return hits.filter(F.size("containing") >= 2).select(
        "event_id",
        F.size("containing").cast("bigint").alias("n_zones"),
        F.array_join(F.transform("containing", lambda z: z.cast("string")), "|").alias("zone_orders"),
        "barrio",
    )


def located_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.located(inputs.silver(spark, data_dir)).select(*SILVER_COLUMNS)


def unlocated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.unlocated(inputs.silver(spark, data_dir)).select("event_id", "user_id", "latitude", "longitude")


def night_or_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.night_or_weekend(inputs.silver(spark, data_dir), S.night_hours, S.weekend_days)


def unparseable_time_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unparseable_time_events(inputs.deduplicated(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_arrivals(inputs.deduplicated(spark, data_dir), 3600)


def future_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.future_events(inputs.deduplicated(spark, data_dir), 3600)


def scan_zones_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.zones(spark, data_dir)


def zone_geometry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zone_geometry_check(inputs.zones(spark, data_dir))


def zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zone_profile(inputs.zone_features(spark, data_dir), inputs.zones(spark, data_dir))
