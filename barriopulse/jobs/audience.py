"""Gold metrics, campaign rules, rankings and estimates over the Silver rows of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barriopulse.jobs import inputs
from barriopulse.operators import hotspots, metrics, movements, releases, reports, rules, sketches
from barriopulse.operators.dedup import dedup_events
from barriopulse.operators.joins import skew_safe_left_join
from barriopulse.operators.silver import accepted, with_calendar
from barriopulse.operators.spatial import locate_zones
from barriopulse.operators.users import resolve_users
from barriopulse.schemas import SILVER_COLUMNS, USER_COLUMNS
from barriopulse.sources import sinks
from barriopulse.sources.tables import read_table
from barriopulse.workspace import new_run_folder

S = inputs.DEFAULTS


def metrics_by_barrio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and exact distinct users per event date, neighbourhood and district."""
    return metrics.metrics_by_barrio(inputs.silver(spark, data_dir))


def metrics_by_segment_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metrics_by_segment_hour(inputs.silver(spark, data_dir))


def metrics_by_age_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metrics_by_age_weekday(inputs.silver(spark, data_dir))


def metrics_by_comuna_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metrics_by_comuna_day(inputs.silver(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_active_users(inputs.silver(spark, data_dir))


def zone_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.zone_distribution(inputs.silver(spark, data_dir))


def zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.zone_coverage(inputs.silver(spark, data_dir), inputs.zones(spark, data_dir))


def inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered users with no Silver row: a re-engagement audience.

    Active ids are made distinct first (a partially aggregated shuffle), so a user with a large
    share of all pings becomes one row before the anti join.
    """
    active = inputs.silver(spark, data_dir).select("user_id").distinct()
    registered = inputs.users(spark, data_dir).select("user_id").distinct()
    return registered.join(active, "user_id", "left_anti")


def _rule_inputs(spark: SparkSession, data_dir: str):
    silver = inputs.silver(spark, data_dir)
    return metrics.metrics_by_segment_hour(silver), metrics.metrics_by_age_weekday(silver)


def rule_premium_night(spark: SparkSession, data_dir: str) -> DataFrame:
    seg_hour, _ = _rule_inputs(spark, data_dir)
    return rules.rule_premium_night(seg_hour, S.rule_threshold)


def rule_young_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    _, age_wd = _rule_inputs(spark, data_dir)
    return rules.rule_young_weekend(age_wd, S.rule_threshold)


def campaign_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    seg_hour, age_wd = _rule_inputs(spark, data_dir)
    return rules.campaign_recommendations(seg_hour, age_wd, S.rule_threshold)


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    seg_hour, age_wd = _rule_inputs(spark, data_dir)
    return rules.threshold_sweep(seg_hour, age_wd, (1, 2, 5, 10, 50))


def campaign_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = inputs.silver(spark, data_dir)
    recs = rules.campaign_recommendations(
        metrics.metrics_by_segment_hour(silver), metrics.metrics_by_age_weekday(silver), S.rule_threshold
    )
    return rules.campaign_audience(silver, recs)


def top_barrio_days(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    m = metrics_by_barrio(spark, data_dir)
    order = [F.col("total_eventos").desc()] + [F.col(c).asc_nulls_last() for c in ("fecha", "barrio", "comuna")]
    return reports.top_k(m, order, k, ["fecha", "barrio", "comuna", "total_eventos", "usuarios_unicos"])


def top_segment_hours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    m = metrics_by_segment_hour(spark, data_dir)
    order = [F.col("total_eventos").desc()] + [F.col(c).asc_nulls_last() for c in ("segmento", "hora_del_dia", "barrio")]
    return reports.top_k(m, order, k, ["segmento", "hora_del_dia", "barrio", "total_eventos"])


def top_age_weekdays(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    m = metrics_by_age_weekday(spark, data_dir)
    order = [F.col("total_eventos").desc()] + [F.col(c).asc_nulls_last() for c in ("rango_etario", "dia_semana", "barrio")]
    return reports.top_k(m, order, k, ["rango_etario", "dia_semana", "barrio", "total_eventos"])


def top_zones(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    m = zone_distribution(spark, data_dir)
    order = [F.col("count").desc(), F.col("barrio").asc_nulls_last()]
    return reports.top_k(m, order, k, ["barrio", "count"])


def ping_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of crowded grid cells, to site outdoor campaigns regardless of neighbourhood borders."""
    stored = new_run_folder(spark, "cell-visits")
    visits = hotspots.visits_by_cell(inputs.deduplicated(spark, data_dir))
    visits.write.parquet(stored)
    return hotspots.hotspots(spark.read.schema(visits.schema).parquet(stored))


def approx_unique_users_by_barrio_day(spark: SparkSession, data_dir: str) -> DataFrame:
    located = metrics.located(inputs.silver(spark, data_dir))
    return sketches.estimate_users(sketches.unique_user_sketches(located))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_users(inputs.deduplicated(spark, data_dir), 0.01)


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.lag_quantiles(inputs.deduplicated(spark, data_dir))


def sample_events(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of Silver rows.

    Exact repeats of a user record would give identical Silver rows, and so
    identical hashes; each repeat is numbered first (a window over the user
    export only), so every Silver row is drawn on its own.
    """
    copies = Window.partitionBy(*USER_COLUMNS).orderBy(F.lit(1))
    users = inputs.users(spark, data_dir).withColumn("_copy", F.row_number().over(copies))
    kept = dedup_events(accepted(inputs.bronze(spark, data_dir), S))
    cal = with_calendar(kept, time_zone=S.time_zone)
    placed = locate_zones(cal, inputs.zones(spark, data_dir), S)
    rows = skew_safe_left_join(placed, users, "user_id", S.max_broadcast_rows)
    sampled = sketches.hashed_sample(rows.select(*SILVER_COLUMNS, "_copy"), fraction, seed)
    return sampled.select(*SILVER_COLUMNS)


def preview_rows(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    cols = ["event_id", "latitude", "longitude", "barrio", "comuna", "nombre", "segmento"]
    return reports.preview_rows(inputs.silver(spark, data_dir), cols, k)


def approx_unique_users_by_comuna_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per district and week (starting Monday), merged from per-day, per-zone sketches.

    The daily zone sketches are what a Gold job would store; weekly district
    figures come from unioning them, never from the raw pings again.
    """
    located = metrics.located(inputs.silver(spark, data_dir))
    daily = sketches.unique_user_sketches(located)
    monday = F.date_sub(F.col("fecha"), F.pmod(F.dayofweek("fecha") + 5, F.lit(7)).cast("int"))
    weekly = sketches.merge_sketches(daily.withColumn("week_start", monday), ("week_start", "comuna"))
    return sketches.estimate_users(weekly, ("week_start", "comuna"))


def _placed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated pings with their calendar columns and neighbourhood."""
    events = with_calendar(inputs.deduplicated(spark, data_dir), time_zone=S.time_zone)
    return locate_zones(events, inputs.zones(spark, data_dir), S)


def zone_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings per neighbourhood and event hour in one batch, the yardstick for the streaming counts."""
    return movements.zone_hourly_rollup(_placed(spark, data_dir))


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements between neighbourhoods: where each one's visitors come from."""
    return movements.zone_flows(_placed(spark, data_dir))


def partner_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily neighbourhood counts for outside partners, with groups of fewer than ten people pooled."""
    stored = new_run_folder(spark, "daily-visits")
    releases.daily_visits(_placed(spark, data_dir)).write.parquet(stored)
    return releases.partner_daily_counts(spark.read.parquet(stored))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the dashboard's table of events and distinct users at every level of detail, and read it back."""
    table = f"{new_run_folder(spark, 'dashboard')}/dashboard_cube"
    cube = releases.dashboard_cube(inputs.silver(spark, data_dir))
    sinks.replace_table(cube, table)
    return read_table(spark, table, cube.schema)


def residents_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who live in each neighbourhood, by customer tier, with homes inferred from night pings."""
    return movements.residents_by_zone(_placed(spark, data_dir), resolve_users(inputs.users(spark, data_dir)))


# Reference SQL (DuckDB dialect, over the three input tables) for the rankings above.
def _ranked_sql(source: str, order: str, columns: str, k: int) -> str:
    return f"""
SELECT CAST(rank AS INTEGER) AS rank, {columns} FROM (
  SELECT *, row_number() OVER (ORDER BY {order}) AS rank FROM ({source})
) WHERE rank <= {k}
"""


TOP_BARRIO_DAYS_SQL = _ranked_sql(
    metrics.METRICS_BY_BARRIO_SQL,
    "total_eventos DESC, fecha ASC NULLS LAST, barrio ASC NULLS LAST, comuna ASC NULLS LAST",
    "fecha, barrio, comuna, total_eventos, usuarios_unicos",
    10,
)
TOP_SEGMENT_HOURS_SQL = _ranked_sql(
    metrics.METRICS_BY_SEGMENT_HOUR_SQL,
    "total_eventos DESC, segmento ASC NULLS LAST, hora_del_dia ASC NULLS LAST, barrio ASC NULLS LAST",
    "segmento, hora_del_dia, barrio, total_eventos",
    10,
)
TOP_AGE_WEEKDAYS_SQL = _ranked_sql(
    metrics.METRICS_BY_AGE_WEEKDAY_SQL,
    "total_eventos DESC, rango_etario ASC NULLS LAST, dia_semana ASC NULLS LAST, barrio ASC NULLS LAST",
    "rango_etario, dia_semana, barrio, total_eventos",
    10,
)
TOP_ZONES_SQL = _ranked_sql(metrics.ZONE_DISTRIBUTION_SQL, '"count" DESC, barrio ASC NULLS LAST', 'barrio, "count"', 20)
