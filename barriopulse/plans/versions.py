"""Gold tables in versions: every refresh stays readable, and all four tables change together.

A version is a folder of its own. It becomes the current one when a single row that names it
is appended to the table of versions, so readers never mix tables of two refreshes, and a refresh that fails
before that changes nothing for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriopulse.plans.layers import GOLD_TABLES, TABLE_SCHEMAS, LayerPaths, refresh_gold
from barriopulse.settings import PipelineSettings
from barriopulse.sources.tables import read_table, table_exists
from barriopulse.workspace import fresh_name

VERSIONS = "version int, folder string, published timestamp"


def gold_versions(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    """All published versions, with their folders and times."""
    table = paths.table("gold_versions")
    return spark.read.schema(VERSIONS).parquet(table) if table_exists(spark, table) else spark.createDataFrame([], VERSIONS)


def publish_gold(
    spark: SparkSession, paths: LayerPaths, silver: DataFrame | None = None, settings: PipelineSettings = PipelineSettings()
) -> int:
    """Build the four Gold tables from Silver as a new version, make it the current one and return its number.

    Run one refresh at a time.
    """
    current = gold_versions(spark, paths).agg(F.max("version")).first()[0] or 0
    folder = f"{paths.root}/gold/{fresh_name(f'v{current + 1}')}"
    if silver is None:
        silver = read_table(spark, paths.silver, TABLE_SCHEMAS["geo_events_enriched"], settings.table_format)
    refresh_gold(spark, LayerPaths(folder), settings, silver)
    published = spark.range(1).select(F.lit(current + 1).alias("version"), F.lit(folder).alias("folder"), F.current_timestamp().alias("published"))
    published.coalesce(1).write.mode("append").parquet(paths.table("gold_versions"))
    return current + 1


def read_gold(
    spark: SparkSession, paths: LayerPaths, version: int | None = None, settings: PipelineSettings = PipelineSettings()
) -> dict[str, DataFrame]:
    """The four Gold tables of one version, by default the current one."""
    rows = gold_versions(spark, paths)
    found = (rows if version is None else rows.filter(F.col("version") == version)).orderBy(F.desc("version")).first()
    if found is None:
        raise ValueError(f"no version {version} of the Gold tables" if version else "no version of the Gold tables yet")
    return {name: read_table(spark, f"{found['folder']}/{name}", TABLE_SCHEMAS[name], settings.table_format) for name in GOLD_TABLES}
