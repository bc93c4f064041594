"""Merging the many small files that frequent ingest leaves in Bronze.

The stream's own table is never touched: its log, its checkpoint and later runs go on as before.
A compaction writes all rows to a new folder and then records that folder with the
time of the newest file that went into it. Readers take the folder and the stream's
later files, so until the record is written, and if it never is, they see no change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriopulse.plans.layers import COMPACTIONS, LayerPaths, all_bronze, latest_compaction
from barriopulse.schemas import BRONZE_COLUMNS, PARTITION_COLUMNS
from barriopulse.settings import PipelineSettings
from barriopulse.sources.tables import newest_file
from barriopulse.workspace import fresh_name


def _numbered_files(bronze: DataFrame, max_rows: int) -> DataFrame:
    """``bronze`` with ``file``, so that every partition fills as few files of ``max_rows`` as it can.

    Rows are numbered within buckets of about that size, not within whole partitions, so a busy hour is spread over tasks.
    """
    hours = [F.coalesce(F.col(c), F.lit(-1)) for c in PARTITION_COLUMNS]
    keyed = bronze.withColumn("place", F.xxhash64(*BRONZE_COLUMNS)).withColumn("partition", F.struct(*hours))
    totals = keyed.groupBy("partition").agg(F.ceil(F.count("*") / max_rows).alias("n_files"))
    keyed = keyed.join(totals, "partition").withColumn("bucket", F.pmod("place", "n_files"))
    sizes = keyed.groupBy("partition", "bucket").agg(F.count("*").alias("n"))
    before = F.expr("sum(n) OVER (PARTITION BY partition ORDER BY bucket) - n")
    numbered = keyed.join(sizes.select("partition", "bucket", before.alias("before")), ["partition", "bucket"])
    within = F.expr("row_number() OVER (PARTITION BY partition, bucket ORDER BY place) - 1")
    return numbered.withColumn("file", F.floor((F.col("before") + within) / max_rows))


def compact_bronze(
    spark: SparkSession, paths: LayerPaths, max_rows: int = 1_000_000, settings: PipelineSettings = PipelineSettings()
) -> None:
    """Rewrite all of Bronze with at most ``max_rows`` rows per file and as few files per partition as that allows.

    Run it while no ingest is running. Replaced files are no longer read; a storage rule may remove them.
    """
    fmt = settings.table_format
    newest = newest_file(spark, paths.bronze_stream, fmt) or 0
    previous = latest_compaction(spark, paths)
    folder = f"{paths.root}/{fresh_name('geo_events_compacted')}"
    rows = _numbered_files(all_bronze(spark, paths, settings=settings), max_rows)
    rows = rows.repartition(*PARTITION_COLUMNS, "file").select(*BRONZE_COLUMNS)
    rows.write.format(fmt).option("maxRecordsPerFile", max_rows).partitionBy(*PARTITION_COLUMNS).save(folder)
    number = previous["number"] + 1 if previous else 1
    record = spark.createDataFrame([(number, folder, newest)], COMPACTIONS).coalesce(1)
    record.write.mode("append").parquet(paths.table("_compactions"))


def files_by_partition(spark: SparkSession, paths: LayerPaths, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    """Rows and data files of every Bronze partition, as a reader meets them: year, month, day, hour, n_rows, n_files."""
    bronze = all_bronze(spark, paths, settings=settings, with_file=True)
    return bronze.groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("n_rows"), F.count_distinct("file").alias("n_files"))
