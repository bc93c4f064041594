"""Command line for scheduled runs: ``python -m barriopulse hourly --lake s3a://lake/geo ...`` or ``spark-submit barriopulse/__main__.py hourly ...``.

Subcommands:
  ingest    bounded read of the whole topic into Bronze (backfills, first load)
  refresh   rebuild rejects, Silver and Gold from Bronze
  hourly    ingest only new messages (checkpointed), then refresh
  backfill  rebuild Silver and metrics_by_barrio for a range of event dates
  stream    run the continuous topic-to-Bronze ingest until stopped
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from barriopulse.plans import backfill, incremental, layers
from barriopulse.settings import PipelineSettings
from barriopulse.sources.topic import TopicSource
from barriopulse.sources.users import read_users_csv
from barriopulse.sources.zones import read_zones_geojson


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="barriopulse", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("command", choices=["ingest", "refresh", "hourly", "backfill", "stream"])
    p.add_argument("--lake", required=True, help="root folder of the layer tables")
    p.add_argument("--topic", default="geo-pings")
    p.add_argument("--bootstrap-servers", help="Kafka brokers; omit to read envelope files from --topic-path")
    p.add_argument("--topic-path", help="folder of envelope files (Kafka column layout)")
    p.add_argument("--users", help="user export CSV")
    p.add_argument("--zones", help="neighbourhood map GeoJSON")
    p.add_argument("--first-date", help="backfill: first event date, YYYY-MM-DD")
    p.add_argument("--last-date", help="backfill: last event date, YYYY-MM-DD")
    p.add_argument("--time-zone", default="UTC", help="zone of the calendar columns")
    p.add_argument("--threshold", type=int, default=1, help="minimum events for a campaign rule")
    p.add_argument("--format", default="parquet", help="table format, e.g. parquet or delta")
    return p


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"barriopulse-{args.command}").getOrCreate()
    settings = PipelineSettings(time_zone=args.time_zone, rule_threshold=args.threshold, table_format=args.format)
    paths = layers.LayerPaths(args.lake.rstrip("/"))
    source = TopicSource(topic=args.topic, bootstrap_servers=args.bootstrap_servers, path=args.topic_path)

    def dims():
        if not (args.users and args.zones):
            raise SystemExit("--users and --zones are required for this command")
        return read_users_csv(spark, args.users), read_zones_geojson(spark, args.zones)

    if args.command == "ingest":
        layers.ingest_batch(spark, source, paths, settings)
    elif args.command == "refresh":
        users, zones = dims()
        layers.refresh_layers(spark, paths, users, zones, settings).show(truncate=False)
    elif args.command == "hourly":
        users, zones = dims()
        incremental.hourly_run(spark, source, paths, users, zones, settings).show(truncate=False)
    elif args.command == "backfill":
        users, zones = dims()
        first, last = dt.date.fromisoformat(args.first_date), dt.date.fromisoformat(args.last_date)
        backfill.backfill_dates(spark, paths, users, zones, first, last, settings)
    elif args.command == "stream":
        incremental.start_ingest(spark, source, paths, settings, available_now=False).awaitTermination()


if __name__ == "__main__":
    main()
