"""Jobs read tables that are folders of several files like those in one file."""

import pytest

from barriopulse.jobs import audience, quality, steps, storage
from compare import bag_diff, spark_rows
from madetables import write_tables

JOBS = [
    audience.approx_arrival_lag_quantiles,
    audience.approx_unique_users_by_comuna_week,
    audience.approx_unique_users_by_barrio_day,
    storage.bronze_ingest_batch,
    audience.approx_heavy_users,
    steps.calendar_columns,
    storage.backfill_date_range,
    audience.campaign_audience,
    steps.boundary_events,
    audience.campaign_recommendations,
    audience.daily_active_users,
    steps.decode_events,
    audience.dashboard_cube,
    quality.bronze_partition_counts,
    steps.dedup_events,
    quality.duplicate_events_report,
    steps.future_events,
    storage.gold_refresh,
    steps.join_users,
    audience.inactive_users,
]


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    return [write_tables(tmp_path_factory.mktemp("tables"), n_files) for n_files in (1, 2)]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_folder_of_files_gives_the_same_rows(spark, folders, job):
    one_file, several = (spark_rows(job(spark, folder)) for folder in folders)
    assert len(several) > 0
    assert bag_diff(several, one_file, list(one_file.columns)).empty
