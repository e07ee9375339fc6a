"""Test that every job with a reference SQL query returns the same result as that query."""

import pytest

from curbline.catalog import JOBS
from curbline.operators.lookup import BROADCAST_LIMIT_SETTING
from curbline.sql_files import get_sql_file, read_job_sql
from tests.assertions import assert_same_table, run_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_sql_file(job).is_file()]


def assert_job_matches_sql(spark, name, data_dir):
    assert_same_table(
        JOBS[name](spark, data_dir), run_sql(read_job_sql(JOBS[name]), data_dir)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql(spark, data_dir, name):
    assert_job_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "trips_per_borough",
        "trips_with_boroughs",
        "borough_trips_as_of",
        "route_fare_outliers",
        "curate_trip_history",
        "stream_sliding_speed",
        "stream_slow_trip_alerts",
        "zone_catchments",
    ],
)
def test_job_matches_sql_with_broadcast_disabled(spark, hostile_dir, configure, name):
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_job_matches_sql(spark, name, hostile_dir)
