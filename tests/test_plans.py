"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from curbline.catalog import JOBS
from curbline.operators.validation import filter_usable_trips
from curbline.plans.suites import build_suite, aggregate_by_dimension
from curbline.schema import PICKUP_TIME
from curbline.sources.tables import read_trips, read_zones
from tests.assertions import physical_plan

SINGLE_SCAN_JOBS = [
    "trips_per_borough",
    "trips_per_hour",
    "trips_per_month",
    "speed_per_hour",
    "tips_by_destination_borough",
    "observation_span",
    "borough_month_hour_cube",
    "borough_flow_matrix",
    "daily_borough_trend",
    "top_routes_per_borough",
    "trip_quality_audit",
    "monthly_file_drift",
    "congestion_delay_by_hour",
    "fit_fare_tariff",
    "seasonal_daily_demand",
    "tips_with_cash_estimate",
    "shareable_trips",
    "publishable_route_counts",
]


def find_trip_scans(plan: str) -> list[str]:
    """Return the description of each plan node that scans the trips table."""
    return [
        node
        for node in plan.split("\n\n")
        if re.search(r"Location: .*/trips\.parquet", node)
    ]


@pytest.mark.parametrize("name", SINGLE_SCAN_JOBS)
def test_trips_are_scanned_once_and_aggregated_before_any_shuffle_or_join(
    spark, sample_dir, name
):
    plan = physical_plan(JOBS[name](spark, sample_dir))
    assert len(find_trip_scans(plan)) == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)
    # Plan nodes are numbered from the leaves up, and the trips scan is the first leaf.
    nodes = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert set(nodes[1 : nodes.index("HashAggregate")]) <= {
        "Filter",
        "Project",
        "Generate",
    }


def test_scan_prunes_columns_and_pushes_down_null_filter(spark, sample_dir):
    (scan,) = find_trip_scans(
        physical_plan(JOBS["top_routes_per_borough"](spark, sample_dir))
    )
    assert (
        f"struct<{PICKUP_TIME}:timestamp_ntz,pulocationid:bigint,dolocationid:bigint>"
        in scan
    )
    assert f"IsNotNull({PICKUP_TIME})" in scan


def test_explore_both_plans_uses_single_scan_and_no_checkpoint(spark, sample_dir):
    plan = physical_plan(JOBS["explore_both_plans"](spark, sample_dir))
    assert plan.count("trips_recent.parquet") == 1
    assert "ExistingRDD" not in plan


@pytest.mark.parametrize("optimized", [False, True])
def test_suite_reports_do_not_rescan_trips(spark, sample_dir, optimized):
    totals = aggregate_by_dimension(filter_usable_trips(read_trips(spark, sample_dir)))
    for report_df in build_suite(
        totals, read_zones(spark, sample_dir), optimized
    ).values():
        assert not find_trip_scans(physical_plan(report_df))


@pytest.mark.parametrize("name", ["score_trip_anomalies", "predict_dropoff_borough"])
def test_codegen_method_size_stays_under_jit_limit(spark, hostile_dir, configure, name):
    configure("spark.sql.adaptive.enabled", False)
    generated_code = physical_plan(JOBS[name](spark, hostile_dir), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000
