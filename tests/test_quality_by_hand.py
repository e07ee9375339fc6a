"""Test the data quality jobs on small synthetic datasets with hand-computed expected values."""

import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pytest import approx

from curbline.quality import jobs
from curbline.quality.deliveries import check_delivery
from curbline.schema import (
    DECLARED_COLUMNS,
    DROPOFF_TIME,
    FARE,
    PICKUP_TIME,
    PICKUP_ZONE,
    TIP,
    TOTAL,
)
from tests.assertions import collect_sorted_rows
from tests.datasets import (
    make_arrow_table,
    to_recent_schema,
    in_text_layout,
    trip,
    update,
    write_file,
    make_zone,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def test_audit_counts_violations_at_boundaries_and_ignores_nulls(run_job):
    trips = [
        trip(seconds=60, miles=100.0),
        trip(seconds=10_800.9, **{TOTAL: 11.004}),
        trip("2023-12-31 23:59:59", 59.9, 0.0, file_month=JANUARY),
        trip("2024-02-01 00:00", 10_801, math.nan, file_month=JANUARY),
        trip(tip=-1.0),
        trip(miles=None, **{TOTAL: None, DROPOFF_TIME: None}),
        trip(extra=math.nan),
    ]
    assert run_job(jobs.trip_quality_audit, trips=trips) == [
        (JANUARY, 7, 1, 1, 1, 2, 2, 1, 2)
    ]


def test_cleaning_removes_implausible_distance(run_job):
    trips = [
        trip(seconds=1800, miles=5.0),
        trip(seconds=1800, miles=195.0),
        trip(tip=None),
    ]
    assert run_job(
        jobs.cleaned_hourly_report, trips=[*trips, trip("2024-01-10 09:00", 0)]
    ) == [
        (8, 2, 1, 200.0, 10.0, 95.0),
        (9, 1, 0, math.inf, None, None),
    ]


def test_profile_distinguishes_nulls_from_failed_casts(run_job):
    timestamps = [
        " 2022-11-01 10:00:00 ",
        "2022-11-01 10:00:00",
        "2022-02-30 10:00:00",
        None,
    ]
    early_trips = [
        in_text_layout(trip()) | {PICKUP_TIME: timestamp, PICKUP_ZONE: zone_id}
        for timestamp, zone_id in zip(timestamps, [1.9, 1.2, math.nan, -7.5])
    ]
    actual = run_job(jobs.profile_drifted_columns, trips_early=early_trips)
    profile = {
        column: stats for table, column, *stats in actual if table == "trips_early"
    }
    pickup_time = datetime(2022, 11, 1, 10)
    assert profile[PICKUP_TIME] == [4, 1, 1, 1, pickup_time, pickup_time, None, None]
    assert profile[PICKUP_ZONE] == [4, 0, 1, 2, None, None, -7.0, 1.0]


@pytest.mark.parametrize(
    ("old", "new"), [(80, 800), (-5, -50), (1e6, math.inf), (9, None)]
)
def test_drift_is_detected_at_any_magnitude(run_job, old, new):
    later = [
        trip(miles=miles, file_month=FEBRUARY, **{FARE: new})
        for miles in (2, 2.4, 2.1, 2.5)
    ]
    actual = run_job(jobs.monthly_file_drift, trips=[trip(**{FARE: old}), *later])
    drift_by_measure = {measure: share for _, measure, share, _ in actual if share}
    assert drift_by_measure == {"fare": 1, "distance": 0.25}


def test_completeness_estimates_late_arriving_trips_from_earlier_months(run_job):
    trip_counts = {
        (1, 1): 100,
        (1, 2): 10,
        (1, 3): 5,
        (2, 2): 200,
        (2, 3): 50,
        (3, 3): 40,
    }
    trips = [
        trip(f"2024-0{pickup_month}-10 08:00", file_month=date(2024, file_month, 1))
        for (pickup_month, file_month), count in trip_counts.items()
        for _ in range(count)
    ]
    # Late arrivals: 60 per 300 on-time trips at a one-month lag, 5 per 100 at a two-month lag.
    assert run_job(jobs.monthly_completeness, trips=trips) == [
        (JANUARY, 115, 15, 115.0),
        (FEBRUARY, 250, 50, approx(260)),
        (MARCH, 40, 0, approx(50)),
    ]


ZONES = [
    make_zone(1, "Centre"),
    make_zone(1, "Centre"),
    make_zone(1, "centre"),
    make_zone(2, None),
    make_zone(3, "East"),
]


def test_duplicate_lookup_rows_do_not_fan_out_trips(run_job):
    assert run_job(
        jobs.unique_zone_lookup, trips=[trip(), trip(route=(1, 1))], zones=ZONES
    ) == [
        (1, "centre", 3, 2, 2, 1),
        (2, None, 1, 0, 0, 1),
        (3, "East", 1, 1, 0, 0),
    ]


def test_null_zone_id_is_unmatched_but_null_borough_is_not(run_job):
    trips = [
        trip(),
        trip(route=(9, None)),
        trip(route=(9, 9), file_month=MARCH),
        trip(),
    ]
    assert run_job(jobs.unmatched_zone_ids, trips=trips, zones=ZONES) == [
        ("dropoff", 9, 1, 0.25, MARCH, MARCH),
        ("dropoff", None, 1, 0.25, JANUARY, JANUARY),
        ("pickup", 9, 2, 0.5, JANUARY, MARCH),
    ]


def test_amendment_impact_reports_only_net_borough_changes(run_job):
    updates = [
        update(1, 1, "2024-02-01 00:00", "East"),
        update(2, 3, "2024-03-01 00:00", "East"),
        update(3, 3, "2024-02-01 00:00", "West"),
        update(4, 2, None, "Never"),
        update(5, 9, "2024-02-01 00:00", "New"),
    ]
    trips = [trip(), trip(route=(1, 9)), trip(route=(3, 1))]
    actual = run_job(
        jobs.lookup_amendment_impact, trips=trips, zones=ZONES, zone_updates=updates
    )
    assert actual == [(1, "centre", "East", 2, 1), (9, None, "New", 0, 1)]


def test_duplicate_detection_is_null_safe_and_does_not_match_reversals(run_job):
    duplicates = [
        trip(tip=None, vendorid=1),
        trip(tip=None, vendorid=2, file_month=MARCH),
    ]
    actual = run_job(
        jobs.repeated_trips, trips=[*duplicates, trip(), trip(**{TOTAL: -11.0})]
    )
    assert [row[-5:] for row in actual] == [(None, 11.0, 2, JANUARY, MARCH)]


def test_each_reversal_cancels_one_charge_in_same_file(run_job):
    totals = [11.0, 11.0, 11.0, -11.0, -11.0, -4.0, 0.0, math.inf, None]
    trips = [trip(**{TOTAL: total}) for total in totals]
    trips.append(trip(file_month=MARCH, **{TOTAL: -11.0}))
    assert run_job(jobs.net_reversed_trips, trips=trips) == [
        (JANUARY, 3, 3, 2, 1, 1, 11.0),
        (MARCH, 0, 1, 0, 1, 0, 0.0),
    ]


def test_latest_reissue_corrects_tip_and_drops_duplicate(run_job):
    tables = {
        "trips": [
            *(trip(miles=miles) for miles in (2.0, 3.0, 3.0, 4.0)),
            trip(file_month=MARCH),
        ],
        "trip_reissues": [
            trip(miles=99.0, issue_no=2),
            *(
                row | {"issue_no": 3}
                for row in (trip(tip=2.0), trip(miles=3.0), trip(miles=4.0))
            ),
        ],
    }
    changes = run_job(jobs.reissue_trip_changes, **tables)
    assert [(row[3], row[7], *row[-2:]) for row in changes] == [
        (2.0, 1.0, 1, 0),
        (2.0, 2.0, 0, 1),
        (3.0, 1.0, 2, 1),
    ]
    corrected_fields = run_job(jobs.reissue_corrected_fields, **tables)
    assert [row for row in corrected_fields if row[2]] == [
        (JANUARY, "amounts", 1, 2, 1)
    ]


def test_check_delivery_validates_each_leaf_file_independently(spark, tmp_path):
    month_dir = tmp_path / "m 100%.parquet"
    write_file(month_dir / "a.parquet", [trip()] * 3)
    write_file(month_dir / "b.parquet", [to_recent_schema(trip())], "trips_recent")
    pq.write_table(
        make_arrow_table([trip()]).drop_columns([TIP, FARE]), month_dir / "c.parquet"
    )
    write_file(tmp_path / "no rows.parquet", [])
    write_file(tmp_path / "zones.parquet", ZONES, "zones")
    write_file(tmp_path / "other" / "ignored.parquet", [trip()])
    # Simulate corruption: an empty file, a truncated footer and zeroed data pages.
    intact = (month_dir / "a.parquet").read_bytes()
    corrupt = {
        "empty": b"",
        "cut": intact[:-9],
        "zeroed": intact[:4] + bytes(900) + intact[904:],
    }
    for name, content in corrupt.items():
        (tmp_path / f"{name}.parquet").write_bytes(content)
    (month_dir / "notes.txt").touch()

    drifted_columns = (
        "dolocationid,pulocationid,tpep_dropoff_datetime,tpep_pickup_datetime"
    )
    assert collect_sorted_rows(check_delivery(spark, f"file:{tmp_path}")) == [
        ("cut.parquet", "unreadable", None, None, None),
        ("empty.parquet", "unreadable", None, None, None),
        ("m 100%.parquet/a.parquet", "ok", 3, "", ""),
        ("m 100%.parquet/b.parquet", "drifted", 1, "", drifted_columns),
        ("m 100%.parquet/c.parquet", "incomplete", 1, "fare_amount,tip_amount", ""),
        ("no rows.parquet", "ok", 0, "", ""),
        ("zeroed.parquet", "unreadable", None, None, None),
        ("zones.parquet", "incomplete", 5, ",".join(sorted(DECLARED_COLUMNS)), ""),
    ]
    assert check_delivery(spark, str(tmp_path / "nowhere")).count() == 0
