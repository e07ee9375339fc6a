"""Test analytics jobs against synthetic data with known results and brute-force solutions."""

import functools
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from curbline.analytics import jobs
from curbline.schema import CONGESTION_FEE, DROPOFF_TIME, FARE, PICKUP_TIME, ROUTE
from tests.assertions import collect_sorted_rows
from tests.datasets import to_recent_schema, trip, write_data_dir, make_zone
from tests.plain import drop_null_rows, read_rows

ZONES = [make_zone(1, "Centre"), make_zone(2, "East")]


@functools.cache
def most_pairs(minutes: tuple[int, ...]) -> int:
    """Return the maximum matching size for pickups at most five minutes apart, by brute force."""
    if not minutes:
        return 0
    first, rest = minutes[0], minutes[1:]
    candidate_indices = [i for i, minute in enumerate(rest) if abs(minute - first) <= 5]
    return max(
        [
            most_pairs(rest),
            *(1 + most_pairs(rest[:i] + rest[i + 1 :]) for i in candidate_indices),
        ]
    )


def test_pooling_finds_maximum_matching(spark, tmp_path):
    rng = random.Random(12)
    start = datetime(2024, 1, 10, 23, 30)
    pickup_minutes = {
        zone_id: tuple(rng.sample(range(60), rng.randrange(1, 14)))
        for zone_id in range(30)
    }
    trips = [
        trip(start + timedelta(minutes=minute), route=(1, zone_id))
        for zone_id, minutes in pickup_minutes.items()
        for minute in minutes
    ]
    over_capacity = [
        trip(start, 900, route=(1, zone_id), passenger_count=3.0)
        for zone_id in pickup_minutes
    ]
    data_dir = write_data_dir(
        tmp_path, trips=trips + trips[:40] + over_capacity, zones=ZONES
    )
    result = collect_sorted_rows(jobs.shareable_trips(spark, data_dir))
    assert sum(row[2] for row in result) == len(trips)
    assert sum(row[3] for row in result) == sum(
        map(most_pairs, pickup_minutes.values())
    )


def test_published_counts_suppress_rare_routes_and_drop_at_most_four_trips(
    spark, hostile_dir
):
    dropoffs = defaultdict(set)
    for row in drop_null_rows(read_rows(hostile_dir), PICKUP_TIME, *ROUTE):
        dropoffs[tuple(row[column] for column in (PICKUP_TIME, *ROUTE))].add(
            row[DROPOFF_TIME]
        )
    distinct_trip_count = sum(len(times - {None}) or 1 for times in dropoffs.values())
    *_, granularities, counts = zip(
        *collect_sorted_rows(jobs.publishable_route_counts(spark, hostile_dir))
    )
    assert min(counts) >= 5 and 0 <= distinct_trip_count - sum(counts) < 5
    assert {"zone", "city"} <= set(granularities)


def test_fee_effect_is_change_relative_to_control_zones(spark, tmp_path):
    baseline = [trip("2024-01-10 08:00", route=(zone_id, 1)) for zone_id in (1, 2)] * 10
    treated = trip("2025-01-10 08:00", 400, route=(1, 1), **{CONGESTION_FEE: 1.5})
    control = trip("2025-01-10 08:00", 500, route=(2, 1), **{CONGESTION_FEE: 0.0})
    data_dir = write_data_dir(
        tmp_path,
        trips=[*baseline, trip("2024-06-10 08:00")],
        trips_recent=[to_recent_schema(row) for row in [treated] * 16 + [control] * 20],
    )
    effects = {
        row[0]: row[-1]
        for row in collect_sorted_rows(jobs.congestion_fee_effect(spark, data_dir))
    }
    assert effects == pytest.approx(
        {"trip_count": -20, "avg_miles": 0, "avg_speed": 25}
    )


def test_constant_demand_has_no_seasonality_with_uneven_month_coverage(spark, tmp_path):
    daily_trips = [trip(datetime(2023, 12, 1) + timedelta(days=n)) for n in range(397)]
    misdated_trip = trip("2008-12-31 23:00", file_month=date(2024, 5, 1))
    data_dir = write_data_dir(tmp_path, trips=[*daily_trips, misdated_trip])
    result = jobs.seasonal_daily_demand(spark, data_dir).collect()
    assert [row["season_index"] for row in result] == [1.0] * 12
    assert result[-1][:4] == ("DECEMBER", 12, 62, 62)


def test_cash_tips_are_imputed_from_card_trips_with_similar_fares(spark, tmp_path):
    payments = [
        (1, 10.0, 3.0),
        (1, 50.0, 3.0),
        (2, 10.0, 0.0),
        (2, 30.0, 0.0),
        (3, 10.0, 0.0),
    ]
    trips = [
        trip(tip=tip, payment_type=payment_type, **{FARE: fare})
        for payment_type, fare, tip in payments
    ]
    result_df = jobs.tips_with_cash_estimate(
        spark, write_data_dir(tmp_path, trips=trips, zones=ZONES)
    )
    assert collect_sorted_rows(result_df) == [
        ("East", 5, 2, pytest.approx(6 / 5), pytest.approx(12 / 5))
    ]
