"""Test analytics jobs on small synthetic datasets with hand-calculated expected values."""

import math
from datetime import date, datetime

from pytest import approx

from curbline.analytics import jobs
from curbline.schema import DROPOFF_TIME, FARE, TOTAL
from tests.datasets import trip, update, make_zone

ZONES = [
    make_zone(1, "Centre"),
    make_zone(2, "East"),
    make_zone(2, "Bay"),
    make_zone(3, "East"),
    make_zone(4, None),
]
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def test_cube_distinguishes_subtotal_from_null_borough(run_job):
    trips = [
        trip(),
        trip("2024-02-10 09:00", 1200, 1.0, (4, 1), tip=4.0),
        trip(tip=None),
    ]
    cube = run_job(jobs.borough_month_hour_cube, trips=trips, zones=ZONES)
    assert len(cube) == 1 + 7 * 2
    assert cube[0] == (False, False, False, None, None, None, 2, 6.0, 2.5)
    assert (True, False, False, None, None, None, 1, 3.0, 4.0) in cube
    assert (True, True, True, "Centre", 1, 8, 1, 12.0, 1.0) in cube


def test_flow_shares_exclude_trips_with_null_borough(run_job):
    trips = [
        trip(),
        trip(route=(1, 3), tip=-2.0),
        trip(miles=5.0),
        trip(seconds=0, route=(1, 1)),
    ]
    assert run_job(
        jobs.borough_flow_matrix, trips=[*trips, trip(route=(1, 4))], zones=ZONES
    ) == [
        ("Centre", "Centre", 1, 0.25, math.inf, 1.0),
        ("Centre", "East", 3, 0.75, 18.0, 0.0),
    ]


def test_tip_percentage_is_a_ratio_of_sums(run_job):
    card_trips = [
        trip(tip=tip, payment_type=1, **{FARE: fare})
        for tip, fare in ((5, 10), (0, 30), (1, 20))
    ]
    invalid_trips = [trip(tip=-1.0), trip(**{FARE: 0.0}), trip(**{FARE: math.inf})]
    assert run_job(
        jobs.tip_share_by_payment,
        trips=[*card_trips, trip(), *invalid_trips],
        zones=ZONES,
    ) == [
        ("East", 1, 3, 0.75, 2 / 3, 2.0, 10.0),
        ("East", None, 1, 0.25, 1.0, 1.0, 10.0),
    ]


def test_cash_tip_estimate_uses_separate_buckets_for_large_fares(run_job):
    payments = [(1, 100.0, 30.0), (1, 1000.0, 10.0), (2, 1010.0, 0.0)]
    trips = [
        trip(tip=tip, payment_type=payment_type, **{FARE: fare})
        for payment_type, fare, tip in payments
    ]
    ((*_, estimate),) = run_job(jobs.tips_with_cash_estimate, trips=trips, zones=ZONES)
    assert estimate == approx((30 + 10 + 10.1) / 3)


def test_borough_update_applies_from_exact_effective_timestamp(run_job):
    updates = [
        update(2, 1, "2024-01-10 08:00", "Winner of the tie"),
        update(1, 1, "2024-01-10 08:00", "Loser of the tie"),
        update(3, 1, "2024-02-01 00:00", "Gone", retired=True),
        update(4, 1, None, "Never"),
    ]
    times = ["2024-01-10 07:59:59.999999", "2024-01-10 08:00", "2024-02-01 00:00"]
    trips = [*map(trip, times), trip(tip=None)]
    assert run_job(
        jobs.borough_trips_as_of, trips=trips, zones=ZONES, zone_updates=updates
    ) == [
        (JANUARY, "Centre", 1, 1.0),
        (JANUARY, "Winner of the tie", 2, 1.0),
        (FEBRUARY, None, 1, 1.0),
    ]


def test_weekday_averages_include_dates_without_trips(run_job):
    # From Monday the 1st to Monday the 15th there are three Mondays and two Tuesdays.
    times = ["01 09:00", "15 09:30", "02 07:00", "02 07:30"]
    assert run_job(
        jobs.weekday_hour_demand, trips=[trip(f"2024-01-{t}") for t in times]
    ) == [
        (1, 1, 9, 2, 2 / 3, True),
        (1, 2, 7, 2, 1.0, False),
    ]


def test_trend_zero_fills_missing_dates_and_requires_four_weeks_of_history(run_job):
    trips = [trip(f"2024-01-{day:02} 08:00") for day in (1, 1, 2, 15, 15, 29, 29, 29)]
    series = [
        row[2:] for row in run_job(jobs.daily_borough_trend, trips=trips, zones=ZONES)
    ]
    assert series[:3] == [
        (2, 2.0, None, None),
        (1, 1.5, None, None),
        (0, 1.0, None, None),
    ]
    assert series[27:] == [(0, 0.0, None, None), (3, 3 / 7, 1.0, 3.0)]


def test_growth_requires_positive_revenue_in_same_month_of_prior_year(run_job):
    totals = {
        "2023-01": 20.0,
        "2023-02": -5.0,
        "2024-01": 30.0,
        "2024-02": 5.0,
        "2024-03": 5.0,
    }
    trips = [
        trip(f"{month}-10 08:00", **{TOTAL: total}) for month, total in totals.items()
    ]
    result = run_job(
        jobs.monthly_revenue_growth, trips=[*trips, trip(tip=math.nan)], zones=ZONES
    )
    assert [row[-3:] for row in result[2:]] == [
        (30, 20, 1.5),
        (5, -5, None),
        (5, None, None),
    ]


def test_peak_concurrency_handles_back_to_back_and_overnight_trips(run_job):
    back_to_back = [trip("2024-01-09 08:00"), trip("2024-01-09 08:10")]
    overnight = [trip("2024-01-10 23:30", 3600), trip("2024-01-10 23:50:00.5", 1200)]
    invalid_trips = [trip(seconds=0), trip(seconds=86_401)]
    assert run_job(
        jobs.peak_trips_in_progress, trips=back_to_back + overnight + invalid_trips
    ) == [
        (date(2024, 1, 9), 1, datetime(2024, 1, 9, 8)),
        (date(2024, 1, 10), 2, datetime(2024, 1, 10, 23, 50, 0, 500_000)),
        (date(2024, 1, 11), 2, datetime(2024, 1, 11)),
    ]


def test_net_flow_counts_departures_by_pickup_hour_and_arrivals_by_dropoff_hour(
    run_job,
):
    result = run_job(
        jobs.zone_hourly_net_flow, trips=[trip("2024-01-10 23:55"), trip(route=(2, 1))]
    )
    assert [row[-1] for row in result] == [0] * 8 + [1] * 15 + [0] + [1] * 8 + [0] * 16
    assert result[23:25] == [(1, 23, 1, 0, -1, 0), (2, 0, 0, 1, 1, 1)]


def test_distance_is_prorated_across_clock_hours(run_job):
    trips = [trip("2024-01-10 23:30", 5400, 30.0), trip("2024-01-11 00:00", 3600, 10.0)]
    assert run_job(jobs.speed_by_clock_hour, trips=trips) == [
        approx((0, 2, 2.0, 30.0, 15.0)),
        approx((23, 1, 0.5, 10.0, 20.0)),
    ]


def test_margin_of_error_uses_date_count_as_sample_size(run_job):
    trips = [
        trip(f"2024-01-{day} 08:00", 3600, miles)
        for day, miles in ((10, 10.0), (11, 14.0))
    ]
    assert run_job(
        jobs.hourly_speed_margins, trips=[*trips * 50, trip("2024-01-10 09:00")]
    ) == [
        (8, 100, 2, 12.0, approx(1.96 * 2)),
        (9, 1, 1, 12.0, None),
    ]


def test_top_routes_break_ties_by_lowest_zone_ids(run_job):
    trips = [
        trip(route=(pickup_zone, dropoff_zone))
        for pickup_zone in (2, 3)
        for dropoff_zone in range(6)
    ]
    trips.append(trip(route=(3, 5)))
    result = run_job(jobs.top_routes_per_borough, trips=trips, zones=ZONES)
    tied_routes = [(2, dropoff_zone, 1) for dropoff_zone in range(6)] + [
        (3, dropoff_zone, 1) for dropoff_zone in range(3)
    ]
    assert result == [
        ("East", 2024, rank, *row)
        for rank, row in enumerate([(3, 5, 2), *tied_routes], start=1)
    ]


def test_frequent_routes_include_route_at_frequency_threshold(run_job):
    routes = [(1, 2)] * 1995 + [(1, 1)] * 4 + [(2, 1), (None, 1)]
    result = run_job(
        jobs.approx_frequent_routes, trips=[trip(route=route) for route in routes]
    )
    assert result == [(1, 1, 4, 2000), (1, 2, 1995, 2000)]


def test_delay_baseline_falls_back_to_borough_then_city_without_dropping_trips(run_job):
    # Two miles at night take 200 s on route (1, 2) and 400 s on (3, 3), so the city baseline is 300 s.
    night_trips = [
        trip("2024-01-10 03:00", 200),
        trip("2024-01-10 03:00", 400, route=(3, 3)),
    ] * 5
    morning_trips = [trip(route=route) for route in ((1, 2), (1, 3), (1, 1), (99, 1))]
    assert run_job(
        jobs.congestion_delay_by_hour, trips=night_trips + morning_trips, zones=ZONES
    ) == [
        ("Centre", 3, 5, 1.0, 0.0, 0, 0),
        ("Centre", 8, 3, approx(1800 / 700), approx(1100 / 3600), 1, 1),
        ("East", 3, 5, 1.0, 0.0, 0, 0),
        (None, 8, 1, 2.0, approx(300 / 3600), 0, 1),
    ]


def test_pace_change_compares_matching_months_and_ignores_spurious_years(run_job):
    december_trips = [trip("2023-12-10 08:00", 600), trip("2024-12-10 08:00", 720)]
    new_route_trip = trip("2024-12-10 08:00", 1200, route=(1, 3))
    misdated_trip = trip("2025-12-01 00:00", file_month=date(2024, 12, 1))
    trips = [
        *december_trips,
        new_route_trip,
        misdated_trip,
        trip("2024-06-10 08:00", 9000),
    ]
    result = run_job(jobs.pace_change_by_cause, trips=trips, zones=ZONES)
    assert result == [("Centre", 2024, 1, 2, 1, 8.0, 3.0, 0.5, 2.5)]


def test_duplicates_and_reversals_do_not_count_towards_publication_threshold(run_job):
    duplicates = [trip()] * 5 + [trip(**{TOTAL: -11.0}), trip(**{DROPOFF_TIME: None})]
    across_days = [trip(f"2024-01-{day} 08:00") for day in (11, 12, 13, 14)]
    same_day_and_route = [trip(f"2024-02-01 08:0{n}") for n in range(5)]
    across_zones = [trip(f"2024-02-01 09:0{n}", route=(2 + n % 2, 1)) for n in range(5)]
    trips = [
        *duplicates,
        *across_days,
        *same_day_and_route,
        *across_zones,
        trip("1999-01-01 00:00"),
    ]
    assert run_job(jobs.publishable_route_counts, trips=trips, zones=ZONES) == [
        (JANUARY, "month", None, None, None, None, "city", 5),
        (FEBRUARY, "day", "Centre", "East", 1, 2, "zone", 5),
        (FEBRUARY, "day", "East", "Centre", None, None, "borough", 5),
    ]
