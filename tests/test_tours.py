"""Compare tour chaining against a sequential reference implementation."""

import random
import re
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from curbline.analytics.jobs import chain_taxi_tours
from curbline.schema import DROPOFF_TIME, PICKUP_TIME, ROUTE
from curbline.sources.tables import read_trips
from tests.assertions import physical_plan, collect_sorted_rows
from tests.datasets import trip, write_data_dir
from tests.plain import drop_null_rows, read_rows

TRIP_COLUMNS = [PICKUP_TIME, DROPOFF_TIME, *ROUTE]


def assert_sequential_tours(actual_rows: list[tuple], trips: list[dict]) -> None:
    rides = {
        tuple(row[name] for name in TRIP_COLUMNS)
        for row in drop_null_rows(trips, *TRIP_COLUMNS)
    }
    tours = []
    queues_by_date_and_zone = defaultdict(list)
    for ride in sorted(
        r for r in rides if 60 <= (r[1] - r[0]).total_seconds() <= 10_800
    ):
        pickup, _, origin, destination = ride
        queue = queues_by_date_and_zone[pickup.date(), origin]
        candidates = [
            tour
            for tour in queue
            if 0 <= (pickup - tour[-1][1]).total_seconds() <= 3600
        ]
        if candidates:
            queue.remove(
                tour := min(candidates, key=lambda tour: (tour[-1][1], tour[-1]))
            )
        else:
            tours.append(tour := [])
        tour.append(ride)
        queues_by_date_and_zone[pickup.date(), destination].append(tour)

    assert [row[:7] for row in actual_rows] == [
        (*t[0], t[-1][1], t[-1][3], len(t)) for t in tours
    ]
    busy_seconds = [
        sum((end - start).total_seconds() for start, end, *_ in tour) for tour in tours
    ]
    idle_seconds = [
        sum((b[0] - a[1]).total_seconds() for a, b in zip(tour, tour[1:]))
        for tour in tours
    ]
    assert [row[7] for row in actual_rows] + [
        row[8] for row in actual_rows
    ] == pytest.approx(busy_seconds + idle_seconds)


def test_tours_match_reference_on_test_datasets(spark, data_dir):
    assert_sequential_tours(
        collect_sorted_rows(chain_taxi_tours(spark, data_dir)), read_rows(data_dir)
    )


def test_tours_match_reference_with_imbalanced_queues_and_tied_timestamps(run_job):
    rng, trips = random.Random(6), []
    for _ in range(3000):
        minute = rng.randrange(900)
        weights = [9, 1, 3] if minute // 150 % 2 else [1, 9, 3]
        route = rng.choices([1, 2, 3], weights)[0], rng.choice([1, 2, 3])
        start = datetime(2024, 1, 10, 14) + timedelta(minutes=minute)
        trips.append(trip(start, 60 * rng.randrange(1, 12), route=route))
    assert_sequential_tours(run_job(chain_taxi_tours, trips=trips), trips)


def test_longest_tour_uses_two_shuffles_and_no_intermediate_table(spark, tmp_path):
    midnight = datetime(2024, 1, 10)
    trips = [
        trip(midnight + timedelta(minutes=minute), 60, route=(1, 1))
        for minute in range(1440)
    ]
    data_dir = write_data_dir(tmp_path, trips=trips)
    tours_df = chain_taxi_tours(spark, data_dir)
    assert tours_df.inputFiles() == read_trips(spark, data_dir).inputFiles()
    assert (
        len(re.findall(r"^\(\d+\) Exchange", physical_plan(tours_df), re.MULTILINE))
        == 2
    )
    assert [row[6:] for row in collect_sorted_rows(tours_df)] == [(1440, 86_400.0, 0.0)]


@pytest.mark.parametrize("midnight", [datetime(1970, 1, 1), datetime(2024, 3, 10)])
def test_wait_window_is_inclusive_ends_at_midnight_and_spans_arrow_batches(
    run_job, configure, midnight
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    microsecond = timedelta(microseconds=1)
    hour = timedelta(hours=1)
    dropoff = midnight - 5 * hour
    wait_cases = [
        (dropoff, wait)
        for wait in (-microsecond, timedelta(), hour, hour + microsecond)
    ]
    trips = []
    for zone, (end, wait) in enumerate(
        [*wait_cases, (midnight - microsecond, microsecond)]
    ):
        trips.append(trip(end - timedelta(seconds=600), 600, route=(9, zone)))
        trips.append(trip(end + wait, 600, route=(zone, 8)))
    actual_rows = run_job(chain_taxi_tours, trips=trips * 2)
    assert [row[6] for row in actual_rows if row[2] == 9] == [1, 2, 2, 1, 1]
    assert_sequential_tours(actual_rows, trips)
