"""Test models against exact solutions, synthetic patterns and simple baselines on holdout trips."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbline.models import anomalies, forecast, jobs, repairs, tariff
from curbline.models.additive import AdditiveModel
from curbline.operators.lookup import BROADCAST_LIMIT_SETTING
from curbline.schema import (
    DISTANCE,
    DROPOFF_TIME,
    DROPOFF_ZONE,
    FARE,
    FILE_MONTH,
    PICKUP_TIME,
    PICKUP_ZONE,
    REQUIRED_COLUMNS,
    SURCHARGES,
    TIP,
    TOTAL,
)
from curbline.sources.tables import read_trips
from tests.assertions import collect_sorted_rows
from tests.datasets import make_df, trip, write_data_dir, make_zone
from tests.plain import (
    drop_null_rows,
    get_first_holdout_month,
    filter_plausible_trips,
    read_rows,
)

PREDICTING_JOBS = [
    jobs.predict_trip_duration,
    jobs.predict_card_tip,
    jobs.predict_dropoff_borough,
]


def split(rows: list[dict], data_dir: str) -> tuple[list[dict], list[dict]]:
    """Split rows into training and holdout sets by file month."""
    cutoff = get_first_holdout_month(read_rows(data_dir))
    return [r for r in rows if r[FILE_MONTH] < cutoff], [
        r for r in rows if r[FILE_MONTH] >= cutoff
    ]


def read_card_trips(data_dir: str) -> list[dict]:
    rows = drop_null_rows(read_rows(data_dir), FARE, TIP)
    return [
        r for r in rows if r["payment_type"] == 1 and 0 < r[FARE] <= 500 >= r[TIP] >= 0
    ]


def read_borough_lookup(data_dir: str) -> dict[int, str]:
    zones = drop_null_rows(read_rows(data_dir, "zones"), "borough")
    return dict(sorted((row["locationid"], row["borough"]) for row in zones))


def test_tariff_matches_least_squares_fit(spark, data_dir):
    rows_by_year = defaultdict(list)
    for row in filter_plausible_trips(drop_null_rows(read_rows(data_dir), FARE)):
        if row["ratecodeid"] == 1 and 0 < row[FARE] <= 200:
            rows_by_year[row[FILE_MONTH].year].append(
                (1, row[DISTANCE], row["seconds"] / 60, row[FARE])
            )
    result = collect_sorted_rows(jobs.fit_fare_tariff(spark, data_dir))
    assert [row[:2] for row in result] == [
        (year, len(rows_by_year[year])) for year in sorted(rows_by_year)
    ]
    for year, count, *fit in result:
        examples = np.array(rows_by_year[year])
        coefficients, (squared_error_sum,), *_ = np.linalg.lstsq(
            examples[:, :3], examples[:, 3], rcond=None
        )
        assert fit == pytest.approx(
            [*coefficients, math.sqrt(squared_error_sum / count)], rel=1e-8
        )


def test_tariff_is_null_when_distance_and_duration_are_collinear(spark):
    constant_speed_trips = [
        trip(seconds=300 * n, miles=1.1 * n, ratecodeid=1.0) for n in range(1, 9)
    ]
    identical_trips = [trip("2023-05-01 10:00", ratecodeid=1.0)] * 3
    assert collect_sorted_rows(
        tariff.fit_tariffs(make_df(spark, constant_speed_trips + identical_trips))
    ) == [
        (2023, 3, None, None, None, None),
        (2024, 8, None, None, None, None),
    ]


def test_additive_model_matches_ridge_solution(spark):
    rng = random.Random(1)
    train_rows = [
        (rng.choice([1, 1, -5, None]), rng.randrange(3), rng.gauss(9, 2))
        for _ in range(200)
    ]
    categories = [(0, 1), (0, -5), (0, None), (1, 0), (1, 1), (1, 2)]
    test_rows = [(-5, 0), (1, 2), (77, 1), (None, None)]
    x_train, x_test = (
        np.array(
            [
                [float(row[index] == value) for index, value in categories]
                for row in rows
            ]
        )
        for rows in (train_rows, test_rows)
    )
    targets = np.array([row[2] for row in train_rows])
    centred = targets - targets.mean()
    effects = np.linalg.solve(
        x_train.T @ x_train + 5 * np.eye(len(categories)), x_train.T @ centred
    )

    features = [F.col("a"), F.col("b")]
    train_df = spark.createDataFrame(train_rows, "a long, b int, y double")
    model = AdditiveModel.fit(train_df, features, F.col("y"), prior=5, tolerance=1e-7)
    result = collect_sorted_rows(
        model.predict(spark.createDataFrame(test_rows, "a long, b int"), features)
    )
    assert [row[2] for row in result] == pytest.approx(
        list(targets.mean() + x_test @ effects)
    )


def test_duration_model_distinguishes_arbitrary_zone_ids(run_job):
    seconds_by_zone = {1: 300, 1024: 1800, 2**40 + 1: 900}
    trips = [
        trip(f"2024-0{month}-10 08:00", duration, route=(zone_id, 7))
        for zone_id, duration in seconds_by_zone.items()
        for month in [1] * 200 + [2, 3, 4]
    ]
    result = {
        row[1]: row[-1] for row in run_job(jobs.predict_trip_duration, trips=trips)
    }
    assert result == pytest.approx(seconds_by_zone, rel=0.03)


def test_duration_model_beats_constant_speed_baseline(spark, sample_dir):
    train_rows, holdout_rows = split(
        filter_plausible_trips(read_rows(sample_dir)), sample_dir
    )
    seconds_per_mile = sum(row["seconds"] for row in train_rows) / sum(
        row[DISTANCE] for row in train_rows
    )
    result = collect_sorted_rows(jobs.predict_trip_duration(spark, sample_dir))
    assert len(result) == len(holdout_rows)
    error = sum(abs(actual - predicted) for *_, actual, predicted in result)
    assert error <= 0.8 * sum(
        abs(row["seconds"] - row[DISTANCE] * seconds_per_mile) for row in holdout_rows
    )


def test_tip_model_beats_median_baseline(spark, sample_dir):
    train_rows, holdout_rows = split(read_card_trips(sample_dir), sample_dir)
    median = statistics.median(row[TIP] for row in train_rows)
    result = collect_sorted_rows(jobs.predict_card_tip(spark, sample_dir))
    assert len(result) == len(holdout_rows)
    error = sum(abs(actual - predicted) for *_, actual, predicted in result)
    assert error <= 0.75 * sum(abs(row[TIP] - median) for row in holdout_rows)


def test_destination_model_beats_pickup_borough_baseline(spark, sample_dir):
    boroughs = read_borough_lookup(sample_dir)
    result = collect_sorted_rows(jobs.predict_dropoff_borough(spark, sample_dir))
    labelled_rows = [row for row in result if row[4] is not None]
    error_count = sum(actual != predicted for *_, actual, predicted in labelled_rows)
    assert error_count <= 0.75 * sum(
        boroughs.get(pickup_zone) != actual
        for _, _, pickup_zone, _, actual, _ in labelled_rows
    )


def test_edge_case_trips_get_valid_predictions(spark, hostile_dir):
    rows = read_rows(hostile_dir)
    boroughs = read_borough_lookup(hostile_dir)
    durations, tips, destinations = (
        [row[-1] for row in collect_sorted_rows(job(spark, hostile_dir))]
        for job in PREDICTING_JOBS
    )
    assert len(durations) == len(split(filter_plausible_trips(rows), hostile_dir)[1])
    assert all(0 < value < math.inf for value in durations)
    assert len(tips) == len(split(read_card_trips(hostile_dir), hostile_dir)[1])
    assert all(0 <= value < math.inf for value in tips)
    train_rows, holdout_rows = split(rows, hostile_dir)
    assert len(destinations) == len(holdout_rows) + sum(
        r[DROPOFF_ZONE] not in boroughs for r in train_rows
    )
    assert set(destinations) <= {
        boroughs.get(row[DROPOFF_ZONE]) for row in train_rows
    } - {None}


@pytest.mark.parametrize("job", PREDICTING_JOBS)
def test_empty_training_set_returns_no_rows(spark, tmp_path, job):
    data_dir = write_data_dir(
        tmp_path, trips=[trip(payment_type=1)], zones=[make_zone(2, "Centre")]
    )
    assert collect_sorted_rows(job(spark, data_dir)) == []


def test_predictions_are_unchanged_with_broadcast_disabled(
    spark, hostile_dir, configure
):
    broadcast_result = collect_sorted_rows(jobs.predict_card_tip(spark, hostile_dir))
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert (
        collect_sorted_rows(jobs.predict_card_tip(spark, hostile_dir))
        == broadcast_result
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path):
    def get_predictions(dir_name: str, **labels) -> list[set]:
        train_rows = [
            trip("2024-01-10 08:00", 60 * n, n / 2, payment_type=1)
            for n in range(1, 30)
        ]
        holdout_rows = [
            trip(f"2024-0{month}-10 08:00", payment_type=1, **labels)
            for month in (2, 3, 4)
        ] * 30
        zones = [make_zone(2, "Centre"), make_zone(3, "East")]
        data_dir = write_data_dir(
            tmp_path / dir_name, trips=train_rows + holdout_rows, zones=zones
        )
        return [
            {row[-1] for row in collect_sorted_rows(job(spark, data_dir))}
            for job in PREDICTING_JOBS
        ]

    baseline = get_predictions("a")
    assert (
        get_predictions("b", route=(1, 3), tip=90.0, **{TOTAL: 100.0})[1:]
        == baseline[1:]
    )
    assert get_predictions("c", seconds=9000)[0] == baseline[0]


def test_imputed_values_are_close_to_masked_originals(spark, sample_dir):
    train_rows, holdout_rows = split(
        filter_plausible_trips(read_rows(sample_dir)), sample_dir
    )
    complete_rows = drop_null_rows(
        holdout_rows, *REQUIRED_COLUMNS, *SURCHARGES, FARE, TOTAL
    )
    masked_columns = [PICKUP_TIME, DROPOFF_TIME, DISTANCE, TIP, PICKUP_ZONE]
    masked_rows = [
        row | {"vendorid": i, masked_columns[i % 5]: None}
        for i, row in enumerate(complete_rows)
    ]
    model = repairs.fit_repair_model(make_df(spark, train_rows))
    repaired_rows = (
        repairs.repair_trips(model, make_df(spark, masked_rows + complete_rows))
        .toArrow()
        .to_pylist()
    )
    assert Counter(
        (row["status"], row["missing_columns"]) for row in repaired_rows
    ) == {
        ("repaired", ""): len(drop_null_rows(masked_rows, PICKUP_ZONE)),
        ("rejected", PICKUP_ZONE): len(masked_rows[4::5]),
    }

    errors = defaultdict(list)
    baseline_errors = defaultdict(list)
    medians = {
        column: statistics.median(r[column] for r in train_rows)
        for column in (DISTANCE, "seconds")
    }
    for row in drop_null_rows(repaired_rows, PICKUP_ZONE):
        column, original = row["repaired_columns"], complete_rows[row["vendorid"]]
        assert all(
            row[other] == original[other]
            for other in REQUIRED_COLUMNS
            if other != column
        )
        error = abs(row[column] - original[column])
        measure = column if column in (DISTANCE, TIP) else "seconds"
        errors[column].append(error.total_seconds() if measure == "seconds" else error)
        baseline_errors[column].append(abs(original[measure] - medians.get(measure, 0)))
    assert statistics.mean(error < 0.005 for error in errors[TIP]) > 0.98
    for column in masked_columns[:3]:
        assert sum(errors[column]) < 0.4 * sum(baseline_errors[column])


def test_incomplete_trips_are_repaired_or_report_missing_columns(spark, data_dir):
    rows = read_rows(data_dir)
    result = jobs.repair_incomplete_trips(spark, data_dir).toArrow().to_pylist()
    assert len(result) == len(rows) - len(drop_null_rows(rows, *REQUIRED_COLUMNS))
    for row in result:
        missing = [column for column in REQUIRED_COLUMNS if row[column] is None]
        assert row["missing_columns"] == ",".join(missing) and TIP not in missing
        assert row["status"] == ("rejected" if missing else "repaired")


def test_tip_is_imputed_when_surcharge_or_total_is_null(run_job):
    surcharges = dict.fromkeys(SURCHARGES, 0.0) | {"congestion_surcharge": 2.5}
    null_surcharge_trip = trip(tip=None, **surcharges) | {
        "congestion_surcharge": None,
        TOTAL: 16.5,
    }
    null_total_trip = trip(tip=None, **surcharges) | {TOTAL: None}
    trips = [*[trip(**surcharges)] * 5, null_surcharge_trip, null_total_trip]
    result = run_job(jobs.repair_incomplete_trips, trips=trips)
    assert [row[-5:] for row in result] == [
        (pytest.approx(1.0, abs=0.02), None, "repaired", TIP, ""),
        (4.0, 16.5, "repaired", TIP, ""),
    ]


def test_forecast_beats_seasonal_naive_baseline_without_lookahead(spark, sample_dir):
    rows = drop_null_rows(read_rows(sample_dir), PICKUP_TIME, PICKUP_ZONE)
    cutoff = max(row[FILE_MONTH] for row in rows)
    counts = Counter((row[PICKUP_ZONE], row[PICKUP_TIME].date()) for row in rows)
    zones = sorted({zone for zone, day in counts if day < cutoff})
    keys = [(zone, cutoff + timedelta(days=n)) for zone in zones for n in range(28)]

    result = collect_sorted_rows(jobs.forecast_zone_demand(spark, sample_dir))
    assert [row[:3] for row in result] == [(*key, counts[key]) for key in keys]
    baseline_error = sum(
        (counts[z, day] - counts[z, day - timedelta(days=28)]) ** 2 for z, day in keys
    )
    assert (
        sum((actual - predicted) ** 2 for *_, actual, predicted in result)
        <= 0.85 * baseline_error
    )

    history_df = read_trips(spark, sample_dir).filter(
        F.col(PICKUP_TIME).cast("date") < cutoff
    )
    history_only_result = collect_sorted_rows(
        forecast.forecast_pickups(history_df, cutoff)
    )
    assert [row[-1] for row in history_only_result] == pytest.approx(
        [row[-1] for row in result]
    )


def test_forecast_handles_edge_case_and_empty_history(spark, hostile_dir, empty_dir):
    forecasts = [
        row[-1]
        for row in collect_sorted_rows(jobs.forecast_zone_demand(spark, hostile_dir))
    ]
    assert forecasts and all(0 <= value < math.inf for value in forecasts)
    assert collect_sorted_rows(jobs.forecast_zone_demand(spark, empty_dir)) == []


def test_every_zone_is_assigned_to_nearest_centroid(spark, data_dir):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for row in drop_null_rows(read_rows(data_dir), PICKUP_TIME, PICKUP_ZONE):
        hourly_counts[row[PICKUP_ZONE]][row[PICKUP_TIME].hour] += 1
    profiles = {
        zone: counts / counts.sum()
        for zone, counts in sorted(hourly_counts.items())
        if counts.sum() >= 24
    }

    result = collect_sorted_rows(jobs.cluster_zone_profiles(spark, data_dir))
    assert [row[:2] for row in result] == [
        (zone, hourly_counts[zone].sum()) for zone in profiles
    ]
    members = defaultdict(list)
    for zone_id, _, cluster, _ in result:
        members[cluster].append(zone_id)
    assert len(members) == min(4, len(profiles))
    centroids = {
        min(ids): np.mean([profiles[zone] for zone in ids], axis=0)
        for ids in members.values()
    }
    for zone_id, _, cluster, distance in result:
        distances = {
            label: np.linalg.norm(profiles[zone_id] - centroid)
            for label, centroid in centroids.items()
        }
        assert distance == pytest.approx(distances[cluster], abs=1e-9)
        assert distance <= min(distances.values()) + 1e-9


def test_identical_profiles_share_a_cluster(spark, tmp_path):
    hour_by_zone = {1: "08", 2: "08", 3: "08", 4: "22", 5: "22"}
    rows = [
        trip(f"2024-01-10 {hour}:00", route=(zone_id, 1))
        for zone_id, hour in hour_by_zone.items()
    ] * 24
    result = collect_sorted_rows(
        jobs.cluster_zone_profiles(spark, write_data_dir(tmp_path, trips=rows))
    )
    assert [row[2:] for row in result] == [(1, 0.0)] * 3 + [(4, 0.0)] * 2


def test_injected_anomalies_are_flagged_with_correct_signal(spark):
    rng = random.Random(8)

    def make_trip(
        vendor_id: int,
        distance_factor=1.0,
        pace_factor=1.0,
        fare_factor=1.0,
        tip_rate=0.2,
        total_error=0.0,
    ) -> dict:
        miles = 3 * distance_factor * rng.uniform(0.9, 1.1)
        seconds = 300 * miles * pace_factor * rng.uniform(0.9, 1.1)
        fare = (3 + 3 * miles) * fare_factor
        amounts = {FARE: fare, TOTAL: fare * (1 + tip_rate) + total_error}
        amounts |= dict.fromkeys(SURCHARGES, 0.0)
        start = datetime(2024, 1, 10, 8)
        return trip(
            start, seconds, miles, tip=fare * tip_rate, vendorid=vendor_id, **amounts
        )

    injected_anomalies = {
        "distance": make_trip(1, distance_factor=0.3, pace_factor=3.3, fare_factor=2.1),
        "duration": make_trip(2, pace_factor=9),
        "fare": make_trip(3, fare_factor=10),
        "tip": make_trip(4, tip_rate=5),
        "total": make_trip(5, total_error=20),
    }
    trips_with_nulls = [
        make_trip(0, total_error=2.5) | {"congestion_surcharge": None},
        make_trip(0) | {FARE: None},
    ]
    trips_df = make_df(
        spark,
        [make_trip(0) for _ in range(500)]
        + trips_with_nulls
        + list(injected_anomalies.values()),
    )
    scored_df = anomalies.score_anomalies(
        anomalies.fit_anomaly_model(trips_df), trips_df
    )
    flagged_df = scored_df.filter("is_anomaly").select("vendorid", "main_signal")
    assert collect_sorted_rows(flagged_df) == list(
        enumerate(injected_anomalies, start=1)
    )


def test_every_trip_gets_a_finite_score(spark, data_dir):
    scores = (
        jobs.score_trip_anomalies(spark, data_dir)
        .toArrow()["anomaly_score"]
        .to_pylist()
    )
    assert len(scores) == len(read_rows(data_dir))
    assert all(0 <= score < math.inf for score in scores)
