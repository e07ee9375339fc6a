"""Test the error bounds and reproducibility of sketches and samples."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from curbline.analytics import jobs, routes
from curbline.schema import (
    DECLARED_COLUMNS,
    FILE_MONTH,
    PICKUP_TIME,
    PICKUP_ZONE,
    ROUTE,
)
from curbline.sources.trip_files import read_declared_trips
from tests.assertions import collect_sorted_rows
from tests.datasets import trip, write_data_dir, write_file
from tests.plain import drop_null_rows, filter_plausible_trips, read_rows


def test_speed_quantile_rank_error_is_within_one_percent(spark, data_dir):
    speeds = defaultdict(list)
    for row in filter_plausible_trips(read_rows(data_dir)):
        speeds[row[PICKUP_TIME].hour].append(
            3600 * row["trip_distance"] / row["seconds"]
        )
    result = collect_sorted_rows(jobs.approx_speed_quantiles(spark, data_dir))
    assert [row[:2] for row in result] == [
        (hour, len(speeds[hour])) for hour in sorted(speeds)
    ]
    for hour, count, *estimates in result:
        sorted_speeds = sorted(speeds[hour])
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count) + 1, count)
            assert (
                sorted_speeds[min_rank - 1] <= estimate <= sorted_speeds[max_rank - 1]
            )


def test_distinct_route_estimate_is_within_five_percent(spark, data_dir):
    routes_by_period = defaultdict(list)
    for row in drop_null_rows(read_rows(data_dir), PICKUP_TIME, *ROUTE):
        day = row[PICKUP_TIME].date()
        for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
            routes_by_period[period].append(tuple(row[column] for column in ROUTE))
    result = collect_sorted_rows(jobs.approx_distinct_routes(spark, data_dir))
    assert {row[:2]: row[2] for row in result} == {
        key: len(rows) for key, rows in routes_by_period.items()
    }
    for *period, _, estimate in result:
        assert estimate == pytest.approx(
            len(set(routes_by_period[tuple(period)])), rel=0.05, abs=2
        )


def test_route_estimate_ignores_duplicates_and_order_above_sketch_capacity(spark):
    noon = F.lit("2024-01-10 12:00:00").cast("timestamp_ntz")
    trips_df = (
        spark.range(100_000).select(noon, "id", -F.col("id")).toDF(PICKUP_TIME, *ROUTE)
    )
    estimates, estimates_with_duplicates = (
        {row[-1] for row in collect_sorted_rows(routes.distinct_routes(df))}
        for df in (trips_df, trips_df.union(trips_df).repartition(7))
    )
    assert estimates == estimates_with_duplicates
    assert list(estimates) == [pytest.approx(100_000, rel=0.05)]


def test_sampled_counts_cover_every_hour_and_approximate_exact_counts(spark, data_dir):
    exact_counts = Counter(
        row[PICKUP_TIME].hour
        for row in drop_null_rows(read_rows(data_dir), PICKUP_TIME)
    )
    result = collect_sorted_rows(jobs.sampled_hourly_counts(spark, data_dir))
    assert [row[0] for row in result] == list(range(24))
    for hour, sample_count, estimate, margin in result:
        assert (estimate, margin) == (
            10 * sample_count,
            pytest.approx(1.96 * math.sqrt(90 * sample_count)),
        )
        assert (
            abs(estimate - exact_counts[hour])
            <= 15 * math.sqrt(exact_counts[hour]) + 30
        )


def test_sample_contains_one_percent_of_each_file_and_is_representative(
    spark, data_dir, tmp_path
):
    rows = read_rows(data_dir)
    sample = jobs.draw_trip_sample(spark, data_dir, str(tmp_path)).toArrow().to_pylist()
    assert read_declared_trips(spark, str(tmp_path / "sample.parquet")).count() == len(
        sample
    )

    def count_by(key_fn) -> tuple[Counter, Counter]:
        return Counter(map(key_fn, sample)), Counter(map(key_fn, rows))

    sample_counts, population_counts = count_by(lambda row: row[FILE_MONTH])
    assert sample_counts == {
        month: math.ceil(count / 100) for month, count in population_counts.items()
    }
    sample_counts, population_counts = count_by(
        lambda row: repr([row[column] for column in DECLARED_COLUMNS])
    )
    assert sample_counts <= population_counts
    for dimension_fn in (
        lambda row: row[PICKUP_ZONE],
        lambda row: row[PICKUP_TIME] and row[PICKUP_TIME].hour,
        lambda row: row[PICKUP_TIME] and min((row[PICKUP_TIME].day - 1) // 10, 2),
    ):
        sample_counts, population_counts = count_by(dimension_fn)
        for value, count in population_counts.items():
            assert abs(
                sample_counts[value] / len(sample) - count / len(rows)
            ) <= 2.5 / math.sqrt(len(sample))


@pytest.mark.parametrize("job", [jobs.draw_trip_sample, jobs.sampled_hourly_counts])
def test_sample_depends_on_seed_but_not_partitioning(spark, tmp_path, configure, job):
    rows = [trip(f"2024-01-10 {n % 24:02}:00", miles=float(n)) for n in range(3000)]
    data_dir = write_data_dir(tmp_path, trips=rows)
    baseline = collect_sorted_rows(job(spark, data_dir, seed=1))
    configure("spark.sql.files.maxPartitionBytes", 8 * 1024)
    assert collect_sorted_rows(job(spark, data_dir, seed=1)) == baseline
    assert collect_sorted_rows(job(spark, data_dir, seed=2)) != baseline


def test_sampling_is_independent_across_identical_files_and_ignores_base_path(
    spark, tmp_path
):
    hourly_trips = [trip(f"2024-01-10 {hour:02}:00") for hour in range(24)]
    for partition in range(400):
        write_file(
            tmp_path / "a" / "trips.parquet" / f"folder={partition}" / "part-0.parquet",
            hourly_trips,
        )
    counts = collect_sorted_rows(jobs.sampled_hourly_counts(spark, str(tmp_path / "a")))
    assert all(
        abs(estimate - 400) <= 15 * math.sqrt(400) + 30 for _, _, estimate, _ in counts
    )
    sample = collect_sorted_rows(jobs.draw_trip_sample(spark, str(tmp_path / "a")))
    hour_counts = Counter(pickup.hour for _, pickup, *_ in sample)
    assert len(sample) == 96 and max(
        hour_counts.values()
    ) / 96 - 1 / 24 <= 2.5 / math.sqrt(96)

    (tmp_path / "b").mkdir()
    moved_dir = (tmp_path / "a").rename(tmp_path / "b" / "moved")
    assert (
        collect_sorted_rows(jobs.sampled_hourly_counts(spark, str(moved_dir))) == counts
    )
