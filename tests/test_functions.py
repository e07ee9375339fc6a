"""Test column expressions against pure Python reference implementations."""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curbline.functions import clock, numeric
from tests.assertions import collect_sorted_rows

EPOCH = datetime(1970, 1, 1)


def generate_timestamp_pairs() -> list[tuple[datetime, datetime]]:
    """Generate pairs near leap days, DST transitions and the epoch, often a microsecond off a whole unit."""
    rng = random.Random(3)
    start_times = [
        datetime(2020, 2, 29, 12),
        datetime(2019, 1, 1, 23),
        datetime(2019, 3, 10, 2, 30),
        datetime(2023, 11, 5, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    pairs = []
    for start in start_times * 60:
        days = rng.choice([0, 1, 2, 364, 365, 366, 730, 731, 1461])
        offset_micros = rng.choice(
            [0, 1, -1, 1_500_000, -1_500_000, rng.randrange(10**11)]
        )
        pairs.append((start, start + timedelta(days=days, microseconds=offset_micros)))
    return pairs


def count_whole_years(start: datetime, end: datetime) -> int:
    """Count full years elapsed. In non-leap years, the anniversary of 29 February is 1 March."""
    anniversary = start.replace(year=end.year, day=1) + timedelta(days=start.day - 1)
    return end.year - start.year - (end < anniversary)


def evaluate_expressions(spark, columns: dict[str, list], *expressions) -> list[tuple]:
    """Evaluate the expressions on the given columns and return the results in input row order."""
    table = pa.table(columns)
    df = spark.createDataFrame(table.append_column("row", pa.array(range(len(table)))))
    return [row[1:] for row in collect_sorted_rows(df.select("row", *expressions))]


def test_time_differences_count_whole_wall_clock_units(spark):
    pairs = generate_timestamp_pairs()
    timestamp_strings = dict(
        zip("ab", ([str(time) for time in times] for times in zip(*pairs)))
    )
    timestamp_cols = F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz")
    result = evaluate_expressions(
        spark,
        timestamp_strings,
        clock.seconds_between(*timestamp_cols).alias("seconds"),
        clock.days_between(*timestamp_cols).alias("days"),
        clock.years_between(*timestamp_cols).alias("years"),
        clock.epoch_micros(timestamp_cols[1]).alias("micros"),
        clock.from_epoch_micros(clock.epoch_micros(timestamp_cols[1])).alias(
            "restored"
        ),
        clock.hour_of_day(clock.epoch_micros(timestamp_cols[1])).alias("hour"),
    )
    for (start, end), (seconds, days, years, micros, restored, hour) in zip(
        pairs, result
    ):
        assert seconds == math.trunc((end - start) / timedelta(seconds=1))
        assert days == math.trunc((end - start) / timedelta(days=1))
        assert end < start or years == count_whole_years(start, end)
        assert micros == (end - EPOCH) // timedelta(microseconds=1)
        assert (restored, hour) == (end, end.hour)


def test_month_names_round_trip_through_month_numbers(spark):
    labels = {"label": ["DECEMBER", "JANUARY", "Smarch", None]}
    month_number = clock.month_number(F.col("label"))
    result = evaluate_expressions(
        spark,
        labels,
        month_number.alias("number"),
        clock.month_name(month_number).alias("name"),
    )
    assert result == [(12, "DECEMBER"), (1, "JANUARY"), (None, None), (None, None)]


@pytest.mark.parametrize("ansi", [True, False])
def test_division_does_not_raise_regardless_of_ansi_mode(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    a, b = F.col("a"), F.col("b")
    result = evaluate_expressions(
        spark,
        {"a": [7, -7, 3_000_000_000, 5, -5, 0], "b": [2, 2, 1, 0, 0, 0]},
        numeric.truncated_quotient(a, b).alias("truncated"),
        numeric.floor_quotient(a, 2).alias("floored"),
        numeric.ieee_divide(a, b).alias("ratio"),
    )
    truncated, floored, ratios = zip(*result)
    assert truncated == (3, -3, 3_000_000_000, None, None, None)
    assert floored == (3, -4, 1_500_000_000, 2, -3, 0)
    assert ratios == pytest.approx(
        (3.5, -3.5, 3e9, math.inf, -math.inf, math.nan), nan_ok=True
    )


def test_percent_difference_requires_finite_nonzero_baseline(spark):
    values = {
        "a": [-100.0, 0.0, math.nan, 1.0, None],
        "b": [-110.0, 5.0, 1.0, math.inf, 1.0],
    }
    result = evaluate_expressions(
        spark, values, numeric.percent_difference(F.col("a"), F.col("b"))
    )
    assert result == [(10.0,), (None,), (None,), (None,), (None,)]
