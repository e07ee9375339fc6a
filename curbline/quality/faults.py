"""Count invalid meter records per file and measure their impact on the speed report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.numeric import percent_difference
from curbline.functions.trips import (
    all_present,
    duration_seconds,
    is_plausible_distance,
    is_plausible_duration,
    pickup_date,
    pickup_hour,
    speed,
    sum_of_amounts,
)
from curbline.schema import (
    DISTANCE,
    FARE,
    FILE_MONTH,
    REQUIRED_COLUMNS,
    SURCHARGES,
    TIP,
    TOTAL,
)

# Amounts are doubles, so allow half a cent between a total and the sum of its components.
TOTAL_TOLERANCE = 0.005


def count_faults_per_file(trips: DataFrame) -> DataFrame:
    """Count the rows that fail each quality check in each monthly file.

    A row can fail several checks. A check that evaluates to null does not count as a failure.
    """
    trip_date = pickup_date()
    expected_total = sum_of_amounts([FARE, *SURCHARGES, TIP])
    fault_conditions = {
        "unusable": ~all_present(*REQUIRED_COLUMNS),
        "before_month": trip_date < F.col(FILE_MONTH),
        "after_month": trip_date > F.last_day(FILE_MONTH),
        "bad_duration": ~is_plausible_duration(duration_seconds()),
        "bad_distance": ~is_plausible_distance(F.col(DISTANCE)),
        "negative_tip": F.col(TIP) < 0,
        "wrong_total": F.abs(F.col(TOTAL) - expected_total) > TOTAL_TOLERANCE,
    }
    return trips.groupBy(FILE_MONTH).agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in fault_conditions.items()
        ),
    )


def compare_raw_and_clean_speeds(trips: DataFrame) -> DataFrame:
    """Compare the hourly speed of usable trips before and after excluding implausible ones."""
    miles, seconds = F.col(DISTANCE), F.col("seconds")
    is_clean = is_plausible_distance(miles) & is_plausible_duration(seconds)
    speeds = (
        trips.withColumn("seconds", duration_seconds())
        .groupBy(pickup_hour())
        .agg(
            F.count("*").alias("raw_count"),
            F.count_if(is_clean).alias("clean_count"),
            speed(F.sum(miles), F.sum(seconds)).alias("raw_speed"),
            speed(
                F.sum(F.when(is_clean, miles)), F.sum(F.when(is_clean, seconds))
            ).alias("clean_speed"),
        )
    )
    pct_diff = percent_difference(F.col("raw_speed"), F.col("clean_speed"))
    return speeds.withColumn("pct_diff", pct_diff)
