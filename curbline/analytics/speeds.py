"""Traffic speed metrics beyond the basic average (total miles / total hours) by pickup hour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions import clock
from curbline.functions.numeric import Z_95, floor_quotient, is_finite
from curbline.functions.trips import (
    duration_seconds,
    pickup_date,
    pickup_hour,
    speed,
    start_and_end,
)
from curbline.operators.clipping import sigma_clip
from curbline.operators.totals import aggregate_totals
from curbline.operators.validation import filter_plausible_trips
from curbline.schema import DISTANCE, DURATION

SPEED_QUANTILES = {"p10_speed": 0.1, "p50_speed": 0.5, "p90_speed": 0.9}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def _trip_speed() -> Column:
    return clock.SECONDS_PER_HOUR * F.col(DISTANCE) / F.col(DURATION)


def speed_by_hour_driven(trips: DataFrame) -> DataFrame:
    """Compute speed by the hour of day in which the driving occurred.

    Each plausible trip is split at hour boundaries into at most four segments, and its distance is
    prorated by segment duration.
    """
    hour_micros = clock.MICROS_PER_HOUR
    start = F.col("start")
    end = F.col("end")
    hour = F.col("epoch_hour")
    hours = F.sequence(
        floor_quotient(start, hour_micros), floor_quotient(end - 1, hour_micros)
    )
    segment_micros = F.least(end, (hour + 1) * hour_micros) - F.greatest(
        start, hour * hour_micros
    )
    return (
        filter_plausible_trips(trips)
        .select(DISTANCE, *start_and_end())
        .withColumn("epoch_hour", F.explode(hours))
        .groupBy(clock.hour_of_day(hour * hour_micros).alias("hour"))
        .agg(
            F.count("*").alias("trip_count"),
            F.sum(segment_micros / hour_micros).alias("driven_hours"),
            F.sum(F.col(DISTANCE) * segment_micros / (end - start)).alias(
                "driven_miles"
            ),
        )
        .withColumn("avg_speed", F.col("driven_miles") / F.col("driven_hours"))
    )


def speed_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate speed quantiles of plausible trips by pickup hour, using mergeable sketches."""
    quantiles = F.percentile_approx(
        _trip_speed(), list(SPEED_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_plausible_trips(trips)
        .groupBy(pickup_hour())
        .agg(
            F.count("*").alias("trip_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(SPEED_QUANTILES)
            ),
        )
    )


def speed_margins(trips: DataFrame) -> DataFrame:
    """Compute the speed of plausible trips by pickup hour, with a 95% margin of error.

    Trips on the same date are correlated through weather and road works, so each date is treated
    as one observation. The margin uses the standard error of a ratio estimator and is null for
    hours observed on only one date.
    """
    window = Window.partitionBy("hour")
    miles, seconds = F.col("miles"), F.col("seconds")
    residual_miles = miles - seconds * F.sum(miles).over(window) / F.sum(seconds).over(
        window
    )
    std_error_miles = F.stddev_samp("extra_miles") * F.sqrt(F.count("*"))
    return (
        aggregate_totals(filter_plausible_trips(trips), pickup_hour(), pickup_date())
        .withColumn("extra_miles", residual_miles)
        .groupBy("hour")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.count("*").alias("date_count"),
            speed(F.sum(miles), F.sum(seconds)).alias("avg_speed"),
            speed(Z_95 * std_error_miles, F.sum(seconds)).alias("margin"),
        )
    )


def clipped_speeds(
    trips: DataFrame, sigmas: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute speed by pickup hour, removing outliers by sigma clipping, not a fixed threshold."""
    miles, seconds = F.col(DISTANCE), F.col(DURATION)
    trip_speeds = (
        trips.withColumn(DURATION, duration_seconds())
        .filter((miles > 0) & is_finite(miles) & (seconds >= 1))
        .select(pickup_hour(), miles, seconds, _trip_speed().alias("speed"))
    )

    def sum_inliers(measure: str) -> Column:
        return F.sum(F.when(F.isnull("removed_in"), F.col(measure)))

    return (
        sigma_clip(
            trip_speeds, "hour", "speed", [DISTANCE, DURATION], sigmas, max_iterations
        )
        .groupBy("hour")
        .agg(
            F.sum("row_count").alias("start_count"),
            sum_inliers("row_count").alias("kept_count"),
            F.count("removed_in").cast("int").alias("rounds"),
            speed(sum_inliers(DISTANCE), sum_inliers(DURATION)).alias("avg_speed"),
        )
    )
