"""Estimate final trip counts for recent months, which late-arriving records leave incomplete."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.clock import month_index
from curbline.functions.trips import pickup_month
from curbline.operators.totals import count_trips
from curbline.schema import FILE_MONTH, PICKUP_TIME
from curbline.workspace import checkpoint


def estimate_monthly_trips(trips: DataFrame) -> DataFrame:
    """Return current and expected final trip counts for each pickup month that has its own file.

    The late-arrival rate for a delay (in months) is the number of trips with that delay divided by
    the on-time trips of all months old enough to observe it. Each month's estimate applies the
    rates of all delays greater than its age. The windows contain only one row per month.
    """
    dated_trips = trips.filter(F.isnotnull(PICKUP_TIME))
    arrival_counts = checkpoint(count_trips(dated_trips, pickup_month(), FILE_MONTH))
    latest_file_month = arrival_counts.agg(F.max(FILE_MONTH)).scalar()

    month = month_index(F.col("pickup_month"))
    count = F.col("trip_count")
    delay = month_index(F.col(FILE_MONTH)) - month
    eligible_counts = arrival_counts.join(
        arrival_counts.filter(delay == 0), "pickup_month", "left_semi"
    )
    monthly_counts = eligible_counts.groupBy("pickup_month").agg(
        F.sum(count).alias("trip_count"),
        F.sum(F.when(delay > 0, count).otherwise(0)).alias("late_trips"),
        (month_index(latest_file_month) - month).alias("age"),
    )
    delay_counts = (
        eligible_counts.filter(delay > 0)
        .groupBy(delay.alias("age"))
        .agg(F.sum(count).alias("arrived"))
    )

    oldest_first = Window.orderBy(F.desc("age"))
    on_time_count = count - F.col("late_trips")
    remaining_rate = F.sum("rate").over(
        oldest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        monthly_counts.join(delay_counts, "age", "full")
        .withColumn("rate", F.col("arrived") / F.sum(on_time_count).over(oldest_first))
        .withColumn(
            "expected_trips", count + on_time_count * F.zeroifnull(remaining_rate)
        )
        .filter(F.isnotnull("pickup_month"))
        .select("pickup_month", "trip_count", "late_trips", "expected_trips")
    )
