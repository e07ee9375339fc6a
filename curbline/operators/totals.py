"""Mergeable trip totals: the shared aggregate behind all demand, speed and tip metrics.

A totals table has its keys plus ``trip_count``, ``miles``, ``seconds``, ``tips``, ``first_pickup``
and ``last_pickup``. Totals roll up losslessly to a coarser grain, so trips are aggregated
map-side and only totals are shuffled, joined or stored. Spark prunes the measures that a
report does not use.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from curbline.functions import clock
from curbline.functions.numeric import truncated_quotient
from curbline.functions.trips import duration_seconds, speed
from curbline.schema import DISTANCE, PICKUP_TIME, TIP

_MERGE_FUNCTIONS = {
    "trip_count": F.sum,
    "miles": F.sum,
    "seconds": F.sum,
    "tips": F.sum,
    "first_pickup": F.min,
    "last_pickup": F.max,
}


def trip_measures() -> list[Column]:
    """Return the measure columns for a single trip."""
    return [
        F.lit(1).alias("trip_count"),
        F.col(DISTANCE).alias("miles"),
        duration_seconds().alias("seconds"),
        F.col(TIP).alias("tips"),
        F.col(PICKUP_TIME).alias("first_pickup"),
        F.col(PICKUP_TIME).alias("last_pickup"),
    ]


def merged_measures() -> list[Column]:
    """Return the aggregate expressions that merge totals."""
    return [agg_func(name).alias(name) for name, agg_func in _MERGE_FUNCTIONS.items()]


def running_measures(window: WindowSpec) -> list[Column]:
    """Return expressions that aggregate each measure over a window of totals."""
    return [
        agg_func(name).over(window).alias(name)
        for name, agg_func in _MERGE_FUNCTIONS.items()
    ]


def aggregate_totals(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate ``trips`` into totals grouped by ``keys``."""
    return merge_totals(trips.select("*", *trip_measures()), *keys)


def merge_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up totals to the coarser grain given by ``keys``."""
    return totals.groupBy(*keys).agg(*merged_measures())


def count_trips(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute only ``trip_count``, grouped by ``keys``."""
    return trips.groupBy(*keys).agg(F.count("*").alias("trip_count"))


def average_speed() -> Column:
    """Return ``avg_speed``: total miles divided by total hours, not a mean of trip speeds."""
    return speed(F.col("miles"), F.col("seconds")).alias("avg_speed")


def average_tip() -> Column:
    """Return ``avg_tips``: the mean tip, including zero and negative tips."""
    return (F.col("tips") / F.col("trip_count")).alias("avg_tips")


def trips_per_day(*partition_cols: str, count: str = "trip_count") -> Column:
    """Return ``trips``: the count divided by the whole days the report spans, truncated."""
    return truncated_quotient(
        F.col(count), clock.days_between(*_pickup_time_range(partition_cols))
    ).alias("trips")


def trips_per_year(*partition_cols: str) -> Column:
    """Return ``trips``: the count divided by the whole years the report spans, truncated."""
    years = clock.years_between(*_pickup_time_range(partition_cols))
    return truncated_quotient(F.col("trip_count"), years).alias("trips")


def _pickup_time_range(partition_cols: tuple[str, ...]) -> tuple[Column, Column]:
    """Return a report's first and last pickup times, using a window to avoid a second scan.

    The window holds one row per hour, month or borough. It is not meant for finer-grained totals.
    """
    window = Window.partitionBy(*partition_cols)
    return F.min("first_pickup").over(window), F.max("last_pickup").over(window)
