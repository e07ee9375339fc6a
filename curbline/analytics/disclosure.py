"""Disclosure control for publishing route counts without identifying individual trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.trips import all_present, pickup_date
from curbline.operators.zones import with_borough
from curbline.schema import DROPOFF_TIME, PICKUP_TIME, ROUTE

_BOROUGHS = ["pickup_borough", "destination_borough"]
_KEYS = ["pickup_date", "period", *_BOROUGHS, *ROUTE]


def protected_route_counts(
    trips: DataFrame, zones: DataFrame, min_rides: int = 5
) -> DataFrame:
    """Count daily rides by route, generalizing so that every row has at least ``min_rides`` rides.

    Records are deduplicated on timestamps and route, so duplicates and reversals do not count
    towards the threshold. A record with a null drop-off time counts only if no other record has
    the same pickup time and route.

    Routes below the threshold are rolled up to borough pairs. Groups that are still too small, or
    have no borough, are rolled up to one citywide row; ``detail`` gives the level. Citywide rows
    that are too small are rolled up by month, then by year, then over all dates; ``period`` gives
    the time grain and ``pickup_date`` its start. The counts therefore sum to all rides with both
    zone ids, unless the final group is still too small and has to be suppressed.
    """

    def roll_up(
        counts: DataFrame, is_safe: Column, parent_keys: dict[str, Column | None]
    ) -> DataFrame:
        keys = {
            key: F.when(is_safe, F.col(key)).otherwise(value)
            for key, value in parent_keys.items()
        }
        return (
            counts.withColumns(keys)
            .groupBy(*_KEYS)
            .agg(F.sum("trip_count").alias("trip_count"))
        )

    rides = trips.filter(all_present(PICKUP_TIME, *ROUTE)).select(
        PICKUP_TIME, DROPOFF_TIME, *ROUTE
    )
    pickups = (
        rides.distinct()
        .groupBy(PICKUP_TIME, *ROUTE)
        .agg(F.count(DROPOFF_TIME).alias("n"))
    )
    counts = pickups.groupBy(pickup_date(), F.lit("day").alias("period"), *ROUTE).agg(
        F.sum(F.greatest("n", F.lit(1))).alias("trip_count")
    )
    for zone_col, borough_col in zip(ROUTE, _BOROUGHS):
        counts = with_borough(counts, zones, zone_col, borough_col, how="left")

    meets_threshold = F.col("trip_count") >= min_rides
    for location_cols in (ROUTE, _BOROUGHS):
        has_location = all_present(*ROUTE) | all_present(*location_cols)
        counts = roll_up(
            counts, has_location & meets_threshold, dict.fromkeys(location_cols)
        )
    for period in ("month", "year", "all"):
        start = None if period == "all" else F.trunc("pickup_date", period)
        counts = roll_up(
            counts, meets_threshold, {"pickup_date": start, "period": F.lit(period)}
        )

    detail = F.when(all_present(*ROUTE), "zone").when(
        all_present(*_BOROUGHS), "borough"
    )
    detail = detail.otherwise("city").alias("detail")
    return counts.filter(meets_threshold).select(*_KEYS, detail, "trip_count")
