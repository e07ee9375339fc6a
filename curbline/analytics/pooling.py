"""Ride pooling: estimate the rides saved if two parties on the same route shared a taxi."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions import clock
from curbline.functions.numeric import floor_quotient
from curbline.functions.trips import start_and_end
from curbline.operators.validation import (
    filter_plausible_trips,
    filter_trips_with_zone_ids,
)
from curbline.operators.zones import with_borough
from curbline.schema import PICKUP_ZONE, ROUTE

MAX_WAIT_MINUTES = 5
MAX_PARTY_SIZE = 2


def pooling_by_hour(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count small-party rides and the maximum number of pooled pairs, by pickup borough and hour.

    Two rides can be paired if they share a route and start within five minutes of each other; a
    pair is attributed to the hour of its later pickup. Records are deduplicated on route and
    timestamps so that duplicates and reversals are not paired with their originals.

    Candidate pairs are never materialized. A session of n rides with no gap over five minutes
    yields n // 2 pairs, and rides in the same five-minute bucket always belong to the same session,
    so only the buckets need sorting.
    """
    max_wait = MAX_WAIT_MINUTES * clock.MICROS_PER_MINUTE
    small_party_trips = trips.filter(
        F.col("passenger_count").between(1, MAX_PARTY_SIZE)
    )
    buckets = (
        filter_plausible_trips(filter_trips_with_zone_ids(small_party_trips))
        .select(*ROUTE, *start_and_end())
        .distinct()
        .groupBy(*ROUTE, floor_quotient(F.col("start"), max_wait).alias("slot"))
        .agg(
            F.count("*").alias("rides"),
            F.min("start").alias("first"),
            F.max("start").alias("last"),
        )
    )
    window = Window.partitionBy(*ROUTE).orderBy("slot")
    rides = F.col("rides")
    cum_rides = F.col("rides_so_far")
    session_offset = F.zeroifnull(
        F.max(F.when(F.col("gap") > max_wait, cum_rides - rides)).over(window)
    )
    unpaired_rides = (cum_rides - rides - session_offset) % 2
    by_zone = (
        buckets.withColumns(
            {
                "gap": F.col("first") - F.lag("last").over(window),
                "rides_so_far": F.sum(rides).over(window),
            }
        )
        .withColumn("pairs", floor_quotient(unpaired_rides + rides, 2))
        .groupBy(PICKUP_ZONE, clock.hour_of_day(F.col("first")).alias("hour"))
        .agg(F.sum(rides).alias("rides"), F.sum("pairs").alias("pairs"))
    )
    return (
        with_borough(by_zone, zones, PICKUP_ZONE)
        .groupBy("borough", "hour")
        .agg(F.sum(rides).alias("rides"), F.sum("pairs").alias("pairs"))
        .withColumn("saved_share", F.col("pairs") / rides)
    )
