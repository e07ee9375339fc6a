"""Trip volume, duration and fares by route (an ordered pair of pickup and drop-off zones)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.clock import month_start
from curbline.functions.numeric import is_finite
from curbline.functions.trips import all_present, pickup_date, pickup_year
from curbline.operators.lookup import Lookup
from curbline.operators.percentiles import exact_percentiles
from curbline.operators.totals import count_trips
from curbline.operators.validation import (
    filter_plausible_trips,
    filter_trips_with_zone_ids,
)
from curbline.operators.zones import with_borough
from curbline.schema import DURATION, FARE, PICKUP_TIME, PICKUP_ZONE, ROUTE
from curbline.workspace import checkpoint

# Sketches of 2**14 entries are exact up to that many routes, with a standard error of 0.8% beyond.
_SKETCH_LOG_ENTRIES = 14
_FARE_BANDS_PER_DOUBLING = 32


def busiest_routes(trips: DataFrame, zones: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` routes per pickup borough and year, breaking ties by lowest zone ids."""
    valid_trips = filter_trips_with_zone_ids(trips).filter(F.isnotnull(PICKUP_TIME))
    counts = count_trips(valid_trips, pickup_year(), *ROUTE)
    window = Window.partitionBy("borough", "pickup_year").orderBy(
        F.desc("trip_count"), *ROUTE
    )
    return (
        with_borough(counts, zones, PICKUP_ZONE)
        .withColumn("route_rank", F.row_number().over(window))
        .filter(F.col("route_rank") <= top_n)
        .select("borough", "pickup_year", "route_rank", *ROUTE, "trip_count")
    )


def duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact p50, p90 and p95 durations of plausible trips for each route."""
    percentiles = {"p50_seconds": 50, "p90_seconds": 90, "p95_seconds": 95}
    return (
        exact_percentiles(
            filter_plausible_trips(filter_trips_with_zone_ids(trips)),
            ROUTE,
            DURATION,
            percentiles,
        )
        .withColumnRenamed("row_count", "trip_count")
        .withColumn("delay_ratio", F.col("p95_seconds") / F.col("p50_seconds"))
    )


def fare_outliers(
    trips: DataFrame, min_trips: int = 20, factor: float = 2.0
) -> DataFrame:
    """Return trips whose fare is more than ``factor`` times above or below the route median.

    Routes with fewer than ``min_trips`` positive fares are skipped.
    """
    fare, median = F.col(FARE), F.col("median_fare")
    valid_trips = filter_trips_with_zone_ids(trips).filter((fare > 0) & is_finite(fare))
    band = F.floor(F.log2(fare) * _FARE_BANDS_PER_DOUBLING)
    medians = exact_percentiles(valid_trips, ROUTE, FARE, {"median_fare": 50}, band)
    median_lookup = Lookup.of(
        medians.filter(F.col("row_count") >= min_trips).drop("row_count")
    )
    outlier_label = F.when(fare > median * factor, "high").when(
        fare < median / factor, "low"
    )
    return (
        median_lookup.join_to(valid_trips, ROUTE)
        .select(PICKUP_TIME, *ROUTE, fare, median, outlier_label.alias("verdict"))
        .filter(F.isnotnull("verdict"))
    )


def distinct_routes(trips: DataFrame) -> DataFrame:
    """Estimate the number of distinct routes per day, per month and overall.

    One theta sketch is built per day, then unioned for longer periods. A union retains the
    smallest hashes, so the estimate is unaffected by row order or duplicates.
    """
    daily_sketches = (
        trips.filter(all_present(PICKUP_TIME, *ROUTE))
        .groupBy(pickup_date())
        .agg(
            F.count("*").alias("trip_count"),
            F.theta_sketch_agg(F.xxhash64(*ROUTE), _SKETCH_LOG_ENTRIES).alias("sketch"),
        )
    )
    day = F.col("pickup_date")
    periods = [
        F.lit("day"),
        day,
        F.lit("month"),
        month_start(day),
        F.lit("all"),
        F.lit(None),
    ]
    route_count = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", _SKETCH_LOG_ENTRIES)
    )
    return (
        daily_sketches.select(
            "*", F.stack(F.lit(3), *periods).alias("grain", "period_start")
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("trip_count").alias("trip_count"), route_count.alias("approx_routes")
        )
    )


def frequent_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all trips.

    ``approx_count`` is exact. An estimate would suffice, but counting with map-side aggregation
    also takes a single pass and needs no second pass to find the candidates.
    """
    counts = checkpoint(count_trips(filter_trips_with_zone_ids(trips), *ROUTE))
    total = counts.agg(F.sum("trip_count")).scalar()
    return counts.select(
        *ROUTE, F.col("trip_count").alias("approx_count"), total.alias("total_trips")
    ).filter(F.col("approx_count") / F.col("total_trips") >= min_share)
