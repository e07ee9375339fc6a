"""Demand, speed and tip reports computed from trip totals.

Rates divide trip counts by the whole days or years between the overall first and last pickup and
are truncated to integers, so one outlier date affects every rate. A zero span gives a null rate.
Trips are not filtered by value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions import clock
from curbline.functions.trips import (
    all_present,
    duration_seconds,
    pickup_hour,
    pickup_month,
    pickup_month_number,
    speed,
)
from curbline.operators.totals import (
    average_speed,
    average_tip,
    merge_totals,
    trips_per_day,
    trips_per_year,
)
from curbline.operators.zones import deduplicate_zone_labels
from curbline.schema import (
    DISTANCE,
    DROPOFF_TIME,
    DROPOFF_ZONE,
    DURATION,
    FILE_MONTH,
    PICKUP_TIME,
    PICKUP_ZONE,
    ZONE_ID,
)


def build_hourly_report(hourly_totals: DataFrame) -> DataFrame:
    """Return total trips, trips per day and average speed for each pickup hour."""
    return hourly_totals.select("hour", "trip_count", trips_per_day(), average_speed())


def build_monthly_demand_report(monthly_totals: DataFrame) -> DataFrame:
    """Return trips per year for each calendar month, with the month's name and number."""
    month_name = clock.month_name(F.col("month_number")).alias("month")
    return monthly_totals.select(month_name, "month_number", trips_per_year())


def build_borough_demand_report(
    pickup_zone_totals: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return trips per day by pickup borough. A trip counts once per matching lookup row."""
    labels = zones.select(
        F.col(ZONE_ID).alias(PICKUP_ZONE), "borough", F.lit(True).alias("known")
    )
    # Trips from unmatched zones count toward the time span, so drop them after computing the rate.
    borough_totals = merge_totals(
        pickup_zone_totals.join(labels, PICKUP_ZONE, "left"), "borough", "known"
    )
    return (
        borough_totals.select("borough", "known", trips_per_day())
        .filter("known")
        .drop("known")
    )


def build_borough_tips_report(
    dropoff_zone_totals: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return the mean tip by destination borough. A trip counts once per matching lookup row."""
    labels = zones.select(
        F.col(ZONE_ID).alias(DROPOFF_ZONE),
        F.col("borough").alias("destination_borough"),
    )
    borough_totals = merge_totals(
        dropoff_zone_totals.join(labels, DROPOFF_ZONE), "destination_borough"
    )
    return borough_totals.select("destination_borough", average_tip())


def build_zone_speed_report(zone_hour_totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trip count and average speed by pickup zone and hour, with the zone name if known."""
    zone_names = deduplicate_zone_labels(zones, "zone_name").select(
        F.col(ZONE_ID).alias(PICKUP_ZONE),
        F.nullif("zone_name", F.lit("")).alias("zone_name"),
    )
    enriched_df = zone_hour_totals.join(zone_names, PICKUP_ZONE, "left")
    return enriched_df.select(
        PICKUP_ZONE, "hour", "zone_name", "trip_count", average_speed()
    )


def compute_observation_spans(trips: DataFrame) -> DataFrame:
    """Compute the time span used as the rate denominator, for ``all`` and ``in_month`` trips.

    The ``in_month`` scope excludes pickups outside their source file's month, which shows how much
    outlier dates inflate the ``all`` span.
    """
    scopes = {"all": F.lit(True), "in_month": pickup_month() == F.col(FILE_MONTH)}
    scope_stats = []
    for scope, is_in_scope in scopes.items():
        pickup_time = F.when(is_in_scope, F.col(PICKUP_TIME))
        scope_stats.append(
            F.struct(
                F.lit(scope).alias("scope"),
                F.count(pickup_time).alias("trip_count"),
                F.min(pickup_time).alias("first_pickup"),
                F.max(pickup_time).alias("last_pickup"),
            )
        )
    pickup_range = F.col("first_pickup"), F.col("last_pickup")
    return (
        trips.agg(F.array(*scope_stats).alias("scopes"))
        .select(F.inline("scopes"))
        .withColumn("span_days", clock.days_between(*pickup_range))
        .withColumn("span_years", clock.years_between(*pickup_range))
    )


def extract_time_features(trips: DataFrame) -> DataFrame:
    """Return the hour, month, duration and speed of each trip that has both timestamps."""
    seconds = duration_seconds()
    month = pickup_month_number()
    return trips.filter(all_present(PICKUP_TIME, DROPOFF_TIME)).select(
        PICKUP_TIME,
        DROPOFF_TIME,
        DISTANCE,
        pickup_hour().alias("pickup_hour"),
        month,
        clock.month_name(month).alias("month_name"),
        seconds.alias(DURATION),
        (seconds / clock.SECONDS_PER_HOUR).alias("duration_hours"),
        speed(F.col(DISTANCE), seconds).alias("speed"),
    )
