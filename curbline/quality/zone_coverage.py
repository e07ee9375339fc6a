"""Check how well the zone lookup covers the zone ids in the trip data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.operators.zones import apply_zone_updates, deduplicate_zone_labels
from curbline.schema import DROPOFF_ZONE, FILE_MONTH, PICKUP_ZONE, ZONE_ID


def _explode_trip_endpoints() -> Column:
    """Unpivot each trip into a pickup row and a dropoff row, each with ``side`` and a zone id."""
    endpoints = [
        F.lit("pickup"),
        F.col(PICKUP_ZONE),
        F.lit("dropoff"),
        F.col(DROPOFF_ZONE),
    ]
    return F.stack(F.lit(2), *endpoints).alias("side", ZONE_ID)


def summarize_lookup_usage(zones: DataFrame, trips: DataFrame) -> DataFrame:
    """Return one borough per zone id, with counts of lookup rows, distinct labels and trips."""
    zone_summary = zones.groupBy(ZONE_ID).agg(
        F.max("borough").alias("borough"),
        F.count("*").alias("lookup_rows"),
        F.count_distinct("borough").alias("label_count"),
    )
    return _with_trip_counts(zone_summary, trips)


def measure_zone_update_impact(
    zones: DataFrame, updates: DataFrame, trips: DataFrame
) -> DataFrame:
    """Find zone ids whose borough is changed by the updates and count the affected trips.

    A null borough means the id is unknown, unlabelled or retired.
    """
    old_zones = deduplicate_zone_labels(zones).withColumnRenamed(
        "borough", "old_borough"
    )
    new_zones = apply_zone_updates(zones, updates).select(
        ZONE_ID, F.col("borough").alias("new_borough")
    )
    changed_zones = old_zones.join(new_zones, ZONE_ID, "full").filter(
        ~F.equal_null("old_borough", "new_borough")
    )
    return _with_trip_counts(changed_zones, trips)


def _with_trip_counts(zones: DataFrame, trips: DataFrame) -> DataFrame:
    trip_counts = (
        trips.select(_explode_trip_endpoints())
        .groupBy(ZONE_ID)
        .agg(
            F.count_if(F.col("side") == "pickup").alias("pickups"),
            F.count_if(F.col("side") == "dropoff").alias("dropoffs"),
        )
    )
    return zones.join(trip_counts, ZONE_ID, "left").fillna(0, ["pickups", "dropoffs"])


def find_unmatched_zone_ids(zones: DataFrame, trips: DataFrame) -> DataFrame:
    """Find trip zone ids missing from the lookup, including null, and count the trips for each."""
    total_trips = trips.agg(F.count("*")).scalar()
    return (
        trips.select(FILE_MONTH, _explode_trip_endpoints())
        .groupBy("side", ZONE_ID)
        .agg(
            F.count("*").alias("trip_count"),
            F.min(FILE_MONTH).alias("first_file"),
            F.max(FILE_MONTH).alias("last_file"),
        )
        .join(zones, ZONE_ID, "left_anti")
        .withColumn("trip_share", F.col("trip_count") / total_trips)
        .select("side", ZONE_ID, "trip_count", "trip_share", "first_file", "last_file")
    )
