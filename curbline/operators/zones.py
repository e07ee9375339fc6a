"""Views of the zone lookup that handle duplicate IDs and missing or changing labels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.operators.lookup import Lookup
from curbline.schema import DROPOFF_ZONE, PICKUP_ZONE, ZONE_ID, ZONE_TEXTS


def deduplicate_zone_labels(zones: DataFrame, label_col: str = "borough") -> DataFrame:
    """Return one row per zone ID, keeping the maximum label so row order does not matter."""
    return zones.groupBy(ZONE_ID).agg(F.max(label_col).alias(label_col))


def with_borough(
    totals: DataFrame,
    zones: DataFrame,
    zone_col: str,
    output_col: str = "borough",
    how: str = "inner",
) -> DataFrame:
    """Add the borough for the zone ID in ``zone_col`` to pre-aggregated rows.

    Rows with an unknown or unlabeled ID are dropped by an inner join and get null in a left join.
    """
    boroughs = deduplicate_zone_labels(zones).filter(F.isnotnull("borough"))
    return totals.join(
        boroughs.withColumnsRenamed({ZONE_ID: zone_col, "borough": output_col}),
        zone_col,
        how,
    )


def with_trip_boroughs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``pickup_borough`` and ``destination_borough`` without duplicating or dropping trips."""
    boroughs = Lookup.of(deduplicate_zone_labels(zones))
    for zone_col, output_col in (
        (PICKUP_ZONE, "pickup_borough"),
        (DROPOFF_ZONE, "destination_borough"),
    ):
        trips = boroughs.renamed({ZONE_ID: zone_col, "borough": output_col}).join_to(
            trips, [zone_col], "left"
        )
    return trips


def apply_zone_updates(zones: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest update for each zone ID into the lookup and remove retired zones.

    Updates are ordered by ``effective_at``, then ``update_id``; undated updates are ignored. IDs
    without updates are deduplicated by keeping the row that sorts highest.
    """
    versions = zones.unionByName(
        _filter_dated_updates(updates), allowMissingColumns=True
    )
    # Nulls sort lowest in a struct, so any dated update takes precedence over existing lookup rows.
    version_struct = F.struct("effective_at", "update_id", *ZONE_TEXTS, "retired")
    return (
        versions.groupBy(ZONE_ID)
        .agg(F.max(version_struct).alias("winner"))
        .select(ZONE_ID, "winner.*")
        .filter(~F.col("retired").eqNullSafe(True))
        .select(ZONE_ID, *ZONE_TEXTS, "effective_at")
    )


def build_borough_history(zones: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each zone's SCD Type 2 borough history: ``[valid_from, valid_until)``, null if open."""
    changes = _filter_dated_updates(updates).select(
        ZONE_ID,
        F.col("effective_at").alias("valid_from"),
        "update_id",
        F.when(F.col("retired"), None).otherwise(F.col("borough")).alias("borough"),
    )
    window = Window.partitionBy(ZONE_ID).orderBy(
        F.asc_nulls_first("valid_from"), "update_id"
    )
    is_empty_interval = F.col("valid_from") == F.col("valid_until")
    return (
        deduplicate_zone_labels(zones)
        .unionByName(changes, allowMissingColumns=True)
        .withColumn("valid_until", F.lead("valid_from").over(window))
        .filter(~is_empty_interval.eqNullSafe(True))
        .select(ZONE_ID, "borough", "valid_from", "valid_until")
    )


def _filter_dated_updates(updates: DataFrame) -> DataFrame:
    return updates.filter(F.isnotnull("effective_at"))
