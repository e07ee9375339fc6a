"""Catchment areas: connected components of the graph linking each zone to its main destination."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.schema import DROPOFF_ZONE, PICKUP_ZONE, ZONE_ID
from curbline.workspace import checkpoint


def find_catchments(routes: DataFrame) -> DataFrame:
    """Return each zone's main destination, catchment id (smallest zone id) and catchment size."""
    zones = _find_component_roots(checkpoint(_main_destinations(routes)))
    catchments = zones.groupBy("anchor").agg(
        F.min(ZONE_ID).alias("catchment_id"), F.count("*").alias("catchment_size")
    )
    return zones.join(catchments, "anchor").drop("anchor")


def _main_destinations(routes: DataFrame) -> DataFrame:
    """Return each zone's most frequent destination, or null if none. Break ties by smallest id."""
    dropoff_zones = routes.select(DROPOFF_ZONE, F.lit(0)).toDF(
        PICKUP_ZONE, "trip_count"
    )
    main_destination = F.min_by(
        DROPOFF_ZONE, F.struct(-F.col("trip_count"), DROPOFF_ZONE)
    )
    return (
        routes.unionByName(dropoff_zones, allowMissingColumns=True)
        .groupBy(F.col(PICKUP_ZONE).alias(ZONE_ID))
        .agg(main_destination.alias("main_destination"))
    )


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Label each zone with its component's root zone, ``anchor``, using pointer jumping.

    Each zone has one outgoing edge, so all paths in a component reach the same cycle. Every
    iteration doubles the hops to the ``ahead`` pointer and tracks the minimum id along the path in
    ``least``. The minimum id beyond the pointer converges to the cycle's minimum in O(log n)
    iterations, where n is the longest path length.
    """
    successor = F.coalesce("main_destination", ZONE_ID)
    zones = edges.withColumns({"ahead": successor, "least": F.col(ZONE_ID)})
    while True:
        pointers = zones.select(ZONE_ID, "ahead", "least").toDF(
            "ahead", "further", "anchor"
        )
        zones = checkpoint(
            zones.drop("anchor")
            .join(pointers, "ahead")
            .withColumns(
                {"ahead": F.col("further"), "least": F.least("least", "anchor")}
            )
            .drop("further")
        )
        roots = zones.select(ZONE_ID, "anchor").toDF(
            "main_destination", "linked_anchor"
        )
        edge_roots = zones.join(roots, "main_destination")
        if edge_roots.filter(F.col("anchor") != F.col("linked_anchor")).isEmpty():
            return zones.select(ZONE_ID, "main_destination", "anchor")
