"""Build the nodes and edges of the zone graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.operators.totals import count_trips
from curbline.operators.validation import filter_trips_with_zone_ids
from curbline.schema import DROPOFF_ZONE, PICKUP_ZONE, ROUTE, ZONE_ID
from curbline.workspace import materialize


def count_trips_by_route(trips: DataFrame) -> DataFrame:
    """Compute ``trip_count`` per route, materialized so that iterations do not rescan the trips."""
    return materialize(count_trips(filter_trips_with_zone_ids(trips), *ROUTE), "routes")


def filter_interzone_trips(trips: DataFrame) -> DataFrame:
    """Return trips or routes whose pickup and drop-off zones are non-null and different."""
    return trips.filter(F.col(PICKUP_ZONE) != F.col(DROPOFF_ZONE))


def aggregate_zone_traffic(routes: DataFrame) -> DataFrame:
    """Sum the ``pickups`` and ``dropoffs`` of each zone that appears in a route."""
    count = F.col("trip_count")
    zero = F.lit(0).cast("long")
    endpoints = F.stack(
        F.lit(2), F.col(PICKUP_ZONE), count, zero, F.col(DROPOFF_ZONE), zero, count
    )
    return (
        routes.select(endpoints.alias(ZONE_ID, "pickups", "dropoffs"))
        .groupBy(ZONE_ID)
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    )
