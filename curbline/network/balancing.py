"""Iterative proportional fitting of a route matrix to new totals per zone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.network.iteration import GraphLoop
from curbline.schema import DROPOFF_ZONE, PICKUP_ZONE, ROUTE, ZONE_ID

_SCALINGS_PER_PLAN = 10
_TARGETS = {PICKUP_ZONE: "pickups", DROPOFF_ZONE: "dropoffs"}


def balance_routes(
    routes: DataFrame, targets: DataFrame, iterations: int = 20
) -> DataFrame:
    """Scale route counts toward each zone's target ``pickups`` and ``dropoffs``.

    Each iteration scales by origin and then by destination, so destination totals match exactly.
    Routes are dropped unless both endpoints have a positive target. Each window partition holds
    one zone's routes, so its size is bounded by the number of zones.
    """
    matrix = routes.withColumnRenamed("trip_count", "base_count")
    for zone, target in _TARGETS.items():
        zone_targets = targets.filter(F.col(target) > 0).select(
            F.col(ZONE_ID).alias(zone), target
        )
        matrix = matrix.join(zone_targets, zone)
    matrix = matrix.withColumn("balanced_trips", F.col("base_count").cast("double"))

    scaling_exprs = [
        _scale_to_target(zone, target) for zone, target in _TARGETS.items()
    ]

    def scale(matrix: DataFrame, step_index: int) -> DataFrame:
        return matrix.withColumn("balanced_trips", scaling_exprs[step_index % 2])

    loop = GraphLoop(routes.count(), _SCALINGS_PER_PLAN, max_steps=2 * iterations)
    return loop.run(matrix, PICKUP_ZONE, scale).select(
        *ROUTE, "base_count", "balanced_trips"
    )


def _scale_to_target(zone_column: str, target_column: str) -> Column:
    value = F.col("balanced_trips")
    return (
        value
        * F.col(target_column)
        / F.sum(value).over(Window.partitionBy(zone_column))
    )
