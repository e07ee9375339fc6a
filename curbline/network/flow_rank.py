"""Weighted PageRank: the long-run location distribution of a taxi taking consecutive trips."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.network.iteration import GraphLoop
from curbline.network.routes import aggregate_zone_traffic
from curbline.schema import DROPOFF_ZONE, PICKUP_ZONE, ZONE_ID
from curbline.workspace import checkpoint, materialize

_STEPS_PER_CHECK = 10


def rank_zones(
    routes: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Return each zone's traffic and PageRank ``score``, its stationary probability.

    The random walk follows an outgoing trip with probability ``damping``. Otherwise, and always
    from a zone without pickups, it teleports to a random zone. Iteration stops when the L1 change
    in the distribution over one step is below ``tolerance``.
    """
    zones = checkpoint(aggregate_zone_traffic(routes))
    transitions = materialize(_build_transition_matrix(routes, zones, damping), "walk")

    # The L1 change shrinks by at least the damping factor per step, which bounds the step count.
    steps_needed = math.ceil(math.log(tolerance / 2, damping))
    loop = GraphLoop(
        transitions.count(), _STEPS_PER_CHECK, steps_needed + _STEPS_PER_CHECK
    )
    transitions_by_source = loop.partition(transitions, "source")

    # The walk starts at the hub. ``earlier`` lags one step, so the convergence check needs no join.
    initial_ranks = transitions.filter(F.isnull("source")).select(
        F.col("target").alias(ZONE_ID),
        F.col("probability").alias("mass"),
        F.isnull("target").cast("double").alias("earlier"),
    )
    join_cond = F.col(ZONE_ID).eqNullSafe(F.col("source"))
    target = F.col("target").alias(ZONE_ID)
    inflow_aggs = [
        F.sum(F.col(name) * F.col("probability")).alias(name)
        for name in ("mass", "earlier")
    ]

    def update_ranks(ranks: DataFrame, _step_index: int) -> DataFrame:
        return (
            ranks.join(transitions_by_source, join_cond)
            .groupBy(target)
            .agg(*inflow_aggs)
        )

    def has_converged(ranks: DataFrame) -> bool:
        return (
            ranks.agg(F.sum(F.abs(F.col("mass") - F.col("earlier")))).first()[0]
            < tolerance
        )

    ranks = loop.run(initial_ranks, ZONE_ID, update_ranks, has_converged)
    total_zone_mass = ranks.filter(F.isnotnull(ZONE_ID)).agg(F.sum("mass")).scalar()
    score = (F.col("mass") / total_zone_mass).alias("score")
    return zones.join(ranks, ZONE_ID).select(*zones.columns, score)


def _build_transition_matrix(
    routes: DataFrame, zones: DataFrame, damping: float
) -> DataFrame:
    """Build the transition probabilities, routing teleports through a virtual hub with a null id.

    The hub replaces all-pairs teleport edges with two edges per zone, so each step is one join and
    one sum with no global aggregation. The relative scores of the zones are unchanged.
    """
    hub = F.lit(None).cast("long")
    zone = F.col(ZONE_ID)
    zone_count = zones.agg(F.count("*")).scalar()
    trip_edges = routes.join(zones, F.col(PICKUP_ZONE) == zone).select(
        PICKUP_ZONE, DROPOFF_ZONE, damping * F.col("trip_count") / F.col("pickups")
    )
    to_hub = zones.select(
        zone, hub, F.when(F.col("pickups") > 0, 1 - damping).otherwise(1.0)
    )
    from_hub = zones.select(hub, zone, damping / zone_count)
    # The self-loop prevents oscillation between the hub and dangling nodes (zones with no pickups).
    self_loop = routes.sparkSession.range(0, 1, numPartitions=1).select(
        hub, hub, F.lit(1 - damping)
    )
    transitions = trip_edges.union(to_hub).union(from_hub).union(self_loop)
    return transitions.toDF("source", "target", "probability")
