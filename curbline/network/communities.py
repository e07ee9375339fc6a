"""Detect communities: groups of zones with more trips between them than their sizes predict.

Uses the Louvain method (Blondel et al., 2008) with synchronous updates. Nodes move to the
neighbouring community with the highest modularity gain. On convergence, each community is
contracted to one node and the process repeats. Each step joins and aggregates the edges.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.network.iteration import GraphLoop
from curbline.network.routes import filter_interzone_trips, aggregate_zone_traffic
from curbline.schema import DROPOFF_ZONE, PICKUP_ZONE, ZONE_ID
from curbline.workspace import materialize

# Move only a subset of nodes per sweep, or neighbours could swap communities indefinitely.
_MOVABLE_NODE_PERCENT = 75
# Safety limit: graphs converge in tens of sweeps, and exceeding this raises an error.
_MAX_SWEEPS = 1000
_SWEEPS_PER_CHECK = 4


def find_communities(
    routes: DataFrame, resolution: float = 1.0, min_gain: float = 1e-3
) -> DataFrame:
    """Return one row per zone with its community, identified by its smallest zone id.

    ``inside_share`` is the share of the community's pickups and drop-offs from internal trips. A
    higher ``resolution`` gives smaller communities. Nodes stop moving when the total remaining
    modularity gain is at most ``min_gain``. Intra-zone trips do not affect the assignment.
    """
    assignments = _run_louvain(
        _to_undirected_edges(filter_interzone_trips(routes)), resolution, min_gain
    )
    zones = materialize(
        aggregate_zone_traffic(routes)
        .join(assignments, ZONE_ID, "left")
        .withColumn("community", F.coalesce("community", ZONE_ID)),
        "communities",
    )
    communities = zones.groupBy("community").agg(
        F.min(ZONE_ID).alias("community_id"),
        F.count("*").alias("community_size"),
        F.sum(F.col("pickups") + F.col("dropoffs")).alias("trip_ends"),
    )
    edges = _contract_graph(
        _to_undirected_edges(routes),
        zones.select(F.col(ZONE_ID).alias("node"), "community"),
    )
    internal_weights = (
        edges.filter(_is_self_loop())
        .groupBy("node")
        .agg(F.sum("weight").alias("weight"))
    )
    return (
        zones.join(communities, "community")
        .join(internal_weights, F.col("community") == F.col("node"), "left")
        .select(
            ZONE_ID,
            "community_id",
            "community_size",
            "pickups",
            "dropoffs",
            (F.zeroifnull("weight") / F.col("trip_ends")).alias("inside_share"),
        )
    )


def _is_self_loop() -> Column:
    return F.col("node") == F.col("neighbour")


def _to_undirected_edges(routes: DataFrame) -> DataFrame:
    """Convert each route to a (``node``, ``neighbour``, ``weight``) edge in each direction."""
    forward_edges = routes.select(PICKUP_ZONE, DROPOFF_ZONE, "trip_count")
    reverse_edges = routes.select(DROPOFF_ZONE, PICKUP_ZONE, "trip_count")
    return forward_edges.union(reverse_edges).toDF("node", "neighbour", "weight")


def _run_louvain(edges: DataFrame, resolution: float, min_gain: float) -> DataFrame:
    """Assign a ``community`` to each zone with an edge, merging while modularity improves."""
    zones = edges.select(F.col("node").alias(ZONE_ID), "node").distinct()
    prev_node_count = None
    while True:
        graph = materialize(_with_degrees(edges), "community-graph")
        edge_count, node_count, total_weight, max_norm_weight = graph.agg(
            F.count("*"),
            F.count_if(_is_self_loop()),
            F.sum("weight"),
            F.max(
                F.when(
                    ~_is_self_loop(),
                    F.col("weight") / F.col("degree") / F.col("other_degree"),
                )
            ),
        ).first()
        if (
            node_count == prev_node_count
            or (max_norm_weight or 0) * (total_weight or 0) <= resolution
        ):
            break
        loop = GraphLoop(edge_count, _SWEEPS_PER_CHECK, _MAX_SWEEPS)
        nodes = _run_local_moving(
            graph, loop, resolution / total_weight, min_gain * total_weight / 2
        )
        zones = zones.join(nodes, "node").select(
            ZONE_ID, F.col("community").alias("node")
        )
        edges = _contract_graph(graph, nodes)
        prev_node_count = node_count
    return zones.withColumnRenamed("node", "community")


def _contract_graph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their communities."""
    return (
        edges.join(nodes, "node")
        .join(nodes.toDF("neighbour", "other"), "neighbour")
        .select(
            F.col("community").alias("node"),
            F.col("other").alias("neighbour"),
            "weight",
        )
    )


def _with_degrees(edges: DataFrame) -> DataFrame:
    """Add a self-loop per node, merge parallel edges and add both endpoints' weighted degrees."""
    self_loops = edges.select("node", "node", F.lit(0))
    return (
        edges.union(self_loops)
        .groupBy("node", "neighbour")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("degree", F.sum("weight").over(Window.partitionBy("node")))
        .withColumn(
            "other_degree", F.sum("weight").over(Window.partitionBy("neighbour"))
        )
    )


def _run_local_moving(
    graph: DataFrame, loop: GraphLoop, null_model_scale: float, min_gain: float
) -> DataFrame:
    """Start each ``node`` in its own ``community`` and move nodes while modularity improves.

    In each sweep, a node sends its community to its neighbours and, via its self-loop, to itself.
    A candidate community's score is the node's edge weight to it minus the weight expected under
    the null model.
    """
    edges_by_neighbour = loop.partition(graph, "neighbour")
    is_self_loop = _is_self_loop()
    is_current = F.col("is_home")
    volume = F.sum("degree").over(Window.partitionBy("community")).alias("volume")
    candidate_aggs = [
        F.sum(F.when(~is_self_loop, F.col("weight"))).alias("tie"),
        F.max(is_self_loop).alias("is_home"),
    ]
    volume_without_node = F.col("volume") - F.when(
        is_current, F.col("degree")
    ).otherwise(0)
    score = (
        F.zeroifnull("tie") - null_model_scale * F.col("degree") * volume_without_node
    )
    best_move_aggs = [
        F.max(F.when(is_current, F.col("community"))).alias("home"),
        F.min_by("community", F.struct(-score, "community")).alias("best"),
        (F.max(score) - F.max(F.when(is_current, score))).alias("gain"),
    ]

    def sweep(nodes: DataFrame, step_index: int) -> DataFrame:
        can_move = (
            F.pmod(F.xxhash64("node", F.lit(step_index)), F.lit(100))
            < _MOVABLE_NODE_PERCENT
        )
        community = F.when(can_move & (F.col("gain") > 0), F.col("best")).otherwise(
            F.col("home")
        )
        return (
            nodes.select(F.col("node").alias("neighbour"), "community", volume)
            .join(edges_by_neighbour, "neighbour")
            .groupBy("node", "degree", "community", "volume")
            .agg(*candidate_aggs)
            .groupBy("node", "degree")
            .agg(*best_move_aggs)
            .select("node", "degree", community.alias("community"), "gain")
        )

    def has_converged(nodes: DataFrame) -> bool:
        return nodes.agg(F.sum("gain")).first()[0] <= min_gain

    singletons = graph.filter(is_self_loop).select(
        "node", "degree", F.col("node").alias("community")
    )
    return loop.run(singletons, "community", sweep, has_converged).select(
        "node", "community"
    )
