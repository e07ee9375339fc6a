"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Edges are stored as (``high``, ``low``) node pairs. Both steps compute minima with partial
aggregation and join them back from a materialized table, so no task holds a full adjacency list and
Spark can split the skewed partitions of high-degree nodes. Each step is materialized to shared
storage to truncate the lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.workspace import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in edges (``a``, ``b``) to its ``component``, the minimum reachable node.

    Component roots are omitted from the result. Self-loops, duplicate edges and edges with a null
    endpoint are ignored. The algorithm iterates until every component is a star, which provably
    takes O(log^2 n) iterations, so no iteration limit is needed.
    """
    pairs = pairs.filter(F.col("a") != F.col("b"))
    edges = pairs.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(nodes := _summarize_neighbours(edges)):
        edges = _small_star(_large_star(edges, nodes))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _summarize_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour (``least``) and ``degree`` of nodes with a smaller neighbour."""
    both_directions = F.array(
        F.struct(F.col("high").alias("node"), F.col("low").alias("neighbour")),
        F.struct(F.col("low").alias("node"), F.col("high").alias("neighbour")),
    )
    nodes = edges.select(F.inline(both_directions)).groupBy("node")
    nodes = nodes.agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
    return materialize(nodes.filter(F.col("least") < F.col("node")), "least-neighbours")


def _is_star_forest(nodes: DataFrame) -> bool:
    return nodes.filter(F.col("degree") > 1).isEmpty()


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = edges.join(nodes, F.col("low") == F.col("node"), "left")
    return materialize(
        joined.select("high", F.coalesce("least", "low").alias("low")), "edges"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    minima = materialize(
        edges.groupBy("high").agg(F.min("low").alias("least")), "least-neighbours"
    )
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    rewired = edges.join(minima, "high").select(
        new_high.alias("high"), F.col("least").alias("low")
    )
    return materialize(rewired.distinct(), "edges")
