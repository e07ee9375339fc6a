"""All-pairs shortest travel times between zones over observed taxi routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.network.routes import filter_interzone_trips
from curbline.operators.percentiles import exact_percentiles
from curbline.operators.validation import filter_plausible_trips
from curbline.schema import DURATION, ROUTE
from curbline.workspace import checkpoint, materialize

# Path cost packs seconds into the high bits and the leg count into the low bits. Costs stay
# additive, and the minimum is the fastest path, with ties broken by fewest legs.
_LEG_BITS = 24
_ENDPOINT_COLUMNS = ["from_zone", "to_zone"]


def build_direct_legs(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the median duration, ``direct_seconds``, per route with enough plausible trips."""
    plausible_trips = filter_plausible_trips(filter_interzone_trips(trips))
    medians = exact_percentiles(
        plausible_trips, ROUTE, DURATION, {"direct_seconds": 50}
    )
    legs = medians.filter(F.col("row_count") >= min_trips).drop("row_count")
    return legs.withColumnsRenamed(dict(zip(ROUTE, _ENDPOINT_COLUMNS)))


def find_fastest_paths(legs: DataFrame) -> DataFrame:
    """Find the fastest path between every reachable pair of zones.

    Runs Bellman-Ford from all zones at once. Each iteration adds one leg to only those paths that
    improved in the previous iteration, and the search stops when no path improves.
    """
    leg_cost = F.shiftleft("direct_seconds", _LEG_BITS) + 1
    legs = materialize(
        legs.select(*_ENDPOINT_COLUMNS, "direct_seconds", leg_cost.alias("cost")),
        "legs",
    )
    paths = legs.select(*_ENDPOINT_COLUMNS, "cost", F.lit(True).alias("improved"))
    while not paths.filter("improved").isEmpty():
        paths = checkpoint(_relax_paths(paths, legs))
    return paths.join(legs.drop("cost"), _ENDPOINT_COLUMNS, "left").select(
        *_ENDPOINT_COLUMNS,
        F.shiftright("cost", _LEG_BITS).alias("path_seconds"),
        (F.col("cost") % 2**_LEG_BITS).cast("int").alias("legs"),
        "direct_seconds",
    )


def _relax_paths(paths: DataFrame, legs: DataFrame) -> DataFrame:
    next_legs = legs.select(*_ENDPOINT_COLUMNS, "cost").toDF(
        "to_zone", "next_zone", "leg_cost"
    )
    extended_paths = (
        paths.filter("improved")
        .join(next_legs, "to_zone")
        .filter(F.col("next_zone") != F.col("from_zone"))
        .select(
            "from_zone", "next_zone", F.col("cost") + F.col("leg_cost"), F.lit(None)
        )
    )
    best_cost = F.min("cost")
    prev_cost = F.min("known_cost")
    return (
        paths.select(*_ENDPOINT_COLUMNS, "cost", F.col("cost").alias("known_cost"))
        .union(extended_paths)
        .groupBy(*_ENDPOINT_COLUMNS)
        .agg(
            best_cost.alias("cost"),
            (~best_cost.eqNullSafe(prev_cost)).alias("improved"),
        )
    )
