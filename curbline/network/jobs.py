"""Network analysis jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from curbline.network.balancing import balance_routes
from curbline.network.catchments import find_catchments
from curbline.network.communities import find_communities
from curbline.network.flow_rank import rank_zones
from curbline.network.paths import find_fastest_paths, build_direct_legs
from curbline.network.routes import (
    filter_interzone_trips,
    count_trips_by_route,
    aggregate_zone_traffic,
)
from curbline.sources.tables import read_trips, table_path
from curbline.sources.trip_files import read_declared_trips


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank, weighting each route by its trip count."""
    return rank_zones(count_trips_by_route(read_trips(spark, data_dir)))


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zone-to-zone travel-time matrix, including pairs without direct trips."""
    return find_fastest_paths(build_direct_legs(read_trips(spark, data_dir)))


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into catchment areas by linking each zone to its most frequent destination."""
    return find_catchments(
        count_trips_by_route(filter_interzone_trips(read_trips(spark, data_dir)))
    )


def balance_route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the historical route matrix to the pickup and drop-off totals of the latest files."""
    recent_trips = read_declared_trips(spark, table_path(data_dir, "trips_recent"))
    targets = aggregate_zone_traffic(count_trips_by_route(recent_trips))
    return balance_routes(count_trips_by_route(read_trips(spark, data_dir)), targets)


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of zones that are densely connected by trips."""
    return find_communities(count_trips_by_route(read_trips(spark, data_dir)))
