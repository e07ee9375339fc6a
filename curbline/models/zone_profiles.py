"""Cluster zones by hourly pickup distribution, e.g. into commuter, office and nightlife zones."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.concurrency import map_concurrently
from curbline.functions import clock
from curbline.functions.trips import all_present, pickup_hour
from curbline.operators.totals import count_trips
from curbline.schema import PICKUP_TIME, PICKUP_ZONE
from curbline.workspace import checkpoint

MIN_PICKUPS = 24

_RESTARTS = 4
_MAX_SEEDS = 64
_MAX_ITERATIONS = 1000


def hourly_profiles(trips: DataFrame) -> DataFrame:
    """Compute a ``profile`` of 24 hourly pickup shares for each zone with enough pickups."""
    pickups = trips.filter(all_present(PICKUP_TIME, PICKUP_ZONE))
    counts_by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "trip_count")))
    shares = F.transform(
        clock.hours_of_day(),
        lambda hour: F.zeroifnull(F.try_element_at("by_hour", hour))
        / F.col("trip_count"),
    )
    return (
        count_trips(pickups, PICKUP_ZONE, pickup_hour())
        .groupBy(PICKUP_ZONE)
        .agg(counts_by_hour.alias("by_hour"), F.sum("trip_count").alias("trip_count"))
        .filter(F.col("trip_count") >= MIN_PICKUPS)
        .select(PICKUP_ZONE, "trip_count", shares.alias("profile"))
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign zones to non-empty k-means clusters, capping k at the number of distinct profiles.

    ``cluster_id`` is the smallest zone id in the cluster. ``centre_distance`` is the Euclidean
    distance to the centroid, so lower values indicate more typical zones.
    """
    profiles = checkpoint(profiles.withColumn("features", array_to_vector("profile")))
    num_clusters = min(num_clusters, profiles.select("profile").distinct().count())
    if num_clusters < 2:
        assignments = profiles.withColumns(
            {"cluster": F.lit(0), "centre_distance": F.lit(0.0)}
        )
    else:
        model = _fit_best_kmeans(profiles, num_clusters)
        centroid = F.get(F.array(*map(F.lit, model.clusterCenters())), F.col("cluster"))
        diffs = F.zip_with("profile", centroid, lambda share, mean: share - mean)
        squared_dist = F.aggregate(
            diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff
        )
        assignments = model.transform(profiles).withColumn(
            "centre_distance", F.sqrt(squared_dist)
        )
    cluster_ids = assignments.groupBy("cluster").agg(
        F.min(PICKUP_ZONE).alias("cluster_id")
    )
    return assignments.join(cluster_ids, "cluster").select(
        PICKUP_ZONE, "trip_count", "cluster_id", "centre_distance"
    )


def _fit_best_kmeans(profiles: DataFrame, num_clusters: int) -> KMeansModel:
    """Try several seeds and return the lowest-cost converged model with no empty clusters."""

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(k=num_clusters, seed=seed, tol=1e-9, maxIter=_MAX_ITERATIONS)
        return kmeans.setPredictionCol("cluster").fit(profiles)

    def is_valid(model: KMeansModel) -> bool:
        non_empty_count = sum(size > 0 for size in model.summary.clusterSizes)
        return (
            non_empty_count == num_clusters and model.summary.numIter < _MAX_ITERATIONS
        )

    for first_seed in range(0, _MAX_SEEDS, _RESTARTS):
        seeds = range(first_seed, first_seed + _RESTARTS)
        models = map_concurrently(profiles.sparkSession, fit, seeds)
        for model in sorted(models, key=lambda model: model.summary.trainingCost):
            if is_valid(model):
                return model
    raise RuntimeError(f"k-means found no settled split into {num_clusters} clusters")
