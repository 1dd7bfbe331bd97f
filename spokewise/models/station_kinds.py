"""Cluster stations into types, such as commuter or leisure, by k-means on hourly usage profiles."""

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from spokewise.errors import ConvergenceError
from spokewise.functions.clock import NUM_HOUR_SLOTS, hour_slot
from spokewise.sources.workspace import materialize, materialize_and_measure

_STATIONS_PER_PARTITION = 100_000
_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class StationClusters:
    """Each station's ``cluster_id`` and ``distance``, and each cluster's ``mean_profile``."""

    stations: DataFrame
    clusters: DataFrame


def build_usage_profiles(rides: DataFrame, min_rides: int = 50) -> DataFrame:
    """Compute each station's ride distribution by start hour: 24 weekday, then 24 weekend slots."""
    total = col("total_rides")
    shares = transform(
        sequence(lit(0), lit(NUM_HOUR_SLOTS - 1)),
        lambda slot: zeroifnull(try_element_at("by_slot", slot)) / total,
    )
    return (
        rides.groupBy("start_station_id", hour_slot("started_at").alias("slot"))
        .count()
        .groupBy("start_station_id")
        .agg(
            F.sum("count").alias("total_rides"),
            map_from_entries(collect_list(struct("slot", "count"))).alias("by_slot"),
        )
        .filter(total >= min_rides)
        .select("start_station_id", "total_rides", shares.alias("profile"))
    )


def _run_kmeans(
    profiles: DataFrame, num_stations: int, num_clusters: int, num_restarts: int
) -> DataFrame:
    """Add each profile's cluster ``label`` from the lowest-cost of several k-means runs."""
    # Seeded initialization depends on partitioning and row order, so make both deterministic.
    points = (
        profiles.repartition(
            math.ceil(num_stations / _STATIONS_PER_PARTITION), "start_station_id"
        )
        .sortWithinPartitions("start_station_id")
        .withColumn("features", array_to_vector(col("profile")))
    )
    # The default block solver fails if initialization finds fewer than k distinct centroids.
    kmeans = KMeans(
        k=num_clusters, solver="row", predictionCol="label", maxIter=_MAX_ITERATIONS
    )
    models = (kmeans.setSeed(seed).fit(points) for seed in range(num_restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        raise ConvergenceError(
            f"The clusters did not settle in {_MAX_ITERATIONS} steps"
        )
    return best_model.transform(points).drop("features")


def _summarize_clusters(assignments: DataFrame) -> DataFrame:
    """Compute each cluster's lowest station id, size and mean profile."""
    # Sum as decimals so the result does not depend on row order.
    mean = F.sum(col("share").cast("decimal(28,18)")).cast("double") / count("*")
    return (
        assignments.select(
            "label", "start_station_id", posexplode("profile").alias("slot", "share")
        )
        .groupBy("label", "slot")
        .agg(
            F.min("start_station_id").alias("first_station"),
            count("*").alias("stations"),
            mean.alias("share"),
        )
        .groupBy("label", "first_station", "stations")
        .agg(
            sort_array(collect_list(struct("slot", "share")))["share"].alias(
                "mean_profile"
            )
        )
    )


def _split_cluster(members: DataFrame, label: int) -> DataFrame | None:
    """Reassign the profile farthest from its centroid to cluster ``label``.

    Only clusters with multiple distinct profiles are considered. Returns None if there are none.
    """
    cluster_flags = members.groupBy("label").agg(
        (F.min("profile") < F.max("profile")).alias("is_mixed")
    )
    candidates = members.join(cluster_flags.filter("is_mixed"), "label")
    if candidates.isEmpty():
        return None
    farthest_profile = candidates.agg(
        F.max(struct("distance", "profile"))["profile"]
    ).scalar()
    new_label = when(col("profile") == farthest_profile, label).otherwise(col("label"))
    return members.select(
        "start_station_id", "total_rides", "profile", new_label.alias("label")
    )


def cluster_stations(
    profiles: DataFrame, num_clusters: int = 4, num_restarts: int = 3
) -> StationClusters:
    """Group stations into ``num_clusters`` non-empty clusters.

    Returns fewer clusters only if there are fewer distinct profiles. Clusters are numbered in the
    order of their lowest station id.
    """
    profiles, profile_stats = materialize_and_measure(profiles, stations=count("*"))
    if profile_stats["stations"] > num_clusters:
        assignments = _run_kmeans(
            profiles, profile_stats["stations"], num_clusters, num_restarts
        )
    else:
        assignments = profiles.withColumn("label", lit(0))

    squared_diffs = zip_with(
        "profile", "mean_profile", lambda share, mean: F.pow(share - mean, 2)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    while assignments is not None:
        assignments = materialize(assignments)
        centroids, cluster_stats = materialize_and_measure(
            _summarize_clusters(assignments), clusters=count("*")
        )
        members = assignments.join(centroids, "label").withColumn("distance", distance)
        num_missing = num_clusters - cluster_stats["clusters"]
        assignments = (
            _split_cluster(members, label=-num_missing) if num_missing else None
        )

    first_stations = centroids.agg(sort_array(collect_list("first_station"))).scalar()
    position = array_position(first_stations, col("first_station"))
    cluster_id = (position - 1).cast("int").alias("cluster_id")
    return StationClusters(
        stations=members.select(
            "start_station_id", "total_rides", cluster_id, "distance"
        ),
        clusters=centroids.select(cluster_id, "stations", "mean_profile"),
    )
