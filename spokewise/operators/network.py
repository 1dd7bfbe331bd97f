"""Station graph analytics. Rides are aggregated to routes once; algorithms iterate on routes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, min_by, struct

from spokewise.graph.communities import louvain
from spokewise.graph.components import with_components
from spokewise.graph.links import get_nodes, drop_self_loops
from spokewise.graph.pagerank import pagerank
from spokewise.graph.paths import shortest_paths
from spokewise.operators import routes
from spokewise.primitives.quantiles import MEDIAN
from spokewise.sources.workspace import materialize


def _build_edges(rides: DataFrame) -> DataFrame:
    return routes.count_rides_by_route(rides).toDF("src", "dst", "weight")


def compute_station_pagerank(rides: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank of each station, with edges weighted by one-way ride count."""
    edges = materialize(_build_edges(rides))
    return pagerank(get_nodes(edges), drop_self_loops(edges), damping).toDF(
        "station_id", "score"
    )


def find_catchments(rides: DataFrame) -> DataFrame:
    """Find the connected components formed by linking each station to its top destination."""
    edges = materialize(_build_edges(rides))
    top_edges = materialize(
        drop_self_loops(edges)
        .groupBy("src")
        .agg(min_by("dst", struct(-col("weight"), "dst")).alias("dst"))
    )
    stations = get_nodes(edges).join(
        top_edges.withColumnRenamed("src", "node"), "node", "left"
    )
    return with_components(stations, top_edges).toDF(
        "station_id", "main_destination", "catchment_id", "catchment_size"
    )


def compute_travel_times(rides: DataFrame, min_rides: int = 3) -> DataFrame:
    """Compute the shortest travel time from the busiest station to every reachable station.

    Edges are routes with at least ``min_rides`` rides, weighted by median duration in seconds.
    """
    edges = routes.compute_duration_quantiles(rides, min_rides, cost=MEDIAN).toDF(
        "src", "dst", "cost"
    )
    departures = rides.groupBy(col("start_station_id").alias("node")).count()
    busiest_station = departures.orderBy(desc("count"), "node").limit(1).select("node")
    return shortest_paths(busiest_station, edges).toDF(
        "station_id", "travel_seconds", "legs"
    )


def detect_service_zones(rides: DataFrame) -> DataFrame:
    """Group stations into zones using Louvain community detection on one-way rides."""
    return louvain(_build_edges(routes.filter_one_way_rides(rides))).toDF(
        "station_id", "linked_rides", "community_id"
    )
