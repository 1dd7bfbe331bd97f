"""Shortest paths by Bellman-Ford relaxation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from spokewise.graph.links import get_nodes, drop_self_loops
from spokewise.sources.workspace import (
    materialize,
    materialize_and_measure,
    stores_result,
)

_HOPS_PER_PASS = 6


def _extend_paths(paths: DataFrame, edges: DataFrame, hops: int) -> DataFrame:
    """Extend paths of exactly ``hops`` hops by one edge; keep the best old or new path per node."""
    path = struct(
        (col("total_cost") + col("cost")).alias("total_cost"),
        (col("legs") + col("leg")).alias("legs"),
    )
    return (
        edges.join(paths.withColumnRenamed("node", "src"), "src")
        .filter((col("leg") == 0) | (col("legs") == hops))
        .groupBy(col("dst").alias("node"))
        .agg(F.min(path).alias("path"))
        .select("node", "path.*")
    )


@stores_result
def shortest_paths(origins: DataFrame, links: DataFrame) -> DataFrame:
    """Return the minimum ``total_cost`` from any origin to each reachable node.

    Edges are directed, with a non-negative integer ``cost``. Ties go to the fewest hops (``legs``).
    """
    origins = materialize(origins)
    links = materialize(
        drop_self_loops(links).select("src", "dst", "cost", lit(1).alias("leg"))
    )
    self_loops = get_nodes(links).union(origins).select("node", "node", lit(0), lit(0))
    edges = materialize(links.union(self_loops))

    paths = origins.withColumns({"total_cost": lit(0).cast("bigint"), "legs": lit(0)})
    hops = 0
    while True:
        for _ in range(_HOPS_PER_PASS):
            paths = _extend_paths(paths, edges, hops)
            hops += 1
        # Paths found in the latest step have exactly this many hops; if none do, all are final.
        paths, metrics = materialize_and_measure(
            paths, new=count_if(col("legs") == hops)
        )
        if not metrics["new"]:
            return paths
