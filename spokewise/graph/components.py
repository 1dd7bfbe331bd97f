"""Connected components by iterative graph contraction.

Each pass gives the nodes a new pseudo-random order and merges every node into the first node
within two hops of it. The graph shrinks by a constant factor each time, so even a long chain
takes only O(log n) passes. See Łącki, Mirrokni and Włodarczyk, "Connected Components
at Scale via Local Contractions" (2018).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, struct, xxhash64

from spokewise.graph.links import (
    symmetrize_edges,
    resolve_labels,
    relabel,
    drop_self_loops,
)
from spokewise.primitives.joins import lookup_join
from spokewise.sources.workspace import (
    materialize,
    materialize_and_measure,
    stores_result,
)


def _find_representatives(links: DataFrame, seed: int) -> DataFrame:
    """Label each non-isolated ``node`` with the lowest-hash node within two hops."""
    src, dst = (
        struct(
            xxhash64(lit(seed), endpoint).alias("order"), col(endpoint).alias("label")
        )
        for endpoint in ("src", "dst")
    )
    edges = symmetrize_edges(links)
    one_hop_min = edges.groupBy("dst").agg(F.min(least(src, dst)).alias("first"))
    return (
        lookup_join(edges, one_hop_min, ["dst"])
        .groupBy(col("src").alias("node"))
        .agg(F.min("first")["label"].alias("label"))
    )


@stores_result
def with_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component`` (lowest member id) and ``component_size`` columns to the nodes.

    Edges are undirected, and both endpoints must be in ``nodes``.
    """
    levels = [nodes.select("node", col("node").alias("label"))]
    sorted_endpoints = [
        least("src", "dst").alias("src"),
        greatest("src", "dst").alias("dst"),
    ]
    while True:
        links, metrics = materialize_and_measure(
            drop_self_loops(links).select(*sorted_endpoints).distinct(),
            links=count("*"),
        )
        if not metrics["links"]:
            break
        levels.append(materialize(_find_representatives(links, seed=len(levels))))
        links = relabel(links, levels[-1])

    labels = materialize(resolve_labels(levels))
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return nodes.join(lookup_join(labels, components, ["label"]).drop("label"), "node")
