"""Community detection with the Louvain method.

Nodes move to the neighbouring community with the largest modularity gain, communities are merged
into nodes, and this repeats while modularity improves (Blondel et al., "Fast unfolding of
communities in large networks", 2008). Here nodes move in parallel. To prevent oscillation, only
half of the nodes move per step, and a singleton may join another only if that has a lower label.
All choices derive from hashes and integer weights, so the result is deterministic.
"""

from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when, xxhash64

from spokewise.graph.links import (
    symmetrize_edges,
    resolve_labels,
    relabel,
    drop_self_loops,
)
from spokewise.sources.workspace import (
    materialize,
    materialize_and_measure,
    stores_result,
)


def _init_communities(edges: DataFrame) -> tuple[DataFrame, int, Fraction]:
    """Put each node in its own community; return the nodes, total degree and modularity."""
    self_loop_weight = when(col("src") == col("dst"), col("weight")).otherwise(0)
    degree = col("degree").cast("decimal(18,0)")
    nodes, metrics = materialize_and_measure(
        edges.groupBy(col("src").alias("node")).agg(
            F.sum("weight").alias("degree"), F.sum(self_loop_weight).alias("inner")
        ),
        total=F.sum("degree"),
        inner=F.sum("inner"),
        squares=F.sum(degree * degree),
    )
    total, internal, sum_sq = (
        int(metrics[name] or 0) for name in ("total", "inner", "squares")
    )
    modularity = (
        Fraction(internal * total - sum_sq, total * total) if total else Fraction(0)
    )
    return nodes.select("node", "degree", col("node").alias("label")), total, modularity


def _move_nodes(
    labels: DataFrame, edges: DataFrame, total_degree: int, can_move: Column
) -> DataFrame:
    """Assign each movable node the ``label`` of the community with the largest modularity gain."""
    communities = labels.groupBy(col("label").alias("option")).agg(
        F.sum("degree").alias("volume"), F.count("*").alias("size")
    )
    neighbours = labels.select(col("node").alias("dst"), col("label").alias("option"))
    active_edges = (
        drop_self_loops(edges).withColumnRenamed("src", "node").filter(can_move)
    )
    current_labels = labels.select(
        "node", col("label").alias("option"), lit(0).alias("weight")
    )
    candidates = (
        active_edges.join(neighbours, "dst")
        .select("node", "option", "weight")
        .union(current_labels)
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("weight"))
        .join(labels, "node")
        .join(communities, "option")
    )

    degree = col("degree")
    is_current = col("option") == col("label")
    volume_without_node = col("volume") - when(is_current, degree).otherwise(0)
    loss = degree * (volume_without_node / total_degree) - col("weight")
    sort_key = struct(loss.alias("loss"), (~is_current).alias("leaves"), "option")
    is_singleton = col("size") == 1
    accepts_singleton = ~is_singleton | (col("option") <= col("label"))
    singleton_best = when(
        bool_or(is_current & is_singleton), F.min(when(accepts_singleton, sort_key))
    )
    return candidates.groupBy("node", "degree").agg(
        coalesce(singleton_best, F.min(sort_key))["option"].alias("label")
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))


def _optimize_modularity(
    labels: DataFrame,
    edges: DataFrame,
    total_degree: int,
    modularity: Fraction,
    level: int,
) -> tuple[DataFrame, DataFrame, Fraction] | None:
    """Return the best labels, merged community nodes and modularity; None if there is no gain."""
    best = None
    for sweep in count():
        in_first_half = xxhash64(lit(level), lit(sweep), "node") < 0
        for can_move in (in_first_half, ~in_first_half):
            labels = materialize(_move_nodes(labels, edges, total_degree, can_move))
        merged_nodes, _, new_modularity = _init_communities(relabel(edges, labels))
        if new_modularity <= modularity:
            break
        best = (labels, merged_nodes, new_modularity)
        modularity = new_modularity
    return best


@stores_result
def louvain(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its weighted ``degree`` and ``community`` (lowest member id).

    Edges are undirected and have an integer ``weight``. Each node may move once per sweep. Sweeps,
    and then levels, repeat until modularity stops increasing.
    """
    edges = _sum_edge_weights(symmetrize_edges(links))
    nodes, total_degree, modularity = _init_communities(edges)
    levels = [nodes]
    while total_degree and (
        result := _optimize_modularity(
            nodes, edges, total_degree, modularity, len(levels)
        )
    ):
        labels, nodes, modularity = result
        levels.append(labels)
        edges = _sum_edge_weights(relabel(edges, labels))

    labelled = materialize(levels[0].drop("label").join(resolve_labels(levels), "node"))
    community_ids = labelled.groupBy("label").agg(F.min("node").alias("community"))
    return labelled.join(community_ids, "label").select("node", "degree", "community")
