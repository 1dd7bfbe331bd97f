"""Weighted PageRank.

The scores are proportional to the solution of ``x = 1 + damping * P' x``, where ``P`` holds each
edge's share of its source's outgoing weight. Dangling nodes need no special handling in this
form. Plain iteration takes over a hundred steps, so every few steps the recent iterates are
linearly combined to minimize the residual (reduced rank extrapolation; Sidi,
"Vector extrapolation methods with applications to PageRank computations", 2008).
"""

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, when, zeroifnull

from spokewise.sources.workspace import (
    materialize,
    materialize_and_measure,
    stores_result,
)

_STEPS_PER_PASS = 6
_ITERATES = [f"x{step}" for step in range(_STEPS_PER_PASS + 1)]


def _build_transitions(nodes: DataFrame, links: DataFrame, damping: float) -> DataFrame:
    """Return edges with their damped ``share``, plus zero-share self-loops to retain every node."""
    out_weights = links.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    share = col("weight") / col("outgoing") * damping
    self_loops = nodes.select("node", "node", lit(0.0)).toDF("src", "dst", "share")
    return (
        links.join(out_weights, "src")
        .select("src", "dst", share.alias("share"))
        .union(self_loops)
    )


def _iterate(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one pass and return all iterates per node; self-loops carry earlier iterates forward."""
    is_self_loop = col("src") == col("dst")
    history_aggs = [
        F.max(when(is_self_loop, col(name))).alias(name) for name in _ITERATES
    ]
    history = scores.toDF("src", _ITERATES[0])
    for step, (prev_col, next_col) in enumerate(pairwise(_ITERATES), start=1):
        contributions = F.sum(col("share") * col(prev_col))
        history = (
            transitions.join(history, "src")
            .groupBy(col("dst").alias("src"))
            .agg(*history_aggs[:step], (contributions + 1).alias(next_col))
        )
    return history.withColumnRenamed("src", "node")


def _residual_aggregates() -> dict[str, Column]:
    """Build aggregates for the relative residuals' inner products and the last one's max norm."""
    residuals = [
        (col(next_col) - col(prev_col)) / col(_ITERATES[-1])
        for prev_col, next_col in pairwise(_ITERATES)
    ]
    products = [
        array(*(F.sum(left * right) for right in residuals)) for left in residuals
    ]
    return {
        "products": array(*products),
        "change": zeroifnull(F.max(F.abs(residuals[-1]))),
    }


def _solve_mixing_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Solve for weights that sum to 1 and minimize the norm of the weighted sum of residuals."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-14 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()


@stores_result
def pagerank(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each node's PageRank ``score`` from edges with a ``weight``. Scores sum to 1.

    Iteration stops once no score's relative change in a step exceeds ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    transitions = materialize(_build_transitions(nodes, links, damping))
    scores = nodes.select("node", lit(1 / (1 - damping)).alias("score"))
    residual_aggs = _residual_aggregates()
    min_residual = math.inf
    while True:
        history, metrics = materialize_and_measure(
            _iterate(scores, transitions), **residual_aggs
        )
        residual = metrics["change"]
        if residual <= tolerance:
            break
        score = col(_ITERATES[-1])
        # Extrapolate only while the residual keeps shrinking; plain iteration always converges.
        if residual < min_residual / 2:
            min_residual = residual
            weights = _solve_mixing_weights(np.array(metrics["products"])).tolist()
            extrapolated = sum(
                col(name) * weight for name, weight in zip(_ITERATES[1:], weights)
            )
            score = greatest(extrapolated, lit(1.0))
        scores = history.select("node", score)

    total = history.agg(F.sum(_ITERATES[-1])).scalar()
    return history.select("node", (col(_ITERATES[-1]) / total).alias("score"))
