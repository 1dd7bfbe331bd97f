"""Transformations on edge DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode

from spokewise.functions.columns import explode_rows


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as a ``node`` column."""
    return edges.select(explode(array("src", "dst")).alias("node")).distinct()


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Keep only edges between different nodes."""
    return edges.filter(col("src") != col("dst"))


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, preserving its other columns."""
    directions = explode_rows(
        {"src": "src", "dst": "dst"}, {"src": "dst", "dst": "src"}
    )
    return edges.select(directions, *edges.drop("src", "dst").columns)


def relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with the ``label`` of the matching ``node``."""
    for endpoint in ("src", "dst"):
        lookup = labels.select(col("node").alias(endpoint), "label")
        edges = (
            edges.join(lookup, endpoint)
            .withColumn(endpoint, col("label"))
            .drop("label")
        )
    return edges


def resolve_labels(levels: list[DataFrame]) -> DataFrame:
    """Resolve each ``node`` of the first level to its final ``label``.

    The labels of one level are the nodes of the next; a label absent from the next level is final.
    """
    resolved = levels[-1].select("node", "label")
    for level in reversed(levels[:-1]):
        joined = level.select("node", "label").join(
            resolved.toDF("label", "later"), "label", "left"
        )
        resolved = joined.select("node", coalesce("later", "label").alias("label"))
    return resolved
