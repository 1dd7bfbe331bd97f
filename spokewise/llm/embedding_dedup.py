"""Near-duplicate clustering of embeddings by cosine similarity, using NN-descent.

Every vector keeps a list of its nearest known neighbours. The lists are seeded from random
projections and refined iteratively: a shuffle groups the neighbours of each vector, and a local
join proposes new candidates. A list that fills up with links doubles in capacity, and a recall
audit against exact search decides when to stop. See Dong, Charikar and Li, "Efficient k-nearest
neighbor graph construction for generic similarity measures" (2011).

The pairs within a dense component are never materialized. Local joins emit a spanning forest of the
links they find, and the links in components with a saturated list are counted exactly, in bounded
tiles. Such components are tiled together whenever their centres and radii allow a link between them.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    bool_and,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from spokewise.errors import ConvergenceError
from spokewise.graph.components import with_components
from spokewise.graph.links import symmetrize_edges, get_nodes
from spokewise.llm.corpus import corpus_operator, deduplicate_by_key
from spokewise.llm.kernels.forests import find_roots
from spokewise.llm.kernels.ragged import Ragged, changes, lengths_to_offsets
from spokewise.llm.tasks import Batches, Columns, map_groups, map_tasks
from spokewise.primitives.joins import lookup_join
from spokewise.sources.workspace import (
    materialize,
    materialize_and_measure,
    stores_result,
)

logger = logging.getLogger(__name__)

_PLANES = 62
_LEAF_SIZE = 256
# Upper bound on the rounding error, in radians, of an angle computed from its cosine.
_ANGLE_ERROR = 1e-6


@dataclass(frozen=True)
class NNDescentConfig:
    """Tuning parameters for the NN-descent search.

    Neighbour lists start at ``neighbours`` entries and double up to ``max_neighbours``. They are
    seeded from ``projections`` random projections, and each retry uses twice as many new ones,
    until an exact search for ``audit_size`` vectors shows ``target_recall``. The search fails if
    the last attempt is below ``min_recall``. A tile has about ``tile_size`` vectors per side.
    """

    neighbours: int = 6
    max_neighbours: int = 24
    projections: int = 8
    attempts: int = 4
    audit_size: int = 2000
    target_recall: float = 0.99
    min_recall: float = 0.9
    tile_size: int = 1024


@corpus_operator
def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    descent: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Link vectors with the same ``label`` whose cosine similarity is at least ``threshold``.

    Returns one row per vector: ``vec_id``, ``n_links``, ``component_id`` (the smallest id in its
    component), ``kept`` (true for that id), and the run's ``audited_recall``. Similarity is
    computed in double precision, and there are no false positives.

    Identical vectors are linked to each other and searched once. A vector that is null, empty or
    zero, has a null or non-finite element or lacks a label gets no links, and vectors of different
    dimensions are never linked. Rows with a null ``vec_id`` are dropped, and duplicate ids keep the
    greatest row. Other columns are ignored; empty input gives an empty result.
    """
    vectors = deduplicate_by_key(embeddings, "vec_id", "embedding", "label").select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>"), "label"
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_nonzero = exists("embedding", lambda x: x != 0)
    valid_vectors = vectors.filter(isnotnull("label") & is_finite & is_nonzero).select(
        "vec_id", xxhash64("label", size("embedding")).alias("family"), "embedding"
    )
    nodes = materialize(
        valid_vectors.groupBy("family", "embedding").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )
    link_counts, recall = _run_nn_descent(nodes, threshold, descent)

    duplicates = lookup_join(
        valid_vectors, nodes.filter("copies > 1"), ["family", "embedding"]
    )
    assigned = vectors.join(duplicates, "vec_id", "left").withColumn(
        "node", coalesce("node", "vec_id")
    )
    component = coalesce("component", "node")
    return assigned.join(link_counts, "node", "left").select(
        "vec_id",
        (zeroifnull("linked") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component.alias("component_id"),
        (component == col("vec_id")).alias("kept"),
        lit(recall).alias("audited_recall"),
    )


def _run_nn_descent(
    weighted_nodes: DataFrame, threshold: float, descent: NNDescentConfig
) -> tuple[DataFrame, float]:
    """Run NN-descent and return the last attempt's :func:`_count_links` result and recall."""
    nodes = weighted_nodes.drop("copies")
    empty = nodes.sparkSession.range(0)
    graph = empty.selectExpr("id node", "id other", "0D cosine", "true fresh")
    forest = empty.selectExpr("id src", "id dst")
    is_link = col("cosine") >= threshold
    for attempt in range(descent.attempts):
        tables = range(
            descent.projections << attempt, 2 * descent.projections << attempt
        )
        proposals = _proposals_from_projections(nodes, tables, threshold, descent)
        for iteration in count():
            proposals = materialize(proposals)
            forest = forest.union(
                proposals.filter("node != root").select("node", "root")
            )
            is_update = col("fresh") & is_link & (col("links") < descent.neighbours)
            graph, metrics = materialize_and_measure(
                _merge_neighbours(graph, proposals, is_link, descent),
                news=count_if(is_update),
            )
            if iteration and not metrics["news"]:
                break
            proposals = _propose_neighbours(nodes, graph, threshold, descent)

        edges = graph.filter(is_link).selectExpr("node src", "other dst")
        links = materialize(symmetrize_edges(edges).distinct())
        forest = materialize(forest.distinct())
        grouped = weighted_nodes.join(
            with_components(get_nodes(forest), forest), "node"
        )
        link_counts = _count_links(grouped, links, threshold, descent)
        recall = _estimate_recall(weighted_nodes, link_counts, threshold, descent)
        logger.info(
            "Attempt %d: recall %.4f after %d rounds", attempt + 1, recall, iteration
        )
        if recall >= descent.target_recall:
            break
    if recall < descent.min_recall:
        raise ConvergenceError(
            f"Recall is only {recall:.3f}; use more projections or attempts"
        )
    return link_counts, recall


def _normalize_vectors(vectors: Ragged, rows: np.ndarray) -> np.ndarray:
    """Return the selected vectors, which must share a dimension, as L2-normalized matrix rows."""
    matrix = vectors.values[
        vectors.offsets[rows, None] + np.arange(len(vectors[rows[0]]))
    ]
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def _local_join(
    batch: pa.RecordBatch,
    group_offsets: np.ndarray,
    threshold: float,
    descent: NNDescentConfig,
) -> Iterator[Columns]:
    """Compare all pairs in each group and propose neighbours above each vector's ``floor``."""
    vectors = Ragged.of(batch["embedding"])
    ids = batch["node"].to_numpy()
    min_cosines = batch["floor"].to_numpy()
    root_ids = ids.copy()
    proposals = []
    for start, end in pairwise(group_offsets.tolist()):
        unit_vectors = _normalize_vectors(vectors, np.arange(start, end))
        cosines = unit_vectors @ unit_vectors.T
        np.fill_diagonal(cosines, -np.inf)
        root_ids[start:end] = ids[
            start + find_roots(end - start, *np.nonzero(cosines >= threshold))
        ]

        nearest = np.argsort(-cosines, axis=1)[:, : descent.max_neighbours]
        top_cosines = np.take_along_axis(cosines, nearest, axis=1)
        mask = (top_cosines >= threshold) | (
            np.arange(top_cosines.shape[1]) < descent.neighbours
        )
        mask &= top_cosines > min_cosines[start:end, None]
        proposals.append(
            (mask.sum(axis=1), ids[start + nearest[mask]], top_cosines[mask])
        )
    counts, neighbour_ids, cosines = map(np.concatenate, zip(*proposals))
    yield ids, root_ids, Ragged(neighbour_ids, lengths_to_offsets(counts)), Ragged(
        cosines, lengths_to_offsets(counts)
    )


_PROPOSALS = "node long, root long, other array<long>, cosine array<double>"


def _proposals_from_projections(
    nodes: DataFrame, tables: range, threshold: float, descent: NNDescentConfig
) -> DataFrame:
    """Sort vectors by random-hyperplane hash and run a local join on each leaf of adjacent rows."""

    def project(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            vectors = Ragged.of(batch["embedding"])
            codes = np.zeros((len(batch), len(tables)), np.int64)
            for dimension in np.unique(vectors.lengths):
                rows = np.flatnonzero(vectors.lengths == dimension)
                unit_vectors = _normalize_vectors(vectors, rows)
                for column, table in enumerate(tables):
                    planes = np.random.default_rng(table).normal(
                        size=(dimension, _PLANES)
                    )
                    codes[rows, column] = (unit_vectors @ planes > 0) @ (
                        1 << np.arange(_PLANES)
                    )
            yield batch["node"], batch["family"], vectors, Ragged.of_rows(codes)

    def join_within_leaves(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            is_start = changes(batch["table"].to_numpy()) | changes(
                batch["family"].to_numpy()
            )
            is_start[::_LEAF_SIZE] = True
            leaf_offsets = np.append(np.flatnonzero(is_start), len(batch))
            yield from _local_join(batch, leaf_offsets, threshold, descent)

    schema = "node long, family long, embedding array<double>, codes array<long>"
    hashed = materialize(map_tasks(nodes, project, schema)).select(
        *nodes.columns,
        lit(-np.inf).alias("floor"),
        posexplode("codes").alias("table", "code"),
    )
    ordered = hashed.orderBy("table", "family", "code", xxhash64("node", "table"))
    return map_tasks(ordered, join_within_leaves, _PROPOSALS)


def _propose_neighbours(
    nodes: DataFrame, graph: DataFrame, threshold: float, descent: NNDescentConfig
) -> DataFrame:
    """Run a local join on each node's neighbours and sampled reverse neighbours, if any is new."""
    is_full = F.count("*") >= F.max("capacity")
    list_stats = graph.groupBy("node").agg(
        when(is_full, F.min("cosine")).alias("floor"), F.max("capacity").alias("room")
    )

    def sample_neighbours(node_col: str, neighbour_col: str) -> DataFrame:
        window = Window.partitionBy(node_col).orderBy(
            desc("fresh"), xxhash64(node_col, neighbour_col)
        )
        return (
            graph.withColumn("rank", row_number().over(window))
            .filter(col("rank") <= descent.max_neighbours)
            .join(list_stats.select(col("node").alias(node_col), "room"), node_col)
            .filter("rank <= room")
            .select(
                col(node_col).alias("host"), col(neighbour_col).alias("guest"), "fresh"
            )
        )

    candidates = (
        sample_neighbours("node", "other")
        .union(sample_neighbours("other", "node"))
        .groupBy("host")
        .agg(collect_set("guest").alias("guests"), bool_or("fresh").alias("fresh"))
        .filter("fresh")
        .select("host", explode(array_append("guests", col("host"))).alias("node"))
    )
    vectors = (
        nodes.join(list_stats, "node", "left")
        .fillna(-np.inf, "floor")
        .drop("family", "room")
    )
    return map_groups(
        candidates.join(vectors, "node"),
        "host",
        lambda batch, group_offsets: _local_join(
            batch, group_offsets, threshold, descent
        ),
        _PROPOSALS,
    )


def _merge_neighbours(
    graph: DataFrame, proposals: DataFrame, is_link: Column, descent: NNDescentConfig
) -> DataFrame:
    """Keep the nearest existing and proposed neighbours, doubling capacity while links fill it."""
    candidates = proposals.select(
        "node", inline(arrays_zip("other", "cosine")), lit(True)
    )
    entries = (
        graph.select("node", "other", "cosine", lit(False).alias("fresh"))
        .union(candidates)
        .groupBy("node", "other")
        .agg(F.max("cosine").alias("cosine"), bool_and("fresh").alias("fresh"))
    )
    window = Window.partitionBy("node")
    doublings = floor(log2(greatest(2 * col("links") / descent.neighbours, lit(1))))
    return (
        entries.withColumn(
            "rank", row_number().over(window.orderBy(desc("cosine"), "other"))
        )
        .filter(col("rank") <= descent.max_neighbours)
        .withColumn("links", count_if(is_link).over(window))
        .withColumn("capacity", descent.neighbours * F.pow(2, doublings))
        .withColumn("capacity", least("capacity", lit(descent.max_neighbours)))
        .filter("rank <= capacity")
    )


def _estimate_recall(
    nodes: DataFrame, link_counts: DataFrame, threshold: float, descent: NNDescentConfig
) -> float:
    """Estimate the recall of ``link_counts`` against an exact search for a sample of vectors.

    A link only counts as found if both endpoints are in the same component. Returns the lower of
    the micro-average (over links) and the macro-average (over vectors), so that dense components
    and isolated pairs cannot mask each other's missed links.
    """
    sample = (
        nodes.select("node").orderBy(xxhash64("node"), "node").limit(descent.audit_size)
    )
    assigned = nodes.join(link_counts, "node", "left").withColumns(
        {"component": coalesce("component", "node"), "linked": zeroifnull("linked")}
    )
    probe_table = (
        assigned.join(broadcast(sample), "node", "semi").orderBy("node").toArrow()
    )
    probe_components = probe_table["component"].to_numpy()
    probe_ids = probe_table["node"].to_numpy()
    probe_families = probe_table["family"].to_numpy()
    probe_vectors = Ragged.of(probe_table["embedding"].combine_chunks())
    rows_by_family = {
        family: np.flatnonzero(probe_families == family)
        for family in set(probe_families.tolist())
    }
    probes = {
        family: (rows, _normalize_vectors(probe_vectors, rows))
        for family, rows in rows_by_family.items()
    }

    def count_exact_links(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            vectors = Ragged.of(batch["embedding"])
            families, node_ids, components, copies = (
                batch[name].to_numpy()
                for name in ("family", "node", "component", "copies")
            )
            for family in probes.keys() & set(families.tolist()):
                rows, (probe_rows, unit_vectors) = (
                    np.flatnonzero(families == family),
                    probes[family],
                )
                for chunk in np.split(rows, range(_LEAF_SIZE, len(rows), _LEAF_SIZE)):
                    linked = (
                        unit_vectors @ _normalize_vectors(vectors, chunk).T >= threshold
                    )
                    linked &= probe_ids[probe_rows, None] != node_ids[chunk]
                    connected = linked & (
                        probe_components[probe_rows, None] == components[chunk]
                    )
                    yield probe_rows, linked @ copies[chunk], connected @ copies[chunk]

    partial_counts = map_tasks(
        assigned, count_exact_links, "probe long, due long, joined long"
    )
    exact_counts = partial_counts.groupBy("probe").agg(
        F.sum("due").alias("due"), F.sum("joined")
    )
    if not (totals := exact_counts.filter("due > 0").collect()):
        return 1.0
    probe_indices, expected, connected_counts = np.array(totals).T
    found = np.minimum(
        probe_table["linked"].to_numpy()[probe_indices], connected_counts
    )
    return float(min(found.sum() / expected.sum(), np.mean(found / expected)))


def _compare_pairs_in_tiles(
    rows: DataFrame,
    is_link: Callable[[np.ndarray, pa.RecordBatch, pa.RecordBatch], np.ndarray],
    descent: NNDescentConfig,
) -> DataFrame:
    """Compare all pairs within each ``region``, one tile at a time.

    ``is_link`` receives the cosine matrix and the left and right rows. Returns one row per ``node``
    and tile: ``linked`` (the total ``copies`` it links to in that tile), its ``component``, and
    that component's ``root`` in a spanning forest of the tile's links.
    """
    num_blocks = ceil(col("region_size") / descent.tile_size)
    low = least("block", "partner")
    high = greatest("block", "partner")
    tiles = (
        rows.withColumn("block", pmod(xxhash64("node"), num_blocks))
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumn("tile", xxhash64("region", low, high))
    )

    def compare_pairs(
        batch: pa.RecordBatch, group_offsets: np.ndarray
    ) -> Iterator[Columns]:
        vectors = Ragged.of(batch["embedding"])
        totals = np.zeros(len(batch), np.int64)
        components, copies, block, partner = (
            batch[name].to_numpy()
            for name in ("component", "copies", "block", "partner")
        )
        root_ids = components.copy()
        metadata = batch.drop_columns("embedding")
        for start, end in pairwise(group_offsets.tolist()):
            rows = np.arange(start, end)
            unit_vectors = _normalize_vectors(vectors, rows)
            component_ids, local_ids = np.unique(components[rows], return_inverse=True)
            is_left = block[rows] == block[start]
            is_right = block[rows] == partner[start]
            left, right = rows[is_left], rows[is_right]
            cosines = unit_vectors[is_left] @ unit_vectors[is_right].T
            linked = is_link(cosines, metadata.take(left), metadata.take(right))
            linked &= left[:, None] != right
            totals[left], totals[right] = linked @ copies[right], copies[left] @ linked
            endpoints = np.nonzero(
                linked & (components[left, None] != components[right])
            )
            src = local_ids[is_left][endpoints[0]]
            dst = local_ids[is_right][endpoints[1]]
            root_ids[rows] = component_ids[
                find_roots(len(component_ids), src, dst)[local_ids]
            ]
        yield batch["node"], components, root_ids, totals

    return map_groups(
        tiles,
        "tile",
        compare_pairs,
        "node long, component long, root long, linked long",
    )


def _merge_components(tile_results: DataFrame) -> DataFrame:
    """Map each ``component`` that is linked to others to the ``lowest`` id it is connected to."""
    forest, metrics = materialize_and_measure(
        tile_results.filter("component != root")
        .selectExpr("component src", "root dst")
        .distinct(),
        links=F.count("*"),
    )
    if metrics["links"]:
        forest = with_components(get_nodes(forest), forest).select("node", "component")
    return forest.toDF("component", "lowest")


def _assign_regions(
    members: DataFrame, threshold: float, descent: NNDescentConfig
) -> DataFrame:
    """Assign each ``component`` a ``region`` and ``region_size`` so that no link crosses regions.

    By the triangle inequality, the centres of two linked components (their lowest-id vectors) are
    no further apart than the threshold angle plus both radii.
    """
    centres = members.filter("node = component").select(
        "component", "family", "embedding"
    )
    with_centres = lookup_join(
        members.select("component", "embedding"),
        centres.selectExpr("component", "embedding centre"),
        ["component"],
    )

    def compute_angles(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            vectors = Ragged.of(batch["embedding"])
            centre_vectors = Ragged.of(batch["centre"])
            for dimension in np.unique(vectors.lengths):
                rows = np.flatnonzero(vectors.lengths == dimension)
                cosines = (
                    _normalize_vectors(vectors, rows)
                    * _normalize_vectors(centre_vectors, rows)
                ).sum(axis=1)
                yield batch["component"].take(rows), np.arccos(cosines.clip(-1, 1))

    def may_link(
        cosines: np.ndarray, left: pa.RecordBatch, right: pa.RecordBatch
    ) -> np.ndarray:
        radii = left["radius"].to_numpy()[:, None] + right["radius"].to_numpy()
        gaps = np.arccos(cosines.clip(-1, 1)) - radii - _ANGLE_ERROR
        return gaps <= np.arccos(np.clip(threshold, -1, 1))

    bounding_balls = materialize(
        map_tasks(with_centres, compute_angles, "component long, angle double")
        .groupBy("component")
        .agg(F.max("angle").alias("radius"), F.count("*").alias("copies"))
        .join(centres.withColumnRenamed("family", "region"), "component")
        .withColumn("node", col("component"))
    )
    family_sizes = bounding_balls.groupBy("region").agg(
        F.count("*").alias("region_size")
    )
    merged = _merge_components(
        _compare_pairs_in_tiles(
            lookup_join(bounding_balls, family_sizes, ["region"]), may_link, descent
        )
    )
    assigned = bounding_balls.join(merged, "component", "left").select(
        "component", "copies", coalesce("lowest", "component").alias("region")
    )
    region_sizes = assigned.groupBy("region").agg(F.sum("copies").alias("region_size"))
    return assigned.drop("copies").join(region_sizes, "region")


@stores_result
def _count_links(
    grouped: DataFrame, links: DataFrame, threshold: float, descent: NNDescentConfig
) -> DataFrame:
    """Return each linked ``node`` with its ``component`` and the count of ``linked`` vectors."""
    degrees = (
        links.join(grouped.selectExpr("node dst", "copies"), "dst")
        .groupBy(col("src").alias("node"))
        .agg(F.sum("copies").alias("linked"), F.count("*").alias("links"))
    )
    members = materialize(grouped.join(degrees, "node", "left"))
    saturated = members.filter(col("links") >= descent.neighbours)
    dense_components = saturated.select(
        "component", lit(True).alias("is_dense")
    ).distinct()
    members = lookup_join(members, dense_components, ["component"], "left")

    columns = ("node", "component", "linked")
    if saturated.isEmpty():
        return members.select(*columns)
    dense_members = members.filter("is_dense")
    with_regions = lookup_join(
        dense_members, _assign_regions(dense_members, threshold, descent), ["component"]
    )
    tile_results = materialize(
        _compare_pairs_in_tiles(
            with_regions, lambda cosines, *_: cosines >= threshold, descent
        )
    )
    exact_counts = (
        tile_results.groupBy("node", "component")
        .agg(F.sum("linked").alias("linked"))
        .join(_merge_components(tile_results), "component", "left")
        .withColumn("component", coalesce("lowest", "component"))
    )
    return exact_counts.select(*columns).union(
        members.filter("is_dense is null").select(*columns)
    )
