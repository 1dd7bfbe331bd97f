"""Tests that similarity edges and clusters match a brute-force comparison of all vector pairs."""

import numpy as np
import pytest

from spokewise.llm import embedding_dedup
from spokewise.llm.embedding_dedup import NNDescentConfig, near_duplicate_vectors
from tests.llm import brute_force
from tests.llm.made_up import collect_by_id, with_conflicting_columns


def grouped(spark, rows, **options):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return collect_by_id(
        near_duplicate_vectors(with_conflicting_columns(df), **options), "vec_id"
    )


def test_pairs_chains_duplicates_and_dense_cluster_match_brute_force(shuffling_spark):
    rng = np.random.default_rng(8)
    base_vectors = rng.normal(size=(900, 32))
    angles = np.arange(20) * 0.15
    vectors = np.concatenate(
        [
            base_vectors,
            base_vectors[:60] + rng.normal(size=(60, 32)) * 0.18,
            base_vectors[60] + rng.normal(size=(400, 32)) * 0.14,
            np.pad(
                np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 30))
            ),
            np.repeat(base_vectors[[0, 60, 61]], 4, axis=0),
        ]
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    actual = grouped(shuffling_spark, rows, descent=NNDescentConfig(tile_size=100))
    assert {n: row[:4] for n, row in actual.items()} == brute_force.cluster_vectors(
        vectors, labels
    )
    assert actual[0].audited_recall >= 0.99


@pytest.fixture
def touching_clouds(monkeypatch):
    """Return two dense clusters joined by one edge, and patch projections to never pair them."""
    angles = np.concatenate(
        [np.arange(29) * 1e-4, [0.05, 0.24], 0.29 + np.arange(29) * 1e-4]
    )
    propose = embedding_dedup._proposals_from_projections

    def propose_within_clusters(nodes, *args):
        first, second = (
            propose(nodes.filter(f"node {op} 30"), *args) for op in ("<", ">=")
        )
        return first.union(second)

    monkeypatch.setattr(
        embedding_dedup, "_proposals_from_projections", propose_within_clusters
    )
    return np.column_stack([np.cos(angles), np.sin(angles)])


def test_merges_dense_clusters_connected_by_single_edge(spark, touching_clouds):
    rows = [(n, vector, 0) for n, vector in enumerate(touching_clouds.tolist())]
    actual = grouped(spark, rows, descent=NNDescentConfig(tile_size=16))
    expected = brute_force.cluster_vectors(touching_clouds, np.zeros(60, int))
    assert {n: row[:4] for n, row in actual.items()} == expected
    assert (actual[59].component_id, actual[59].audited_recall) == (0, 1)


def test_recall_audit_detects_missing_edge_between_high_degree_nodes(
    spark, touching_clouds
):
    rows = [(n, 0, vector, 1) for n, vector in enumerate(touching_clouds.tolist())]
    schema = "node long, family long, embedding array<double>, copies long"
    counts = spark.range(60).selectExpr(
        "id node", "id - id % 30 component", "29L linked"
    )
    nodes = spark.createDataFrame(rows, schema)
    recall = embedding_dedup._estimate_recall(nodes, counts, 0.98, NNDescentConfig())
    assert recall == pytest.approx(60 * 29 / (60 * 29 + 2))


def test_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [1.0, np.inf]]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    rows += [
        (30, [1e200, 1e200], 1),
        (31, [1e-200, 1e-200], 1),
        (31, [1e-200, 1e-200], 1),
    ]
    actual = grouped(spark, [*rows, (None, [1.0, 1.0], 1)])
    expected = {vec_id: (0, vec_id, True) for vec_id, _, _ in rows}
    expected |= {30: (1, 30, True), 31: (1, 30, False)}
    assert {vec_id: row[1:4] for vec_id, row in actual.items()} == expected


def test_recall_audit_raises_on_low_recall(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_PLANES", 0)
    monkeypatch.setattr(embedding_dedup, "_LEAF_SIZE", 2)
    vectors = np.random.default_rng(9).normal(size=(100, 32))
    rows = [
        (n, vector, 0)
        for n, vector in enumerate([*vectors.tolist(), *(2 * vectors).tolist()])
    ]
    with pytest.raises(RuntimeError, match="Recall"):
        grouped(spark, rows, descent=NNDescentConfig(projections=1, attempts=1))


def test_empty_input_returns_no_rows(spark):
    assert grouped(spark, []) == {}
