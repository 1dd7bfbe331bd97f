"""Tests that MinHash sketches estimate Jaccard similarity and clusters match brute force."""

import random

import numpy as np
import pytest

from spokewise.llm.kernels import sketching
from spokewise.llm.kernels.ragged import Ragged
from spokewise.llm.minhash_dedup import Similarity, near_duplicate_groups
from tests.llm import brute_force
from tests.llm.made_up import (
    collect_by_id,
    make_documents_df,
    make_random_text,
    with_substitutions,
)


@pytest.mark.parametrize("union", [5, 100, 5000])
def test_sketch_fills_all_bins_and_estimates_jaccard_similarity(union):
    elements = np.random.default_rng(union).integers(
        2**63, size=(200, union), dtype=np.uint64
    )
    subsets = elements[:, : union * 4 // 5], elements[:, union // 5 :]
    first, second = (
        sketching.sketch(Ragged.of_rows(subset), 160) for subset in subsets
    )
    estimates = (first == second).mean(axis=1)
    assert first.max() < 2**64 - 1
    assert (
        abs(estimates.mean() - 0.6) < 0.01
        and estimates.std() < 1.15 * (0.24 / 160) ** 0.5
    )


def test_sketch_is_independent_of_other_sets_in_chunk():
    sets = Ragged(np.arange(900, dtype=np.uint64) * 7919, np.array([0, 0, 1, 30, 900]))
    individual_sketches = [
        sketching.sketch(sets.take(np.array([index])), 160)[0] for index in range(4)
    ]
    assert np.array_equal(sketching.sketch(sets, 160), individual_sketches)


def assert_equals_all_pairs(spark, texts, config, **options):
    actual = collect_by_id(
        near_duplicate_groups(make_documents_df(spark, texts), config, **options)
    )
    shingle_sets = [
        brute_force.shingle_set(text, config.shingle_words) for text in texts
    ]
    labels = brute_force.cluster_by_similarity(shingle_sets, config.percent)
    expected = {
        n: (n, len(shingle_sets[n]), label, n == label)
        for n, label in enumerate(labels)
    }
    assert {doc_id: tuple(row) for doc_id, row in actual.items()} == expected
    return labels


def test_handles_thresholds_chains_and_edge_case_rows(spark):
    words = make_random_text(1, 400).split()
    texts = [
        " ".join(words[:102]),
        " ".join(words[:87]),
        " ".join(words[16:102]),
        None,
        "",
        " \n",
        "Two Words",
        "two\t words",
        "two",
        "Ärger und mehr",
        "ärger und mehr",
        *(" ".join(words[start : start + 100]) for start in range(150, 250, 6)),
        make_random_text(2, 30000),
        with_substitutions(make_random_text(2, 30000), range(0, 30000, 100)),
        "la " * 50,
        "la " * 9,
    ]
    labels = assert_equals_all_pairs(spark, texts, Similarity(3, 85))
    assert labels[:11] == [0, 0, 2, 3, 4, 5, 6, 6, 8, 9, 10]


def test_large_candidate_groups_near_threshold_are_verified_in_tiles(shuffling_spark):
    rng = random.Random(4)
    edited = [
        with_substitutions(
            make_random_text(1, 120), rng.sample(range(120), rng.randint(1, 5)), prefix
        )
        for prefix in rng.choices("abcdefgh", k=120)
    ]
    boilerplate = [
        f"{make_random_text(2, 50)} {make_random_text(-n, rng.randint(3, 30))}"
        for n in range(10, 70)
    ]
    texts = edited + boilerplate
    labels = assert_equals_all_pairs(
        shuffling_spark, texts, Similarity(), shingles_per_block=8000
    )
    assert 20 < len(set(labels)) < 160


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).count() == 0
