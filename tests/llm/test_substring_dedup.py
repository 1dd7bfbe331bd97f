"""Tests for word-level substring deduplication against brute force, including hash collisions."""

import random

import numpy as np

from spokewise.llm import substring_dedup
from spokewise.llm.corpus import select_texts, word_content
from spokewise.llm.kernels.hashing import windows_of
from spokewise.llm.kernels.ragged import Ragged
from tests.llm import brute_force
from tests.llm.made_up import collect_by_id, make_documents_df, make_random_text


def assert_matches_brute_force(spark, texts, window_size):
    actual = collect_by_id(
        substring_dedup.remove_repeated_words(
            make_documents_df(spark, texts), window_size
        )
    )
    sequences = [tuple(brute_force.split_words(text)) for text in texts]
    assert len(actual) == len(texts)
    for doc_id, flags in enumerate(
        brute_force.flag_repeated_windows(sequences, window_size)
    ):
        row = actual[doc_id]
        assert list(zip(row.starts, row.ends)) == brute_force.flags_to_spans(flags)
        assert row.kept.encode() == b" ".join(
            brute_force.drop_flagged(sequences[doc_id], flags)
        )
        assert row.n_words == len(flags)


def make_overlapping_texts():
    rng = random.Random(3)
    return [" ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(25)]


def test_dedup_matches_brute_force(spark):
    texts = [
        make_random_text(0, 60),
        None,
        "",
        " \t\r\n ",
        f"a {make_random_text(1, 35)} b {make_random_text(2, 34)} c",
        f"  d {make_random_text(2, 34)} e "
        + make_random_text(1, 35).replace(" ", "\n\x0b "),
        make_random_text(1, 35).upper(),
        make_random_text(1, 35).replace(" ", " "),
        "z " * 35,
        "y " * 36,
        "to and fro " * 500,
        f"{make_random_text(3, 70)} {make_random_text(4, 40000)} {'w' * 100_000} {make_random_text(3, 70)}",
        *[make_random_text(5, 80)] * 3,
        make_random_text(6, 50),
    ]
    assert_matches_brute_force(spark, texts, 35)


def test_handles_graph_with_branches_and_cycles(shuffling_spark):
    assert_matches_brute_force(shuffling_spark, make_overlapping_texts(), 7)


def test_resolves_edge_hash_collisions(spark, monkeypatch):
    def compute_one_byte_hashes(sequences, width):
        hashes = windows_of(sequences, width)
        return Ragged(hashes.values >> np.uint64(56), hashes.offsets)

    monkeypatch.setattr(substring_dedup, "windows_of", compute_one_byte_hashes)
    assert_matches_brute_force(spark, make_overlapping_texts(), 7)


def test_compacts_paths_up_to_branch_points(spark):
    prefix = make_random_text(1, 30)
    suffix = make_random_text(2, 20)
    documents_df = make_documents_df(
        spark,
        [
            f"{prefix} {suffix}",
            f"{prefix} {suffix}",
            f"{prefix} {make_random_text(3, 20)}",
        ],
    )
    spans_df = substring_dedup._find_repeated_path_spans(
        select_texts(documents_df).select("doc_id", word_content()), 8
    )
    assert sorted(map(tuple, spans_df.select("doc_id", "start", "end").collect())) == [
        (0, 0, 23),
        (0, 23, 43),
        (1, 0, 23),
        (1, 23, 43),
        (2, 0, 23),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        substring_dedup.remove_repeated_words(make_documents_df(spark, [])).count() == 0
    )
