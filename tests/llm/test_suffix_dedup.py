"""Tests for BWT merging against a full suffix sort and byte deduplication against brute force."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokewise.llm import suffix_dedup
from spokewise.llm.kernels import bwt
from spokewise.llm.kernels.ragged import Ragged
from tests.llm import brute_force
from tests.llm.made_up import collect_by_id, make_documents_df, make_random_text

STRINGS = st.lists(st.sampled_from(b"\x00ab\xff"), min_size=1, max_size=25).map(bytes)


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.lists(STRINGS, min_size=1, max_size=4), min_size=1, max_size=4))
def test_bwt_merge_sorts_suffixes_and_returns_lcp_array(shards):
    texts = [bwt.append_sentinels(Ragged.of(pa.array(shard))) for shard in shards]
    suffix_arrays = [bwt.suffix_array(text) for text in texts]
    interleave, lcp = bwt.merge(
        [text[suffix_array - 1] for text, suffix_array in zip(texts, suffix_arrays)], 30
    )

    suffixes = [
        text[start : start + np.argmin(text[start:])].tolist()
        for text, suffix_array in zip(texts, suffix_arrays)
        for start in suffix_array
    ]
    merged = [suffixes[index] for index in interleave]
    assert sorted(interleave) == list(range(len(suffixes))) and merged == sorted(
        suffixes
    )
    assert list(lcp) == [
        len(os.path.commonprefix(pair)) for pair in zip([[]] + merged, merged)
    ]


def expected_flags(texts, min_bytes):
    contents = [(text or "").encode() for text in texts]
    return contents, brute_force.flag_repeated_windows(contents, min_bytes)


def test_dedup_matches_brute_force(spark):
    digits = "".join(random.Random(1).choices("0123456789", k=600))
    at_threshold = digits[:200]
    below_threshold = digits[200:399]
    split_passage = digits[400:]
    texts = [
        make_random_text(0, 60),
        None,
        "",
        f"a{at_threshold}b{below_threshold}c",
        f"d{below_threshold}e{at_threshold}",
        split_passage[:100],
        split_passage[100:],
        split_passage,
        "z" * 200,
        "y" * 201,
        "ab\x00" * 3000,
        f"{make_random_text(1, 40)} {make_random_text(2, 30000)} {make_random_text(1, 40)}",
        f"{make_random_text(3, 40)}ä{make_random_text(4, 9)}",
        f"{make_random_text(3, 40)}é{make_random_text(5, 9)}",
        *[make_random_text(6, 80)] * 3,
        make_random_text(7, 50),
    ]
    actual = collect_by_id(
        suffix_dedup.remove_repeated_bytes(make_documents_df(spark, texts))
    )
    assert len(actual) == len(texts)
    for doc_id, (content, flags) in enumerate(zip(*expected_flags(texts, 200))):
        row = actual[doc_id]
        assert list(zip(row.starts, row.ends)) == brute_force.flags_to_spans(flags)
        assert row.n_bytes == len(content)
        assert row.kept == bytes(brute_force.drop_flagged(content, flags))
    assert (actual[3].starts, actual[3].ends, actual[7].starts) == ([1], [201], [])


def test_splitting_skewed_anchors_preserves_result(shuffling_spark):
    rng = random.Random(2)
    noise = ["".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(160)]
    texts = [
        f"{prefix}a common line{suffix}"
        for prefix, suffix in zip(noise[::2], noise[1::2])
    ]
    documents_df = make_documents_df(shuffling_spark, texts)
    actual = collect_by_id(
        suffix_dedup.repeated_byte_spans(documents_df, 20, passages_per_merge=3)
    )
    for doc_id, flags in enumerate(expected_flags(texts, 20)[1]):
        assert list(
            zip(actual[doc_id].starts, actual[doc_id].ends)
        ) == brute_force.flags_to_spans(flags)


def test_removed_spans_can_expand_to_character_boundaries(spark):
    # The characters on either side of the shared text have some UTF-8 bytes in common.
    texts = ["one 一 shared text \U0001f600 end", "two 帀 shared text \U0001f601!", "é"]
    documents_df = make_documents_df(spark, texts)
    actual = collect_by_id(
        suffix_dedup.remove_repeated_bytes(documents_df, 10, whole_characters=True)
    )
    assert [actual[doc_id].kept.decode() for doc_id in range(3)] == [
        "one  end",
        "two !",
        "é",
    ]


def test_empty_input_returns_no_rows(spark):
    assert suffix_dedup.remove_repeated_bytes(make_documents_df(spark, [])).count() == 0


def test_rejects_min_length_below_two_bytes(spark):
    with pytest.raises(ValueError, match="two bytes"):
        suffix_dedup.repeated_byte_spans(make_documents_df(spark, []), 1)
