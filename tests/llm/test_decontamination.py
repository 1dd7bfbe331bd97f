"""Tests that spaced seeds find exactly the same overlaps as brute-force alignment."""

import random
from itertools import combinations

import pytest

from spokewise.llm.decontamination import SeedFamily, benchmark_overlaps
from tests.llm.made_up import (
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
    with_substitutions,
)


def collect_overlaps(spark, texts, items):
    benchmark = with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )
    return sorted(
        map(
            tuple,
            benchmark_overlaps(make_documents_df(spark, texts), benchmark).collect(),
        )
    )


def test_tolerates_two_substitutions_at_any_position_but_not_three(spark):
    item = make_random_text(1, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        f"before {with_substitutions(item, positions)} after"
        for positions in substitutions
    ]
    assert collect_overlaps(spark, texts, [(7, item)]) == [
        (n, 7, 1, 0, 13, 2) for n in range(78)
    ]


def test_handles_case_punctuation_short_items_and_edge_case_rows(spark):
    long = make_random_text(1, 40)
    short = make_random_text(2, 9)
    tiny = make_random_text(3, 5)
    texts = [
        make_random_text(0, 50),
        None,
        "",
        f"{make_random_text(4, 20000)} ... {long.upper().replace(' ', ', ')}!",
        " ".join(long.split()[10:30]),
        " ".join(long.split()[10:22]),
        f"{short} and again {short}",
        with_substitutions(short, [8]),
        tiny,
    ]
    items = [
        (9, long.upper()),
        (1, long),
        (1, long),
        (None, short),
        (3, tiny),
        (4, None),
        (5, ""),
    ]
    assert collect_overlaps(spark, texts, items) == [
        (3, 1, 20000, 0, 40, 0),
        (4, 1, 0, 10, 20, 0),
        (6, None, 0, 0, 9, 0),
        (6, None, 11, 0, 9, 0),
        (7, None, 0, 0, 9, 1),
        (8, 3, 0, 0, 5, 0),
    ]


def test_substitution_limit_for_short_items_depends_on_length(spark):
    items = [(size, make_random_text(size, size)) for size in range(1, 13)]
    cases = [
        (size, item, positions)
        for size, item in items
        for n_substitutions in range(3)
        for positions in combinations(range(size), n_substitutions)
    ]
    texts = [
        f"before {with_substitutions(item, positions)} after"
        for _, item, positions in cases
    ]
    assert collect_overlaps(spark, texts, items) == [
        (doc_id, size, 1, 0, size, len(positions))
        for doc_id, (size, _, positions) in enumerate(cases)
        if len(positions) <= (size >= 7)
    ]


def test_detects_short_item_without_whitespace(spark):
    # The question is synthetic test data.
    item = "小明有三个苹果，又买了五个，他现在有几个苹果？"
    assert collect_overlaps(spark, [f"问题：{item}"], [(1, item)]) == [
        (0, 1, 1, 0, 3, 0)
    ]


def test_random_overlaps_match_brute_force(shuffling_spark):
    rng = random.Random(5)
    texts, items = ([rng.choices("ab", k=size) for _ in range(6)] for size in (45, 18))
    expected = {
        (doc_id, item_id, doc_start - item_start)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for doc_start in range(len(text) - 12)
        for item_start in range(len(item) - 12)
        if sum(
            text[doc_start + offset] != item[item_start + offset]
            for offset in range(13)
        )
        <= 2
    }
    actual = collect_overlaps(
        shuffling_spark,
        [" ".join(text) for text in texts],
        list(enumerate(map(" ".join, items))),
    )
    assert expected and sorted((*row[:2], row[2] - row[3]) for row in actual) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "texts, items",
    [([], [(1, make_random_text(1, 20))]), ([make_random_text(1, 20)], [])],
)
def test_empty_input_returns_no_rows(spark, texts, items):
    assert collect_overlaps(spark, texts, items) == []


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask survives"):
        SeedFamily(masks=("1111111",))
