"""Tests for token id parity with the tokenizer, packing round trips and genetic bin packing."""

import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokewise.errors import InputError
from spokewise.llm import packing
from spokewise.llm.kernels import tokenizing
from spokewise.llm.kernels.genetic import Island
from spokewise.llm.kernels.words import encode_texts
from tests.llm.made_up import collect_by_id, make_documents_df, make_random_text

CHARACTERS = st.sampled_from("aZ1 \t\n.,!'<|>éÉßΣİ́ \x1c\x00日") | st.text(max_size=2)
FRAGMENTS = st.sampled_from(["'s", "'LL", "The", "<|endoftext|>", "<|EndOfText|>"])
TEXTS = st.lists(st.lists(CHARACTERS | FRAGMENTS).map("".join), min_size=1)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    "name, kind",
    [
        ("word_bpe_49k.json", tokenizing.WordEncoder),
        ("byte_bpe_50k.json", tokenizing.TextEncoder),
    ],
)
def test_token_ids_match_tokenizer_with_small_cache(name, kind, monkeypatch):
    monkeypatch.setattr(tokenizing, "_SLOT_BITS", 4)
    monkeypatch.setattr(tokenizing, "_POOL_IDS", 64)
    encoder = tokenizing.encoder_for(
        Path(tokenizer_path(name)).read_text(encoding="utf-8")
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    assert type(encoder) is kind

    @settings(max_examples=300, deadline=None, database=None)
    @given(TEXTS)
    def assert_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in encoder.encode(encode_texts(texts))] == expected

    assert_ids_match()


def test_documents_round_trip_through_packed_sequences(spark):
    texts = ["a " * 63, "a " * 64, None, "", make_random_text(1, 3000)]
    texts += [make_random_text(n, n % 14) for n in range(150)]
    pieces_df = packing.tokenize_and_split(
        make_documents_df(spark, texts), tokenizer_path(), 1, capacity=64
    )
    packed_df = packing.pack_pieces(
        pieces_df, 64, packing.EvolutionConfig(region_pieces=200)
    )
    sequences = collect_by_id(packing.assemble_sequences(packed_df), "sequence_id")
    ids = {
        sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for sequence_id, row in sequences.items()
    }

    restored = [[] for _ in texts]
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == 64 * row.piece == len(restored[row.doc_id])
        restored[row.doc_id] += ids[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    assert restored == [tokenizer.encode(text or "").ids + [1] for text in texts]
    assert max(map(len, ids.values())) == 64
    assert sum(map(len, ids.values())) == sum(map(len, restored)) > 0.98 * 64 * len(ids)


def test_tokenizer_is_built_once_per_worker(spark, tmp_path, monkeypatch):
    log_path = tmp_path / "builders"
    num_tasks = 6 * spark.sparkContext.defaultParallelism

    def log_and_build_encoder(definition: str) -> tokenizing.TextEncoder:
        with log_path.open("a") as file:
            file.write(f"{os.getpid()}\n")
        return tokenizing.encoder_for(definition)

    monkeypatch.setattr(packing, "encoder_for", log_and_build_encoder)
    documents_df = spark.range(num_tasks, numPartitions=num_tasks).selectExpr(
        "id doc_id", "'Page ' || id text"
    )
    actual = collect_by_id(
        packing.tokenize_and_split(documents_df, tokenizer_path(), 1)
    )
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for doc_id in range(num_tasks):
        expected = tokenizer.encode(f"Page {doc_id}").ids + [1]
        assert np.frombuffer(actual[doc_id].ids, "<u4").tolist() == expected
    worker_pids = log_path.read_text().split()
    assert len(worker_pids) == len(set(worker_pids))


def make_triplet_lengths(num_bins: int) -> np.ndarray:
    """Return lengths that exactly fill ``num_bins`` bins of capacity 1000, three items per bin.

    Best fit does not find this optimal packing.
    """
    rng = np.random.default_rng(7)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second])


def test_crossover_assigns_each_item_once_within_bin_capacity():
    lengths = make_triplet_lengths(30)
    island = Island(lengths, 1000, seed=[1])
    recipient, donor = (
        island.best_fit(np.full(len(lengths), -1), noise) for noise in (0, 1)
    )
    for _ in range(50):
        recipient = island.cross(recipient, donor)
        bin_loads = np.bincount(recipient, lengths)
        assert 0 < bin_loads.min() and bin_loads.max() <= 1000


def test_genetic_packing_outperforms_best_fit_decreasing(shuffling_spark):
    lengths = make_triplet_lengths(40)
    greedy_bin_count = (
        Island(lengths, 1000, seed=[0]).best_fit(np.full(len(lengths), -1), 0).max() + 1
    )
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths.tolist())]
    pieces_df = shuffling_spark.createDataFrame(
        rows, "doc_id long, piece int, length long"
    )
    packed_df = packing.pack_pieces(
        pieces_df, 1000, packing.EvolutionConfig(children_per_epoch=600)
    )
    assert packed_df.select("sequence_id").distinct().count() <= greedy_bin_count - 3


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    empty_df = packing.tokenize_and_split(
        make_documents_df(spark, []), tokenizer_path(), 1
    )
    assert packing.pack_pieces(empty_df).count() == 0
    with pytest.raises(InputError, match="length"):
        packing.pack_pieces(
            spark.range(1).selectExpr("id doc_id", "0 piece", "9 length"), 8
        )
