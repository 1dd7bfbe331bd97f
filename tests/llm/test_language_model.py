"""Tests for the language model's token counts, base scores, normalization and use of context."""

import math
import pickle
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from spokewise.llm.kernels import maxent
from spokewise.llm.kernels.hashing import mix
from spokewise.llm.kernels.words import encode_texts
from spokewise.llm.language_model import _Model, score_documents
from tests.llm import brute_force
from tests.llm.made_up import collect_by_id, make_documents_df, make_random_text

NUM_HELD_OUT_DOCS = 5


def score_texts(spark, texts, **options):
    documents = make_documents_df(spark, texts)
    return collect_by_id(
        score_documents(documents, col("doc_id") < NUM_HELD_OUT_DOCS, **options)
    )


def test_counts_and_base_scores_match_brute_force(shuffling_spark):
    texts = [f"The ÉTÉ {make_random_text(1, 9)} new", None, "", " \n", "unseen"]
    texts += [
        f"the THE the été {make_random_text(1, 5)}",
        "the\tend " * 20000,
        None,
        make_random_text(1, 300),
    ]
    tokens = [
        [word.lower() for word in brute_force.split_words(text)] + [None]
        for text in texts
    ]
    counts = Counter(
        token for document in tokens[NUM_HELD_OUT_DOCS:] for token in document
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    actual = score_texts(shuffling_spark, texts, frequent_words=4)
    assert len(actual) == len(texts)
    for doc_id, document in enumerate(tokens):
        n_known = sum(counts[token] > 0 for token in document)
        base_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in document
        )
        row = actual[doc_id]
        assert row[1:5] == (
            doc_id < NUM_HELD_OUT_DOCS,
            len(document),
            n_known,
            counts.total(),
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-10)
        assert -math.inf < row.score < 0


def test_skip_gram_features_improve_score_of_held_out_but_not_shuffled_text(spark):
    rng = random.Random(6)
    words = make_random_text(1, 12).split()

    def make_sentences() -> str:
        pairs = [(rng.choice(words), rng.choice("abcd")) for _ in range(100)]
        return " ".join(f"{word} {filler} {word}s" for word, filler in pairs)

    texts = [make_sentences() for _ in range(150)]
    texts[0] = " ".join(rng.sample(texts[1].split(), 300))
    actual = score_texts(spark, texts)
    # Log loss is 100 * log10(12 * 4 * 12) = 276 given only the previous word, 168 given all words.
    assert -230 < actual[1].score < -168
    assert actual[0].score < actual[0].base_score == pytest.approx(actual[1].base_score)


@pytest.mark.parametrize("options", [{}, {"frequent_words": 4}])
def test_uses_every_word_of_large_vocabulary_as_context_and_target(spark, options):
    rng, size = random.Random(7), 1500

    def make_word_pairs(offset: int) -> str:
        return " ".join(
            f"a{n}ing b{(n + offset) % size}ing" for n in rng.sample(range(size), size)
        )

    actual = score_texts(
        spark, [make_word_pairs(1), *(make_word_pairs(0) for _ in range(80))], **options
    )
    assert actual[0].base_score == pytest.approx(actual[1].base_score)
    # All words share a suffix, so only whole-word features can make the right pair 10x as likely.
    assert actual[1].score > actual[0].score + size


@pytest.mark.parametrize("size", [1, 2, 5, 3000])
def test_word_probabilities_sum_to_one(size):
    rng = np.random.default_rng(size)
    masses = 1 / np.arange(1, size + 1)
    tree = maxent.ClassTree.over(masses, np.arange(size) % 7, 4)
    features = np.tile(np.uint32([[3], [99]]), size)

    def compute_probabilities(weights: np.ndarray) -> np.ndarray:
        log_probs = np.zeros(size)
        for indices, batch in tree.steps(features, np.arange(size), len(weights)):
            log_probs[indices] += maxent.log10_likelihoods(weights, *batch)
        return 10**log_probs

    assert compute_probabilities(np.zeros((64, 4))) == pytest.approx(
        masses / masses.sum(), rel=1e-5
    )
    assert compute_probabilities(rng.normal(size=(64, 4))).sum() == pytest.approx(1)


@pytest.mark.parametrize("lengths", [[1, 1], [3, 1], [4, 16, 1], [2, 7, 130, 5001, 1]])
def test_run_length_encoded_tree_matches_per_word_tree(lengths):
    masses = np.arange(len(lengths))[::-1] + 0.1
    words = np.arange(sum(lengths))
    word_tree = maxent.ClassTree.over(
        np.repeat(masses, lengths), np.zeros_like(words), 4
    )
    run_tree = maxent.ClassTree.over_runs(masses, np.array(lengths), 4)
    classes = np.arange(len(word_tree.bias))
    assert np.array_equal(run_tree.word_cells.take(words), word_tree.word_cells)
    assert np.array_equal(run_tree.class_cells.take(classes), word_tree.class_cells)
    assert np.array_equal(run_tree.bias.take(classes), word_tree.bias)


def test_tree_stays_compact_and_covers_billions_of_rare_words():
    masses = np.array([3.1, 2.1, 1.1, 0.1])
    lengths = np.array([10**8, 10**9, 10**10, 1])
    tree = maxent.ClassTree.over_runs(masses, lengths, 16)
    assert len(pickle.dumps(tree)) < 100_000
    log_probs = np.zeros(4)
    for indices, batch in tree.steps(
        np.zeros((1, 4), np.uint32), lengths.cumsum() - 1, 8
    ):
        log_probs[indices] += maxent.log10_likelihoods(np.zeros((8, 16)), *batch)
    assert log_probs == pytest.approx(np.log10(masses / (masses @ lengths)))


def test_weights_are_not_collected_to_driver(spark):
    architecture = maxent.Architecture(row_bits=18)
    tracemalloc.start()
    try:
        row = score_texts(
            spark, [make_random_text(1, 200)] * 20, architecture=architecture
        )[0]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert row.score > row.base_score
    assert peak_bytes < architecture.zero_weights(row.train_tokens).nbytes / 2


def test_softmax_stays_normalized_and_learns_repeated_target():
    softmax = maxent.Softmax.starting_from(np.zeros((8, 4), np.float32))
    bias = np.log([0.1, 0.2, 0.3, 0.4]).astype(np.float32)
    rows = np.tile([[1], [5]], 100)
    for _ in range(50):
        softmax.descend(bias, rows, np.zeros(100, int))
    probs = 10 ** maxent.log10_likelihoods(
        softmax.weights, bias, rows[:, :4], np.arange(4)
    )
    assert probs.sum() == pytest.approx(1) and probs[0] > 0.95


def make_random_examples(count: int) -> tuple[maxent.ClassTree, np.ndarray, np.ndarray]:
    """Return a class tree, one low- and one high-cardinality feature, and target words."""
    rng = np.random.default_rng(count)
    masses = 1 / np.arange(1, 3001)
    tree = maxent.ClassTree.over(masses, np.arange(3000) % 7, 16)
    features = rng.integers(0, [[50], [2**32]], (2, count)).astype(np.uint32)
    return tree, features, rng.choice(3000, count, p=masses / masses.sum())


@pytest.mark.parametrize("count", [1, 70_000])
def test_training_with_precomputed_use_counts_matches_plain_gradient_descent(count):
    tree, features, words = make_random_examples(count)
    weights = np.zeros((1 << 15, 16), np.float32)
    use_counts = np.zeros(1 << 15, np.float32)
    softmax = maxent.Softmax.starting_from(weights.copy())
    softmax.learn(batch for _, batch in tree.steps(features, words, len(weights)))

    for start in range(0, count, 4096):
        batch_slice = slice(start, start + 4096)
        for _, (bias, rows, targets) in tree.steps(
            features[:, batch_slice], words[batch_slice], len(weights)
        ):
            exp_logits = np.exp(np.clip(weights[rows].sum(axis=0) + bias, -40, 40))
            gradient = exp_logits * (-1 / np.einsum("ij->i", exp_logits))[:, None]
            gradient[np.arange(len(targets)), targets] += 1
            batch_counts = np.bincount(rows.ravel(), minlength=len(use_counts)).astype(
                np.float32
            )
            learning_rates = 1 / (6 + 0.1 * use_counts + batch_counts)
            np.add.at(weights, rows, learning_rates[rows, None] * gradient)
            use_counts += batch_counts
    assert np.array_equal(softmax.weights, weights) and np.array_equal(
        softmax.uses, use_counts
    )


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_long_batch(count: int = 50_001) -> tuple[np.ndarray, ...]:
    """Return weights and a three-template batch whose first and last examples share weight rows."""
    rng = np.random.default_rng(count)
    weights = rng.standard_normal((3 * count, 16), np.float32)
    rows = rng.permutation(3 * count).reshape(3, count)
    rows[:, -100:] = rows[:, :100]
    return (
        weights,
        rng.standard_normal((count, 16), np.float32),
        rows,
        rng.integers(0, 16, count),
    )


def test_large_batch_is_trained_in_chunks_as_single_gradient_step():
    weights, bias, rows, targets = make_long_batch()
    softmax = maxent.Softmax.starting_from(weights.copy())
    _, peak_bytes = measure_peak_memory(softmax.descend, bias, rows, targets)

    exp_logits = np.exp(weights[rows].sum(axis=0) + bias)
    gradient = exp_logits * (-1 / np.einsum("ij->i", exp_logits))[:, None]
    gradient[np.arange(len(targets)), targets] += 1
    learning_rates = 1 / (6 + np.bincount(rows.ravel()).astype(np.float32))
    np.add.at(weights, rows, learning_rates[rows, None] * gradient)
    assert np.array_equal(softmax.weights, weights)
    assert peak_bytes < weights[rows].nbytes / 3


def test_large_batch_is_scored_in_chunks():
    weights, bias, rows, targets = make_long_batch()
    actual, peak_bytes = measure_peak_memory(
        maxent.log10_likelihoods, weights, bias, rows, targets
    )

    exp_logits = np.exp(weights[rows].sum(axis=0) + bias)
    probs = exp_logits[np.arange(len(targets)), targets] / np.einsum(
        "ij->i", exp_logits
    )
    assert np.array_equal(actual, np.log10(probs))
    assert peak_bytes < exp_logits.nbytes / 3


def test_chunk_is_scored_in_one_pass_per_tree_level(monkeypatch):
    tree, features, words = make_random_examples(60_000)
    n_levels = len(list(tree.steps(features[:, :3000], np.arange(3000), 8)))
    calls, score_fn = [], maxent.log10_likelihoods
    monkeypatch.setattr(
        maxent, "log10_likelihoods", lambda *args: calls.append(1) or score_fn(*args)
    )
    model = _Model(tree, maxent.Architecture(templates=((1,),)), len(words))
    actual = model.log10_likelihoods(features, words)
    assert np.allclose(10**actual * (words + 1), 1 / np.sum(1 / np.arange(1, 3001)))
    assert len(calls) == n_levels


def test_features_hash_preceding_words_within_same_document():
    templates = ((1,), (1, 2), (1, 2, 4), (2,), (2, 1), (), (3,))
    tokens = maxent.tokenize_texts(
        encode_texts(["", "one", make_random_text(1, 9), "two words", ""])
    )
    features = maxent.Architecture(templates, ()).features(tokens)
    for actual, template in zip(features, templates, strict=True):
        for position, doc_start in enumerate(tokens.offsets[tokens.owners]):
            expected = np.zeros(1, np.uint64)
            for context_pos in (position - distance for distance in template):
                expected = mix(
                    expected
                    + (tokens.values[context_pos] if context_pos >= doc_start else 0)
                )
            assert actual[position] == expected.astype(np.uint32)[0]


def test_word_hashes_are_reused_across_context_distances(monkeypatch):
    tokens = maxent.tokenize_texts(encode_texts([make_random_text(1, 9), "two words"]))
    hash_input_sizes = []
    monkeypatch.setattr(
        maxent,
        "mix",
        lambda values: hash_input_sizes.append(len(values)) or mix(values),
    )
    maxent.Architecture(((1,), (1, 2), (2,), (3,)), ()).features(tokens)
    # One pass for unigrams and one for bigrams.
    assert hash_input_sizes == [len(tokens.values)] * 2


def test_handles_empty_training_set_and_empty_input(spark):
    row = score_texts(spark, ["only held out"])[0]
    assert (row.n_known, row.train_tokens, row.base_score) == (
        0,
        0,
        0,
    ) and row.score < 0
    assert score_texts(spark, []) == {}
