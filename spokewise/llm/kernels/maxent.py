"""Maximum-entropy language model with feature hashing and a hierarchical softmax.

Words are the leaves of a class tree built from their suffixes and frequencies. Each step from the
root to a word is a softmax over summed weights, which are looked up by hashing the class together
with the context words. See Goodman, "Classes for fast maximum entropy training" (2001), and
Mikolov et al., "Strategies for training large scale language models" (2011).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice, pairwise

import numpy as np

from spokewise.llm.kernels.hashing import GOLDEN_GAMMA, mix
from spokewise.llm.kernels.ragged import Ragged, lengths_to_offsets, concat_ranges
from spokewise.llm.kernels.words import split_on_whitespace, lower_ascii

END_TOKEN = GOLDEN_GAMMA

ENDINGS = 1024
_ENDING_BITS = np.uint64(ENDINGS - 1)
_SCATTER = np.uint32(0x9E3779B1)
_TOKENS_PER_BATCH = 4096
TOKENS_AT_ONCE = 16 * _TOKENS_PER_BATCH
_BATCHES_AT_ONCE = 48
# Batches are processed in chunks whose weight rows fit in the CPU cache.
_STEPS_TRAINED_AT_ONCE, _STEPS_SCORED_AT_ONCE = 1400, 2048
_CACHE_LINE_BYTES = 64

# A row's learning rate is 1 / (PRIOR + CURVATURE * previous uses + uses in the batch): a diagonal
# Newton step under a Gaussian prior, damped so that a batch of one repeated word cannot overshoot.
_PRIOR, _CURVATURE = 6.0, 0.1
_ONE, _MAX_SCORE = np.float32(1), np.float32(40)

# For each row lookup in a batch: its learning rate, and whether the row is repeated in the batch.
_LearningRates = tuple[np.ndarray, np.ndarray]


def tokenize_texts(texts: Ragged) -> Ragged:
    """Hash each text's words and append ``END_TOKEN``. The low bits encode the word's suffix."""
    words = split_on_whitespace(lower_ascii(texts))
    last = words.ends - 1
    second_last = np.maximum(words.ends - 2, words.starts)
    suffixes = words.data.take(second_last) * np.uint64(37) + words.data.take(last)
    tokens = words.hashes().values & ~_ENDING_BITS | suffixes & _ENDING_BITS
    offsets = words.offsets + np.arange(len(words.offsets))
    return Ragged(np.insert(tokens, words.offsets[1:], END_TOKEN), offsets)


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters.

    Each template lists the look-back distances of one feature's context words; the defaults are
    the bigram, the trigram and two skip-grams. ``ending_templates`` add suffix features, which
    generalize to unseen words. Each template hashes into ``2 ** row_bits`` weight rows; by default
    the row count grows with the square root of the training token count, like vocabulary size.
    Each class has ``class_size`` children, which are words or subclasses.
    """

    templates: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    ending_templates: tuple[tuple[int, ...], ...] = ((1,),)
    class_size: int = 16
    ending_groups: int = 96
    row_bits: int | None = None

    def zero_weights(self, train_tokens: int) -> np.ndarray:
        """Return a zero-initialized weight matrix sized for the training token count."""
        bits = self.row_bits or max(train_tokens.bit_length() // 2 + 5, 15)
        return _aligned_zeros(
            len(self.templates + self.ending_templates) << bits, self.class_size
        )

    def groups_of(self, tokens: np.ndarray) -> np.ndarray:
        """Assign each word to a subtree by suffix; the most frequent words each get their own.

        ``tokens`` must be sorted by descending frequency.
        """
        groups = (tokens & _ENDING_BITS).astype(np.int64) % self.ending_groups
        frequent = np.arange(
            min(self.class_size**2 - self.ending_groups - 1, len(tokens))
        )
        groups[frequent] = self.ending_groups + frequent
        return groups

    def features(self, tokens: Ragged) -> np.ndarray:
        """Return the context hash of each token, with one row per template."""
        suffixes = Ragged(tokens.values | ~_ENDING_BITS, tokens.offsets)
        hashes = chain(
            _context_hashes(tokens, self.templates),
            _context_hashes(suffixes, self.ending_templates),
        )
        return np.stack([feature.astype(np.uint32) for feature in hashes])


def _context_hashes(
    words: Ragged, templates: tuple[tuple[int, ...], ...]
) -> Iterator[np.ndarray]:
    """Yield each template's context hashes, reusing the previous template's if it is a prefix.

    Other templates start from a unigram hash, which is independent of the look-back distance.
    """

    def lag(values: np.ndarray, distance: int) -> np.ndarray:
        shifted = np.roll(values, distance)
        shifted[
            concat_ranges(words.offsets[:-1], words.lengths.clip(0, max(distance, 0)))
        ] = 0
        return shifted

    if not templates:
        return
    prefix, unigrams = (), mix(words.values)
    for template in templates:
        if not prefix or template[: len(prefix)] != prefix:
            prefix = template[:1]
            hashes = lag(unigrams, *prefix) if prefix else np.zeros_like(unigrams)
        for distance in template[len(prefix) :]:
            combined = lag(words.values, distance)
            combined += hashes
            hashes = mix(combined)
        prefix = template
        yield hashes


@dataclass(frozen=True)
class _RunLengthArray:
    """Run-length encoded array, stored as the start index and first value of each run.

    Values within a run are constant, or increase by one if ``rising`` is set.
    """

    starts: np.ndarray
    firsts: np.ndarray
    rising: bool

    def take(self, indices: np.ndarray, axis: int = 0) -> np.ndarray:
        runs = np.searchsorted(self.starts, indices, "right") - 1
        values = self.firsts.take(runs, axis=axis)
        return values + (indices - self.starts.take(runs)) if self.rising else values


@dataclass(frozen=True)
class ClassTree:
    """Class hierarchy: a Huffman tree over word groups, with a Huffman subtree for each group.

    ``bias`` has one row per class, holding the log priors of its children. The cell of a word or
    class is its flat index into ``bias``; the root's cell is -1.
    """

    size: int
    bias: np.ndarray | _RunLengthArray
    word_cells: np.ndarray | _RunLengthArray
    class_cells: np.ndarray | _RunLengthArray

    @classmethod
    def over(cls, freqs: np.ndarray, groups: np.ndarray, size: int) -> "ClassTree":
        """Build the tree from positive word frequencies; frequent words get the shortest paths."""
        children, priors, n_nodes = [], [], len(freqs)

        def build_subtree(nodes: np.ndarray, weights: np.ndarray) -> tuple[int, float]:
            nonlocal n_nodes
            padding = (0, (1 - len(nodes)) % (size - 1))
            nodes, weights = np.pad(nodes, padding, constant_values=-1), np.pad(
                weights, padding
            )
            while len(nodes) > 1:
                order = np.argsort(weights, kind="stable")
                nodes, weights = nodes[order], weights[order]
                n_merged = (
                    np.searchsorted(weights, weights[:size].sum(), "right")
                    // size
                    * size
                )
                child_weights = weights[:n_merged].reshape(-1, size)
                sums = child_weights.sum(axis=1)
                children.append(nodes[:n_merged].astype(np.int32))
                priors.append((child_weights / sums[:, None]).astype(np.float32))
                nodes = np.append(nodes[n_merged:], n_nodes + np.arange(len(sums)))
                weights = np.append(weights[n_merged:], sums)
                n_nodes += len(sums)
            return nodes[0], weights[0]

        order = np.argsort(groups, kind="stable")
        grouped = np.split(order, np.flatnonzero(np.diff(groups[order])) + 1)
        roots = [build_subtree(words, freqs[words]) for words in grouped]
        # A single-word vocabulary still needs a class, so add a padding sibling to force one.
        build_subtree(*map(np.array, zip(*roots, *[(-1, 0.0)] * (len(freqs) == 1))))
        cells, node_ids = np.full(n_nodes, -1, np.int32), np.concatenate(children)
        cells[node_ids[node_ids >= 0]] = np.flatnonzero(node_ids >= 0)
        bias = np.log(np.maximum(np.concatenate(priors), 1e-30))
        return cls(size, bias, cells[: len(freqs)], cells[len(freqs) :])

    @classmethod
    def over_runs(
        cls, freqs: np.ndarray, lengths: np.ndarray, size: int
    ) -> "ClassTree":
        """Build a single-group tree like :meth:`over`, from run-length encoded frequencies.

        Words of equal frequency form identical classes, so memory scales with the number of runs
        rather than the number of words.
        """
        n_words = int(lengths.sum())
        padding = (1 - n_words) % (size - 1) if n_words > 1 else size - 1
        nodes = lengths_to_offsets(lengths)[:-1]
        weights = freqs
        if padding:
            nodes = np.append(nodes, -padding)
            weights = np.append(weights, 0)
            lengths = np.append(lengths, padding)
        node_ids = []
        cells = []
        classes = []
        priors = []
        n_classes = 0
        while lengths.sum() > 1:
            order = np.argsort(weights, kind="stable")
            nodes = nodes[order]
            weights = weights[order]
            offsets = lengths_to_offsets(lengths[order])
            starts = offsets[:-1]
            weight_at = _RunLengthArray(offsets[:-1], weights, rising=False).take
            cutoff = np.searchsorted(weights, weight_at(np.arange(size)).sum(), "right")
            n_merged = offsets[cutoff] // size * size
            merged_starts = starts[starts < n_merged]
            has_remainder = offsets[1:] > n_merged
            node_ids.append(nodes[: len(merged_starts)])
            cells.append(n_classes * size + merged_starts)
            # A class whose children span a run boundary becomes its own run.
            bounds = np.unique(
                np.concatenate(
                    [
                        merged_starts // size,
                        -(-merged_starts // size),
                        [n_merged // size],
                    ]
                )
            )
            child_weights = weight_at(bounds[:-1, None] * size + np.arange(size))
            sums = child_weights.sum(axis=1)
            classes.append(n_classes + bounds[:-1])
            priors.append((child_weights / sums[:, None]).astype(np.float32))
            consumed = np.maximum(n_merged - starts, 0)
            nodes = np.append((nodes + consumed)[has_remainder], n_words + classes[-1])
            weights = np.append(weights[has_remainder], sums)
            lengths = np.append(
                (np.diff(offsets) - consumed)[has_remainder], np.diff(bounds)
            )
            n_classes += n_merged // size
        node_ids = np.concatenate([*node_ids, nodes])
        cells = np.concatenate([*cells, [-1]])
        order = np.argsort(node_ids)
        bias = np.log(np.maximum(np.concatenate(priors), 1e-30))
        return cls(
            size,
            _RunLengthArray(np.concatenate(classes), bias, rising=False),
            _RunLengthArray(node_ids[order], cells[order], rising=True),
            _RunLengthArray(node_ids[order] - n_words, cells[order], rising=True),
        )

    def steps(
        self,
        features: np.ndarray,
        words: np.ndarray,
        n_rows: int,
        tokens: int = _TOKENS_PER_BATCH,
    ) -> Iterator[tuple[np.ndarray, tuple]]:
        """Yield the steps on the words' paths as ``(positions, (bias, rows, outcomes))`` batches.

        Each batch covers one tree level, counted from the leaves, for up to ``tokens`` tokens.
        """
        for chunk_start in range(0, len(words), TOKENS_AT_ONCE):
            positions = np.arange(
                chunk_start, min(chunk_start + TOKENS_AT_ONCE, len(words))
            )
            batch_offsets = np.append(positions[::tokens], len(words))
            levels = list(self._levels(features, words, positions, n_rows))
            bounds = [
                pairwise(level[0].searchsorted(batch_offsets).tolist())
                for level in levels
            ]
            for batch in zip(*bounds):
                for (start, end), (positions, classes, rows, outcomes) in zip(
                    batch, levels
                ):
                    if start < end:
                        bias = self.bias.take(classes[start:end], axis=0)
                        yield positions[start:end], (
                            bias,
                            rows[:, start:end],
                            outcomes[start:end],
                        )

    def _levels(
        self, features: np.ndarray, words: np.ndarray, at: np.ndarray, n_rows: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Traverse the tree from the words at positions ``at`` up to the root.

        Yields the remaining positions and their classes, weight rows and outcomes at each level.
        """
        rows_per_template = n_rows // len(features)
        template_offsets = np.arange(0, n_rows, rows_per_template, dtype=np.uint32)[
            :, None
        ]
        cells = self.word_cells.take(words.take(at))
        while len(at):
            classes = cells // self.size
            rows = features.take(at, axis=1, mode="wrap")
            rows ^= classes.astype(np.uint32) * _SCATTER
            rows *= _SCATTER
            rows >>= np.uint32(33 - rows_per_template.bit_length())
            rows += template_offsets
            outcomes = cells - classes * self.size
            classes = classes.astype(np.intp)
            yield at, classes, rows, outcomes
            cells = self.class_cells.take(classes)
            below_root = np.flatnonzero(cells >= 0)
            at = at.take(below_root)
            cells = cells.take(below_root)


@dataclass
class Softmax:
    """Hashed weight rows, with per-row usage counts for the current training task."""

    weights: np.ndarray
    uses: np.ndarray

    def __post_init__(self) -> None:
        self._scratch = _aligned_zeros(0, self.weights.shape[1])
        self._spreader = np.eye(2, dtype=np.float32).repeat(
            self.weights.shape[1], axis=1
        )
        self._whole_rows = self.weights.view(f"V{self.weights.strides[0]}").ravel()

    @classmethod
    def starting_from(cls, weights: np.ndarray) -> "Softmax":
        """Create a softmax that trains ``weights`` in place."""
        return cls(weights, np.zeros(len(weights), np.float32))

    def learn(self, batches: Iterable[tuple]) -> None:
        """Take one gradient step per batch, in order."""
        batches = iter(batches)
        while group := list(islice(batches, _BATCHES_AT_ONCE)):
            for batch, rates in zip(group, self._paces([rows for _, rows, _ in group])):
                self.descend(*batch, rates)

    def descend(
        self,
        bias: np.ndarray,
        rows: np.ndarray,
        outcomes: np.ndarray,
        rates: _LearningRates | None = None,
    ) -> None:
        """Take one gradient step on the log-likelihood of a batch. Templates must not share rows."""
        step_sizes, is_repeated = rates or next(self._paces([rows]))
        bias = _broadcast_bias(bias, outcomes)
        deferred = []
        for chunk in _balanced_slices(len(outcomes), _STEPS_TRAINED_AT_ONCE):
            row_ids = rows[:, chunk].astype(np.intp).ravel()
            (repeat_indices,) = is_repeated[:, chunk].ravel().nonzero()
            gathered, updates = self._two_buffers(len(row_ids))
            template_shape = len(rows), -1, gathered.shape[1]
            _gather_rows(self.weights, row_ids, out=gathered)
            gradient = _exp_scores(
                np.add.reduce(gathered.reshape(template_shape), initial=None),
                bias[chunk],
            )
            gradient *= (-_ONE / _row_sums(gradient))[:, None]
            np.add.at(gradient.ravel(), _flat_indices(gradient, outcomes[chunk]), _ONE)
            scaled = self._spread(step_sizes[:, chunk].ravel(), out=updates).reshape(
                template_shape
            )
            scaled *= gradient
            # Defer updates to repeated rows, because later chunks must still read the old weights.
            if len(repeat_indices):
                deferred.append(
                    (
                        row_ids.take(repeat_indices),
                        updates.take(repeat_indices, axis=0, mode="wrap"),
                    )
                )
            updates += gathered
            self._write_all_but(repeat_indices, row_ids, updates)
        # Repeated rows need a scatter-add; viewing weight pairs as complex numbers halves the work.
        for repeated_rows, deltas in deferred:
            for weight_pairs, delta_pairs in zip(
                self.weights.view(np.complex64).T, deltas.view(np.complex64).T
            ):
                np.add.at(weight_pairs, repeated_rows, delta_pairs)

    def _two_buffers(self, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Return two scratch buffers, reused across chunks so that they stay in the CPU cache."""
        if len(self._scratch) < 2 * rows:
            self._scratch = _aligned_zeros(2 * rows, self.weights.shape[1])
        return self._scratch[:rows], self._scratch[rows : 2 * rows]

    def _spread(self, step_sizes: np.ndarray, out: np.ndarray) -> np.ndarray:
        """Fill each row with its step size, using a matmul on row pairs to avoid a per-row loop."""
        n_paired = len(step_sizes) // 2 * 2
        row_pairs = out[:n_paired].reshape(-1, 2 * out.shape[1])
        np.matmul(step_sizes[:n_paired].reshape(-1, 2), self._spreader, out=row_pairs)
        out[-1] = step_sizes[-1]
        return out

    def _write_all_but(
        self, skipped: np.ndarray, rows: np.ndarray, values: np.ndarray
    ) -> None:
        """Write whole weight rows, except at the ``skipped`` positions, where ``rows`` is mutated.

        Skipped writes are redirected to one row that is restored afterwards, which is cheaper than
        filtering them out.
        """
        rows[skipped] = dummy_row = rows[skipped[:1]]
        backup = self._whole_rows[dummy_row]
        self._whole_rows[rows] = values.view(backup.dtype).ravel()
        self._whole_rows[dummy_row] = backup

    def _paces(self, batches: list[np.ndarray]) -> Iterator[_LearningRates]:
        """Update the row usage counts and yield the learning rates for each batch.

        Counts do not depend on weights, so they are precomputed one template at a time. This keeps
        them in the CPU cache, where each gradient step would otherwise evict them.
        """
        counts = [np.empty((2, *rows.shape), np.float32) for rows in batches]
        for template in range(len(batches[0])):
            for rows, count in zip(batches, counts):
                row_ids = rows[template].astype(np.intp)
                self.uses.take(row_ids, out=count[0, template], mode="wrap")
                np.add.at(self.uses, row_ids, _ONE)
                self.uses.take(row_ids, out=count[1, template], mode="wrap")
        for step_sizes, batch_uses in counts:
            batch_uses -= step_sizes
            step_sizes *= _CURVATURE
            step_sizes += _PRIOR
            step_sizes += batch_uses
            yield np.divide(_ONE, step_sizes, out=step_sizes), batch_uses != _ONE


def log10_likelihoods(
    weights: np.ndarray, bias: np.ndarray, rows: np.ndarray, outcomes: np.ndarray
) -> np.ndarray:
    """Return the log10 softmax probability of each outcome."""
    bias = _broadcast_bias(bias, outcomes)
    probs = np.empty(len(outcomes), weights.dtype)
    for chunk in _balanced_slices(len(outcomes), _STEPS_SCORED_AT_ONCE):
        row_ids = rows[:, chunk].astype(np.intp)
        scores = _gather_rows(weights, row_ids[0])
        for feature_rows in row_ids[1:]:
            scores += _gather_rows(weights, feature_rows)
        exp_scores = _exp_scores(scores, bias[chunk])
        probs[chunk] = exp_scores.take(
            _flat_indices(exp_scores, outcomes[chunk])
        ) / _row_sums(exp_scores)
    return np.log10(probs, out=probs)


def _aligned_zeros(rows: int, width: int) -> np.ndarray:
    # Rows are accessed randomly, and a row that straddles two cache lines costs two fetches.
    buffer = np.zeros(4 * rows * width + _CACHE_LINE_BYTES, np.uint8)
    aligned = buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][: 4 * rows * width]
    return aligned.view(np.float32).reshape(rows, width)


def _broadcast_bias(bias: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
    return bias if bias.ndim == 2 else np.broadcast_to(bias, (len(outcomes), len(bias)))


def _balanced_slices(length: int, max_size: int) -> list[slice]:
    """Split ``length`` items into the fewest near-equal slices of at most ``max_size``."""
    count = -(-length // max_size)
    return [slice(length * n // count, length * (n + 1) // count) for n in range(count)]


def _gather_rows(
    weights: np.ndarray, rows: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Gather weight rows, prefetching one element of each so that cache misses overlap."""
    weights.take(rows * weights.shape[1], mode="wrap")
    return weights.take(rows, axis=0, out=out, mode="wrap")


def _exp_scores(scores: np.ndarray, bias: np.ndarray) -> np.ndarray:
    scores += bias
    return np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE, out=scores), out=scores)


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij->i", matrix)


def _flat_indices(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return np.arange(0, matrix.size, matrix.shape[1]) + columns
