"""Shingling, similarity sketches and exact set intersection sizes.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast similarity sketching" (2017).
"""

import numpy as np

from spokewise.llm.kernels.hashing import GOLDEN_GAMMA, mix, windows_of
from spokewise.llm.kernels.ragged import Ragged, changes, lengths_to_offsets

_EMPTY_BIN = np.uint64(2**64 - 1)
_ROUND_BITS = np.uint64(16)
_COLUMNS_PER_BATCH = 2048


def shingle_sets(words: Ragged, width: int) -> Ragged:
    """Return each text's distinct ``width``-word shingle hashes; a shorter text is one shingle."""
    padding = np.maximum(width - words.lengths, 0) * (words.lengths > 0)
    if padding.any():
        padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
        words = Ragged(padded, lengths_to_offsets(words.lengths + padding))
    return windows_of(words, width).distinct()


def sketch(sets: Ragged, n_bins: int) -> np.ndarray:
    """Compute similarity sketches, with one row of ``n_bins`` bins per set.

    Two sets match in a bin with probability equal to their Jaccard similarity. Each round hashes
    every element to a bin and a value, and a bin keeps the minimum value from its earliest round.
    A set is done once all its bins are filled, which takes one round for a large set. After
    ``n_bins`` rounds, bins are assigned round-robin so that none stays empty. The fraction of
    matching bins satisfies the same Chernoff bounds as independent MinHashes.
    """
    bins = np.full((len(sets), n_bins), _EMPTY_BIN)
    elements, set_ids = sets.values, sets.owners
    n_rounds = 0
    while len(elements):
        # Later rounds never overwrite earlier ones, so rounds can be batched for small sets.
        rounds = np.arange(n_rounds, n_rounds + max(n_rounds // 2, 1), dtype=np.uint64)[
            :, None
        ]
        hashes = mix(elements + rounds * GOLDEN_GAMMA)
        hashed_bins = (hashes & np.uint64(0xFFFFFFFF)) * np.uint64(n_bins) >> np.uint64(
            32
        )
        bin_ids = np.where(
            rounds < n_bins, hashed_bins, rounds % np.uint64(n_bins)
        ).view(np.int64)
        values = rounds << (np.uint64(64) - _ROUND_BITS) | hashes >> _ROUND_BITS
        np.minimum.at(
            bins.reshape(-1), (set_ids * n_bins + bin_ids).ravel(), values.ravel()
        )
        unfilled = (bins == _EMPTY_BIN).any(axis=1).take(set_ids)
        elements = elements[unfilled]
        set_ids = set_ids[unfilled]
        n_rounds = n_rounds + len(rounds)
    return bins


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each sketch into ``n_bands`` equal LSH bands and return one hash per band."""
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for row in sketches.reshape(len(sketches), n_bands, -1).transpose(2, 0, 1):
        keys = mix(keys + row)
    return keys


def intersection_sizes(sets: Ragged, n_queries: int) -> np.ndarray:
    """Count the elements that each of the first ``n_queries`` sets shares with every other set."""
    order = np.argsort(sets.values)
    set_ids = sets.owners[order]
    is_first = changes(sets.values[order])
    starts = np.flatnonzero(is_first)
    set_counts = np.diff(starts, append=len(set_ids))
    is_relevant = (set_counts > 1) & (np.minimum.reduceat(set_ids, starts) < n_queries)
    postings = Ragged(
        set_ids[np.repeat(is_relevant, set_counts)],
        lengths_to_offsets(set_counts[is_relevant]),
    )

    sizes = np.zeros((n_queries, len(sets)), np.int64)
    columns = postings.owners
    for start in range(0, len(postings), _COLUMNS_PER_BATCH):
        end = min(start + _COLUMNS_PER_BATCH, len(postings))
        batch = slice(postings.offsets[start], postings.offsets[end])
        incidence = np.zeros((len(sets), end - start), np.float32)
        incidence[postings.values[batch], columns[batch] - start] = 1
        sizes += (incidence[:n_queries] @ incidence.T).astype(np.int64)
    return sizes
