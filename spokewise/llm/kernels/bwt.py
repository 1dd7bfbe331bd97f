"""Build and merge Burrows-Wheeler transforms (BWTs) of sharded strings.

The merge refines an interleave of the shards' rows as in Holt and McMillan, "Merging of
multi-string BWTs with applications" (2014). As in Egidi and Manzini, "Lightweight BWT and LCP
merging via the Gap algorithm" (2017), the pass that first splits two adjacent rows gives the length
of their longest common prefix (LCP), and blocks that cannot change are skipped.
"""

from collections.abc import Sequence

import numpy as np

from spokewise.llm.kernels.ragged import Ragged, changes, lengths_to_offsets

# Bytes are stored as 1 to 256, so that the sentinel after each string sorts before all of them.
_SENTINEL = 0
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


def append_sentinels(strings: Ragged) -> np.ndarray:
    """Encode non-empty strings as symbols and append a sentinel to each."""
    return np.insert(
        strings.values.astype(np.uint16) + 1, strings.offsets[1:], _SENTINEL
    )


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of one shard by prefix doubling."""
    size = len(symbols)
    padded = np.concatenate([symbols, np.zeros(_SYMBOLS_PER_KEY, np.int64)])
    keys = np.zeros(size, np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size]

    order = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int64)
    slots = tied = np.arange(size)
    depth = _SYMBOLS_PER_KEY
    while len(tied):
        by_key = np.argsort(keys)
        order[slots] = tied = tied.take(by_key)
        is_start = changes(keys.take(by_key))
        ranks[tied] = np.maximum.accumulate(slots * is_start) + 1
        unresolved = np.flatnonzero(~(is_start & np.append(is_start[1:], True)))
        slots = slots.take(unresolved)
        tied = tied.take(unresolved)
        keys = ranks.take(tied) * (size + 1) + ranks.take(tied + depth)
        depth *= 2
    return order


def merge(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several transforms by the first ``depth`` symbols of their suffixes.

    Returns the global row indices in merged order, and each row's LCP length with the previous row,
    capped at ``depth``. No suffix is read: each pass buckets rows by their BWT symbol, which
    extends the sorted prefix by one. Sentinels never match.
    """
    symbols = np.concatenate(transforms)
    size = len(symbols)
    lf_mapping = np.empty(size, np.int64)
    for base, transform in zip(
        lengths_to_offsets([len(bwt) for bwt in transforms]), transforms
    ):
        lf_mapping[base + np.argsort(transform, kind="stable")] = base + np.arange(
            len(transform)
        )

    by_symbol = np.argsort(symbols, kind="stable")
    interleave = lf_mapping.take(by_symbol)
    first_column = symbols.take(by_symbol)
    is_start = changes(first_column) | (first_column == _SENTINEL)
    lcp = np.where(is_start, 0, depth)
    indices = np.arange(size)
    # A block of rows with equal prefixes is identified by its first slot in the interleave.
    rows, blocks = interleave.copy(), np.maximum.accumulate(indices * is_start)
    row_to_block = np.empty(size, np.int64)
    row_to_block[rows] = blocks

    for length in range(1, depth):
        preceding = symbols.take(rows)
        by_symbol = np.argsort(preceding, kind="stable")[
            np.count_nonzero(preceding == _SENTINEL) :
        ]
        rows = lf_mapping.take(rows).take(by_symbol)
        current_blocks = row_to_block.take(rows)
        is_start = changes(current_blocks)
        is_split = changes(blocks.take(by_symbol)) & ~is_start
        if not is_split.any():
            break
        # Only blocks that split in this pass can cause splits in the next one.
        block_indices = np.cumsum(is_start)
        block_has_split = np.zeros(block_indices[-1] + 1, bool)
        block_has_split[block_indices.compress(is_split)] = True
        active = np.flatnonzero(block_has_split.take(block_indices))
        rows, current_blocks, is_start, is_split = (
            x.take(active) for x in (rows, current_blocks, is_start, is_split)
        )

        positions = indices[: len(rows)]
        slots = current_blocks + positions - np.maximum.accumulate(positions * is_start)
        interleave[slots] = rows
        lcp[slots.compress(is_split)] = length
        row_to_block[rows] = blocks = np.maximum.accumulate(
            slots * (is_start | is_split)
        )
    return interleave, lcp


def find_repeated_starts(shards: Sequence[Ragged], length: int) -> np.ndarray:
    """Return a mask of the byte positions that start a repeated substring of ``length`` bytes."""
    texts = [append_sentinels(shard) for shard in shards]
    suffix_arrays = [suffix_array(text) for text in texts]
    interleave, lcp = merge(
        [text[order - 1] for text, order in zip(texts, suffix_arrays)], length
    )

    matches_previous = lcp >= length
    in_interval = matches_previous | np.append(matches_previous[1:], False)
    shard_offsets = lengths_to_offsets([len(text) for text in texts])
    positions = np.concatenate(
        [base + order for base, order in zip(shard_offsets, suffix_arrays)]
    )
    repeated = np.zeros(len(positions), bool)
    repeated[positions.take(interleave.compress(in_interval))] = True
    return repeated[np.concatenate(texts) != _SENTINEL]
