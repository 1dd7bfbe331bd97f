"""64-bit hashes of byte spans and of sliding windows, and a lookup table for them."""

import numpy as np

from spokewise.llm.kernels.ragged import Ragged, lengths_to_offsets, concat_ranges

# The odd constants of the SplitMix64 generator: its increment and its two multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    mixed = values >> np.uint64(30)
    mixed ^= values
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        blocks = uint64_view[positions] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        return mix(blocks + remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        extra_blocks = (lengths[long_spans] - 1) >> 3
        span_ids = np.repeat(long_spans, extra_blocks)
        offsets = 8 * concat_ranges(1, extra_blocks)
        tail_hashes = hash_blocks(
            starts[span_ids] + offsets, lengths[span_ids] - offsets
        )
        hashes[long_spans] = mix(
            hashes[long_spans]
            + np.add.reduceat(tail_hashes, lengths_to_offsets(extra_blocks)[:-1])
        )
    return hashes


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` values by repeatedly doubling the covered span."""
    hashes = values.astype(np.uint64, copy=False)
    span = 1
    while span < width:
        step = min(span, width - span)
        combined = hashes[:-step] * (_FIRST_MULTIPLIER + np.uint64(2 * span))
        combined ^= combined >> np.uint64(31)
        combined += hashes[step:]
        hashes, span = combined, span + step
    return hashes


def windows_of(sequences: Ragged, width: int) -> Ragged:
    """Return the window hashes of each sequence; sequences shorter than ``width`` have none."""
    starts = sequences.offsets[:-1]
    hashes = Ragged(window_hashes(sequences.values, width), sequences.offsets)
    return hashes.cut(starts, starts + np.maximum(sequences.lengths - width + 1, 0))


class HashIndex:
    """A static index for constant-time hash lookups, using a directory keyed by leading bits."""

    def __init__(self, keys: np.ndarray):
        order = np.argsort(keys, kind="stable")
        prefix_bits = max(len(keys).bit_length() + 1, 16)
        self._shift = np.uint64(64 - prefix_bits)
        self._keys = np.append(keys[order], np.uint64(2**64 - 1))
        self._places = np.append(order, -1).astype(np.int32)
        prefixes = np.arange(1 << prefix_bits, dtype=np.uint64) << self._shift
        self._directory = np.searchsorted(self._keys, prefixes).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash's first occurrence in the keys, or -1 if it is absent."""
        slots = self._directory.take((hashes >> self._shift).view(np.int64)).astype(
            np.int64
        )
        pending = np.flatnonzero(self._keys.take(slots) < hashes)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._keys.take(slots[pending]) < hashes[pending]]
        return np.where(self._keys.take(slots) == hashes, self._places.take(slots), -1)
