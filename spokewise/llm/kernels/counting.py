"""Map-side key counting, to avoid shuffling every occurrence of a frequent key."""

from collections.abc import Iterable, Iterator

import numpy as np

from spokewise.llm.kernels.ragged import changes

_KEYS_PER_BATCH = 1 << 22


def count_keys(chunks: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct keys, as signed 64-bit integers, and their counts per bounded batch."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk)
        if size >= _KEYS_PER_BATCH:
            yield _flush_counts(buffer)
            size = 0
    if buffer:
        yield _flush_counts(buffer)


def _flush_counts(buffer: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate(buffer).view(np.int64)
    buffer.clear()
    keys.sort()
    starts = np.flatnonzero(changes(keys))
    return keys[starts], np.diff(starts, append=len(keys))
