"""Minimizers: each window is represented by its anchor, the substring with the lowest hash.

Identical windows select the same anchor, and adjacent windows usually share one. See
Schleimer, Wilkerson and Aiken, "Winnowing" (2003), and Roberts et al. on minimizers (2004).
"""

from typing import NamedTuple

import numpy as np

from spokewise.llm.kernels.hashing import GOLDEN_GAMMA, window_hashes
from spokewise.llm.kernels.ragged import Ragged, changes

_POSITION_BITS = 16
_POSITION_MASK = np.uint32((1 << _POSITION_BITS) - 1)
_BLOCK_SIZE = 1 << (_POSITION_BITS - 1)
MAX_WINDOW = _BLOCK_SIZE


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor; positions are relative to each text."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    occurrences: np.ndarray


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the lowest-ranked hash in each window. Supports up to 65,536 hashes."""
    ranks = (hashes * GOLDEN_GAMMA >> np.uint64(32)).astype(np.uint32)
    minima = ranks & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint32)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima & _POSITION_MASK


def find_anchor_runs(texts: Ragged, window_size: int, anchor_size: int) -> AnchorRuns:
    """Group the texts' windows into runs by anchor, each run shorter than two windows.

    An anchor occurs more than once in a run only where the text is periodic.
    """
    run_starts = [np.empty(0, np.int64)]
    run_hashes = [np.empty(0, np.uint64)]
    for offset in range(0, len(texts.values) - window_size + 1, _BLOCK_SIZE):
        hashes = window_hashes(
            texts.values[offset : offset + _BLOCK_SIZE + window_size - 1], anchor_size
        )
        anchor_positions = sliding_argmin(hashes, window_size - anchor_size + 1)
        change_points = np.flatnonzero(changes(anchor_positions))
        run_starts.append(offset + change_points)
        run_hashes.append(hashes[anchor_positions[change_points]])
    run_starts = np.concatenate(run_starts)
    run_hashes = np.concatenate(run_hashes)

    # Drop the windows that cross a text boundary in the flat array.
    limits = np.maximum(texts.offsets[1:] - window_size + 1, texts.offsets[:-1])
    bounds = np.sort(np.concatenate([run_starts, texts.offsets, limits]))
    bounds = bounds[changes(bounds)]
    text_ids = texts.owners_at(bounds[:-1])
    valid = np.flatnonzero(bounds[:-1] < limits[text_ids])
    text_ids = text_ids[valid]
    anchors = run_hashes[np.searchsorted(run_starts, bounds[valid], "right") - 1]
    starts = bounds[valid] - texts.offsets[text_ids]
    ends = bounds[valid + 1] - texts.offsets[text_ids]

    group_starts = np.flatnonzero(
        changes(text_ids) | changes(anchors) | changes(starts // window_size)
    )
    counts = np.diff(group_starts, append=len(starts))
    hashes = anchors[group_starts].view(np.int64)
    return AnchorRuns(
        text_ids[group_starts],
        starts[group_starts],
        ends[group_starts + counts - 1],
        hashes,
        counts,
    )
