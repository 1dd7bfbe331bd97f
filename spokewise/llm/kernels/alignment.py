"""Banded Smith-Waterman local alignment of two word sequences."""

from typing import NamedTuple

import numpy as np

_MATCH, _MISMATCH, _GAP = 2, 1, 1


class Alignment(NamedTuple):
    """An alignment score and the ascending positions of matching words in the pattern and text."""

    score: int
    pattern_positions: list[int]
    text_positions: list[int]


def align(pattern: np.ndarray, text: np.ndarray, diagonal: int, band: int) -> Alignment:
    """Return the best alignment with pattern word ``i`` within ``band`` of ``diagonal + i``."""
    cols = np.arange(2 * band + 1)
    positions = np.arange(len(pattern))[:, None] + (diagonal - band) + cols
    in_bounds = (positions >= 0) & (positions < len(text))
    is_match = (text.take(positions, mode="clip") == pattern[:, None]) & in_bounds
    match_scores = np.where(is_match, _MATCH, -_MISMATCH)

    scores = np.zeros((len(pattern) + 1, len(cols) + 1), np.int64)
    for row, match_row in enumerate(match_scores):
        best = np.maximum(
            np.maximum(scores[row, :-1] + match_row, scores[row, 1:] - _GAP), 0
        )
        # Gaps that skip text words run along the row, so one cumulative maximum scores them all.
        scores[row + 1, :-1] = np.maximum.accumulate(best + _GAP * cols) - _GAP * cols

    row, col = divmod(int(scores.argmax()), scores.shape[1])
    alignment = Alignment(int(scores[row, col]), [], [])
    while score := scores[row, col]:
        if score == scores[row - 1, col] + match_scores[row - 1, col]:
            row -= 1
            if is_match[row, col]:
                alignment.pattern_positions.append(row)
                alignment.text_positions.append(int(positions[row, col]))
        elif score == scores[row - 1, col + 1] - _GAP:
            row, col = row - 1, col + 1
        else:
            col -= 1
    alignment.pattern_positions.reverse()
    alignment.text_positions.reverse()
    return alignment
