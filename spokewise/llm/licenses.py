"""Detect license texts and notices in documents, including modified copies.

The templates' word trigrams are winnowed to fingerprints and stored in a broadcast inverted index.
Hits on nearby diagonals of the same template form a candidate, and a banded alignment around that
diagonal determines the match's coverage and position. The documents are read once and never
shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokewise.llm.corpus import select_texts, word_content
from spokewise.llm.kernels.alignment import Alignment, align
from spokewise.llm.kernels.hashing import HashIndex, window_hashes
from spokewise.llm.kernels.minimizers import MAX_WINDOW, sliding_argmin
from spokewise.llm.kernels.ragged import Ragged, changes, concat_ranges
from spokewise.llm.kernels.words import (
    split_alphanumeric,
    encode_texts,
    is_continuation,
)
from spokewise.llm.license_templates import TEMPLATES, Template
from spokewise.llm.tasks import Columns, map_chunks, broadcast_object

# The index is broadcast, so cap its size. The limit is several times all published license texts.
MAX_INDEXED_WORDS = 2_000_000

_NGRAM_SIZE = 3
# Any run of _NGRAM_SIZE + _WINNOWING_WINDOW - 1 words shared with a template guarantees a hit.
_WINNOWING_WINDOW = 2
_MIN_FINGERPRINT_SHARE = 0.2


class _Match(NamedTuple):
    text: int
    template: int
    coverage: float
    alignment: Alignment


class TemplateIndex:
    """Tokenized templates with an inverted index from winnowed fingerprints to their positions."""

    def __init__(self, templates: Sequence[Template]):
        self.licenses = [template.license for template in templates]
        self._words = split_alphanumeric(
            encode_texts(template.text for template in templates)
        ).hashes()
        lengths = self._words.lengths
        if (
            not len(lengths)
            or lengths.min() < _NGRAM_SIZE
            or lengths.max() > MAX_WINDOW
        ):
            raise ValueError(
                f"A scan needs templates of {_NGRAM_SIZE} to {MAX_WINDOW} words"
            )
        if lengths.sum() > MAX_INDEXED_WORDS:
            raise ValueError(
                f"One scan takes templates of at most {MAX_INDEXED_WORDS} words"
            )
        self._required = [
            _required_word_positions(template.text) for template in templates
        ]

        postings = []
        for template_id, words in enumerate(self._words):
            ngrams = window_hashes(words, _NGRAM_SIZE)
            selected = np.unique(
                sliding_argmin(ngrams, min(_WINNOWING_WINDOW, len(ngrams)))
            )
            postings += [
                (int(ngrams[pos]), template_id, pos) for pos in selected.tolist()
            ]
        ngrams, template_ids, positions = np.array(sorted(postings), np.uint64).T
        starts = np.flatnonzero(changes(ngrams))
        self._fingerprints = HashIndex(ngrams[starts])
        self._postings = np.append(starts, len(ngrams))
        self._numbers = template_ids.astype(np.int64)
        self._places = positions.astype(np.int64)
        self._hits_needed = _MIN_FINGERPRINT_SHARE * np.bincount(self._numbers)

    def matches(self, texts: Ragged, min_coverage: float, band: int) -> list[_Match]:
        """Align the candidates and return the best non-overlapping matches in each text."""
        all_matches = []
        for text_id, template_id, diagonal in self._candidates(texts, band):
            pattern = self._words[template_id]
            required = self._required[template_id]
            window = texts[text_id][
                max(diagonal - band, 0) : diagonal + len(pattern) + band
            ]
            if not set(pattern[required].tolist()).issubset(window.tolist()):
                continue
            alignment = align(
                pattern, texts[text_id], diagonal, min(band, len(pattern) // 2)
            )
            coverage = len(alignment.pattern_positions) / len(pattern)
            if coverage >= min_coverage and set(required).issubset(
                alignment.pattern_positions
            ):
                all_matches.append(_Match(text_id, template_id, coverage, alignment))

        covered = Ragged(np.zeros(len(texts.values), bool), texts.offsets)
        best_matches = []
        for match in sorted(
            all_matches, key=lambda m: (-m.alignment.score, -m.coverage)
        ):
            positions = match.alignment.text_positions
            if not (
                span := covered[match.text][positions[0] : positions[-1] + 1]
            ).any():
                span[:] = True
                best_matches.append(match)
        return best_matches

    def _candidates(self, texts: Ragged, band: int) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, template index, median diagonal) for each cluster with enough hits."""
        entries = self._fingerprints.find(window_hashes(texts.values, _NGRAM_SIZE))
        hits = np.flatnonzero(entries >= 0)
        hits = hits[texts.owners_at(hits) == texts.owners_at(hits + _NGRAM_SIZE - 1)]
        starts = self._postings[entries[hits]]
        counts = np.diff(self._postings)[entries[hits]]
        postings = concat_ranges(starts, counts)
        hits = np.repeat(hits, counts)
        text_ids = texts.owners_at(hits)
        template_ids = self._numbers[postings]
        diagonals = hits - texts.offsets[text_ids] - self._places[postings]

        order = np.lexsort((diagonals, template_ids, text_ids))
        text_ids = text_ids[order]
        template_ids = template_ids[order]
        diagonals = diagonals[order]
        max_gap = np.minimum(band, self._words.lengths[template_ids] // 2)
        is_start = (
            changes(text_ids)
            | changes(template_ids)
            | (np.diff(diagonals, prepend=0) > max_gap)
        )
        for start, end in pairwise([*np.flatnonzero(is_start).tolist(), len(is_start)]):
            if end - start >= self._hits_needed[template_ids[start]]:
                yield int(text_ids[start]), int(template_ids[start]), int(
                    diagonals[(start + end) // 2]
                )


def _required_word_positions(text: str) -> list[int]:
    parts = split_alphanumeric(encode_texts(re.split(r"[\[\]]", text))).hashes()
    return np.flatnonzero(parts.owners % 2).tolist()


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.75,
    band: int = 24,
) -> DataFrame:
    """Find passages that contain at least ``min_coverage`` of a template's words, in order.

    Case, punctuation and line breaks are ignored, and insertions and deletions may shift a match
    by up to ``band`` words. Overlapping matches are resolved by alignment score, then coverage,
    then template order.

    Returns one row per match: ``doc_id``, ``license``, the ``template`` index, ``coverage``, and
    the character offsets ``start`` (0-based) and ``end`` (exclusive). A null or empty text has no
    matches, and long texts are never truncated. Rows with a null ``doc_id`` are dropped, and rows
    are deduplicated by ``doc_id``, keeping the greatest text. Other columns are ignored; empty
    input returns no rows.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("The coverage is a share above 0")
    index_bc = broadcast_object(documents.sparkSession, TemplateIndex(templates))

    def scan_chunk(chunk: pa.RecordBatch) -> Columns:
        texts = Ragged.of(chunk["content"])
        words = split_alphanumeric(texts)
        matches = index_bc.value.matches(words.hashes(), min_coverage, band)
        text_ids = np.array([match.text for match in matches], np.int64)
        continuations = np.flatnonzero(is_continuation(texts.values))

        def get_char_offsets(bounds: np.ndarray, endpoint: int) -> np.ndarray:
            word_idx = np.array(
                [m.alignment.text_positions[endpoint] for m in matches], np.int64
            )
            byte_offsets = np.stack(
                [texts.offsets[text_ids], bounds[words.offsets[text_ids] + word_idx]]
            )
            text_start, boundary = byte_offsets - np.searchsorted(
                continuations, byte_offsets
            )
            return boundary - text_start

        return (
            chunk["doc_id"].take(text_ids),
            [index_bc.value.licenses[match.template] for match in matches],
            [match.template for match in matches],
            [match.coverage for match in matches],
            get_char_offsets(words.starts, 0),
            get_char_offsets(words.ends, -1),
        )

    schema = "doc_id long, license string, template int, coverage double, start long, end long"
    return map_chunks(
        select_texts(documents).select("doc_id", word_content()), scan_chunk, schema
    )
