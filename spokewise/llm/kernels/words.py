"""Split UTF-8 texts into words, represented as byte ranges. Every text must end in a space."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from spokewise.llm.kernels.hashing import hash_spans
from spokewise.llm.kernels.ragged import Ragged, lengths_to_offsets, find_true_runs

SPACE = ord(" ")


def in_ascii_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between two ASCII characters, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == SPACE) | in_ascii_range(data, "\t", "\r")


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase A-Z, leaving all other bytes unchanged."""
    shift = in_ascii_range(texts.values, "A", "Z").view(np.uint8) * np.uint8(32)
    return Ragged(texts.values + shift, texts.offsets)


def encode_texts(texts: Iterable[str]) -> Ragged:
    """Encode strings as a ragged array of UTF-8 bytes, appending the required trailing space."""
    return Ragged.of(pa.array([f"{text} ".encode() for text in texts], pa.binary()))


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``j`` begins with word ``offsets[j]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def marked(cls, texts: Ragged, word_mask: np.ndarray) -> "Words":
        """Create words from the maximal runs of bytes where ``word_mask`` is true."""
        starts, ends = find_true_runs(word_mask)
        return cls(texts.values, starts, ends, np.searchsorted(starts, texts.offsets))

    def hashes(self) -> Ragged:
        """Return the sequence of word hashes for each text."""
        return Ragged(
            hash_spans(self.data, self.starts, self.ends - self.starts), self.offsets
        )


def split_on_whitespace(texts: Ragged) -> Words:
    """Split texts on ASCII whitespace, without normalizing the words."""
    return Words.marked(texts, ~is_whitespace(texts.values))


def join_with_spaces(words: Words) -> Ragged:
    """Return the bytes of each whitespace-delimited word, followed by a single space."""
    keep_mask = ~is_whitespace(words.data)
    keep_mask[words.ends] = True
    values = words.data[keep_mask]
    offsets = lengths_to_offsets(words.ends - words.starts + 1)
    values[offsets[1:] - 1] = SPACE
    return Ragged(values, offsets)


def split_alphanumeric(texts: Ragged) -> Words:
    """Split texts into runs of letters and digits, lowercasing A-Z.

    Non-ASCII characters count as letters, except for the Latin-1 symbols U+0080 to U+00BF and the
    spaces, dashes and quotation marks U+2000 to U+203F.
    """
    texts = lower_ascii(texts)
    data = texts.values
    word_mask = (
        in_ascii_range(data, "a", "z") | in_ascii_range(data, "0", "9") | (data >= 0x80)
    )
    symbols = np.flatnonzero(data[:-1] == 0xC2)
    punct = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    word_mask[np.concatenate([symbols, symbols + 1, punct, punct + 1, punct + 2])] = (
        False
    )
    return Words.marked(texts, word_mask)
