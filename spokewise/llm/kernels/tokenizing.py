"""Batch tokenization, with a per-word cache to avoid tokenizing repeated words again."""

import json

import numpy as np
from tokenizers import Tokenizer

from spokewise.llm.kernels.ragged import (
    Ragged,
    changes,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)
from spokewise.llm.kernels.words import (
    Words,
    is_whitespace,
    lower_ascii,
    in_ascii_range,
)

# Preprocessing used by lowercasing word-level BPE tokenizers. With these settings, no token spans
# whitespace or a letter-to-punctuation boundary, and a run of Latin letters is one word.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LATIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"

_SLOT_BITS = 21
_POOL_IDS = 1 << 23


def encoder_for(tokenizer_json: str) -> "TextEncoder":
    """Return the fastest encoder that produces exactly the same ids as the given tokenizer."""
    config = json.loads(tokenizer_json)
    pretokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    is_word_level = (
        (config["normalizer"] or {}).get("normalizers") == _WORD_LEVEL_NORMALIZERS
        and [step.get("type") for step in pretokenizers] == ["Split", "ByteLevel"]
        and pretokenizers[0]["pattern"] == {"Regex": _WORD_LEVEL_PATTERN}
        and pretokenizers[0]["behavior"] == "Removed"
        and not (
            pretokenizers[1]["add_prefix_space"]
            or pretokenizers[1].get("use_regex", True)
        )
        and all(_is_special_token(token["content"]) for token in config["added_tokens"])
    )
    return (WordEncoder if is_word_level else TextEncoder)(
        Tokenizer.from_str(tokenizer_json)
    )


def _is_special_token(content: str) -> bool:
    return content[:2] == "<|" and content[2:-2].isalpha() and content[-2:] == "|>"


class TextEncoder:
    """Encoder that passes whole texts to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text, ignoring its trailing space."""
        ids_per_text = [
            self._ids(text[:-1].tobytes().decode(errors="replace")) for text in texts
        ]
        values = np.array([token for ids in ids_per_text for token in ids], "<u4")
        return Ragged(values, lengths_to_offsets([len(ids) for ids in ids_per_text]))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class WordEncoder(TextEncoder):
    """Encoder that stores each word's token ids in a fixed-size cache, keyed by 64-bit hash."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in _LATIN_LETTERS
        }
        self._keys = np.zeros(1 << _SLOT_BITS, np.uint64)
        self._places = np.zeros((1 << _SLOT_BITS, 2), np.int32)
        self._pool = np.empty(_POOL_IDS, "<u4")
        self._used = 0

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text."""
        if self._used > _POOL_IDS // 2:
            self._keys[:], self._used = 0, 0
        words = _pretokenize(texts)
        hashes = words.hashes().values | np.uint64(1)
        slots = (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        spans = self._places.take(slots, axis=0)

        misses = np.flatnonzero(self._keys.take(slots) != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        new_spans = self._learn(words, unique_misses)
        spans[misses] = new_spans[inverse]
        should_cache = changes(slots[unique_misses])
        self._keys[slots[unique_misses[should_cache]]] = hashes[
            unique_misses[should_cache]
        ]
        self._places[slots[unique_misses[should_cache]]] = new_spans[should_cache]

        starts, lengths = spans.T
        return Ragged(
            self._pool.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _learn(self, words: Words, indices: np.ndarray) -> np.ndarray:
        """Append the selected words' token ids to the pool; return a (start, length) per word."""
        data = words.data.tobytes()
        tokenize = self._tokenizer.model.tokenize
        ids, offsets = [], [0]
        for start, end in zip(
            words.starts[indices].tolist(), words.ends[indices].tolist()
        ):
            word = data[start:end].decode(errors="replace")
            if word.strip(_LATIN_LETTERS):
                ids += self._ids(word)
            else:
                byte_level_word = (
                    word if word.isascii() else word.translate(self._spelling)
                )
                ids += [token.id for token in tokenize(byte_level_word)]
            offsets.append(len(ids))

        pool_start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[pool_start : self._used] = ids
        return np.column_stack(
            [pool_start + np.array(offsets[:-1], np.int64), np.diff(offsets)]
        )


def _pretokenize(texts: Ragged) -> Words:
    """Split on whitespace, and between an ASCII letter and a following punctuation mark or digit.

    Apostrophes and pipes do not cause a split, because they occur in contractions and in special
    tokens such as ``<|end|>``. Special tokens are case-sensitive, so A-Z are lowercased only if
    the batch contains none.
    """
    lowered = lower_ascii(texts).values
    is_punct_or_digit = in_ascii_range(lowered, "!", "@") & (lowered != ord("'"))
    split_points = 1 + np.flatnonzero(
        in_ascii_range(lowered[:-1], "a", "z") & is_punct_or_digit[1:]
    )
    starts, ends = (
        np.sort(np.concatenate([bounds, split_points]), kind="stable")
        for bounds in find_true_runs(~is_whitespace(lowered))
    )
    has_special_token = ((lowered[:-1] == ord("<")) & (lowered[1:] == ord("|"))).any()
    data = texts.values if has_special_token else lowered
    return Words(data, starts, ends, np.searchsorted(starts, texts.offsets))
