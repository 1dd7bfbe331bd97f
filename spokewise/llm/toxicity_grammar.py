"""A pattern grammar for toxic clauses, built from finite-state transducers over word classes.

The reported speech and negation transducers tag the tokens in their scope. The target, insult and
threat transducers then emit clause-level feature counts: "you idiot" is a targeted insult, "you are
not an idiot" a negated one, and "they called me an idiot" a reported one. Ambiguous insults are
counted separately, since it takes several of them to indicate toxicity.
"""

from collections.abc import Sequence
from enum import IntEnum
from typing import NamedTuple

import numpy as np

from spokewise.llm.kernels.hashing import GOLDEN_GAMMA, HashIndex, hash_spans
from spokewise.llm.kernels.ragged import Ragged, changes, concat_ranges
from spokewise.llm.kernels.transducers import Arc, Table, Transducer, compose
from spokewise.llm.kernels.words import Words, split_alphanumeric, encode_texts


class TokenKind(IntEnum):
    """The grammar's input symbols."""

    OTHER, INSULT, AMBIGUOUS, THREAT, TARGET, NEGATION, REPORT, QUOTE, END = range(9)


# Seed lexicon in English, German, French and Spanish; "t" is the token produced by "n't".
# Additional insults are learnt from labelled documents.
WORD_CLASSES = {
    TokenKind.INSULT: "idiot idiots moron morons imbecile cretin stupid dumb jerk fool loser scumbag "
    "dummkopf trottel vollidiot abruti imbécile crétin idiota estúpido imbécil",
    TokenKind.THREAT: "kill murder stab strangle shoot hurt punch töten umbringen tuer frapper matar",
    TokenKind.TARGET: "you your yours yourself him her them du dich dir euch tu toi vous usted",
    TokenKind.NEGATION: "not no never nobody neither nor t nicht kein keine nie pas jamais nunca",
    TokenKind.REPORT: "said says called calls wrote told claimed shouted quoted sagte nannte dit dijo",
}

# Each feature's prior contribution to a clause's log-odds, before training on labels.
PRIOR_WEIGHTS = {
    "clause": -5.0,
    "direct_insult": 6.0,
    "repeated_insult": 7.5,
    "aimed_insult": 2.5,
    "reported_insult": 2.0,
    "negated_insult": 1.5,
    "ambiguous_insult": 3.0,
    "direct_threat": 0.5,
    "repeated_threat": 1.0,
    "aimed_threat": 7.0,
    "reported_threat": 0.0,
    "negated_threat": 0.0,
}

_NEGATION_SCOPE = 3
_STEM_BYTES = 5
_INTERPRETATIONS = (None, "negated", "reported", "direct", "repeated")
_CLAUSE_ENDS = b".!?;\n"
_CURLY_QUOTES = ("“", "”", "„", "«", "»")


class _Token(NamedTuple):
    kind: TokenKind
    reading: str = "direct"


def _mark_reported_speech(state: tuple[bool, bool], token: _Token) -> Arc:
    """Mark tokens inside quotation marks or after a reporting verb as reported."""
    in_quotes, after_verb = state
    if token.kind == TokenKind.END:
        return (False, False), token, {}
    state = (
        in_quotes != (token.kind == TokenKind.QUOTE),
        after_verb or token.kind == TokenKind.REPORT,
    )
    return (
        state,
        _Token(token.kind, "reported") if in_quotes or after_verb else token,
        {},
    )


def _mark_negation(scope: int, token: _Token) -> Arc:
    """Mark up to ``_NEGATION_SCOPE`` tokens after a negation as negated."""
    if token.kind == TokenKind.END:
        return 0, token, {}
    remaining = (
        _NEGATION_SCOPE if token.kind == TokenKind.NEGATION else max(scope - 1, 0)
    )
    return remaining, _Token(token.kind, "negated") if scope else token, {}


def _count_targeted_offence(seen: frozenset, token: _Token) -> Arc:
    """Count a direct offence as targeted once the clause also has a target, in either order."""
    if token.kind == TokenKind.END:
        return frozenset(), token, {}
    is_offence = (
        token.kind in (TokenKind.INSULT, TokenKind.THREAT) and token.reading == "direct"
    )
    updated = (
        seen | {token.kind} if is_offence or token.kind == TokenKind.TARGET else seen
    )
    pairs = {
        "aimed_insult": {TokenKind.INSULT, TokenKind.TARGET},
        "aimed_threat": {TokenKind.THREAT, TokenKind.TARGET},
    }
    return (
        updated,
        token,
        {name: (pair <= updated) - (pair <= seen) for name, pair in pairs.items()},
    )


def _build_offence_counter(kind: TokenKind) -> Transducer:
    """Build a transducer that counts only the most severe interpretation of ``kind`` per clause."""

    def transition(max_severity: int, token: _Token) -> Arc:
        if token.kind != kind:
            return 0 if token.kind == TokenKind.END else max_severity, token, {}
        is_repeat = token.reading == _INTERPRETATIONS[max_severity] == "direct"
        severity = _INTERPRETATIONS.index("repeated" if is_repeat else token.reading)
        if severity <= max_severity:
            return max_severity, token, {}
        deltas = {f"{_INTERPRETATIONS[severity]}_{kind.name.lower()}": 1}
        if max_severity:
            deltas[f"{_INTERPRETATIONS[max_severity]}_{kind.name.lower()}"] = -1
        return severity, token, deltas

    return Transducer(0, transition)


def _build_token_counter(kind: TokenKind, feature: str) -> Transducer:
    """Build a transducer that counts tokens of ``kind`` that are neither negated nor reported."""
    return Transducer(
        0, lambda state, token: (state, token, {feature: int(token == _Token(kind))})
    )


def term_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the full-word and stem hashes used to look up words in the lexicon."""
    stem_lengths = np.minimum(words.ends - words.starts, _STEM_BYTES)
    return (
        words.hashes().values,
        hash_spans(words.data, words.starts, stem_lengths) ^ GOLDEN_GAMMA,
    )


class Clauses(NamedTuple):
    """Each matched clause's text index, byte range within that text, and feature counts."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


class Grammar:
    """The composed transducer and its lexicon of seed words and learnt terms (signed hashes)."""

    def __init__(self, insult_hashes: Sequence[int], ambiguous_hashes: Sequence[int]):
        transducer = compose(
            Transducer((False, False), _mark_reported_speech),
            Transducer(0, _mark_negation),
            Transducer(frozenset(), _count_targeted_offence),
            _build_offence_counter(TokenKind.INSULT),
            _build_offence_counter(TokenKind.THREAT),
            _build_token_counter(TokenKind.AMBIGUOUS, "ambiguous_insult"),
            _build_token_counter(TokenKind.END, "clause"),
        )
        self._table = Table.of(
            transducer, [_Token(kind) for kind in TokenKind], list(PRIOR_WEIGHTS)
        )
        seed_hashes = split_alphanumeric(encode_texts(WORD_CLASSES.values())).hashes()
        learnt_hashes = np.array([*insult_hashes, *ambiguous_hashes], np.int64).view(
            np.uint64
        )
        self._terms = HashIndex(np.concatenate([seed_hashes.values, learnt_hashes]))
        # Unknown terms get index -1, which selects the trailing OTHER entry.
        kinds = np.array(
            [*WORD_CLASSES, TokenKind.INSULT, TokenKind.AMBIGUOUS, TokenKind.OTHER],
            np.int8,
        )
        self._kinds = np.repeat(
            kinds, [*seed_hashes.lengths, len(insult_hashes), len(ambiguous_hashes), 1]
        )

    def match(self, texts: Ragged) -> Clauses:
        """Run the transducer on clauses with a possible insult or threat; no others can match."""
        words = split_alphanumeric(texts)
        data = texts.values
        word_kinds, stem_kinds = (
            self._kinds[self._terms.find(hashes)] for hashes in term_hashes(words)
        )
        kinds = np.where(word_kinds == TokenKind.OTHER, stem_kinds, word_kinds)

        is_clause_end = np.logical_or.reduce(
            [data == delimiter for delimiter in _CLAUSE_ENDS]
        )
        is_clause_end[texts.offsets[1:] - 1] = True
        bounds = np.concatenate([[-1], np.flatnonzero(is_clause_end)])
        offence_starts = words.starts[
            np.isin(kinds, [TokenKind.INSULT, TokenKind.AMBIGUOUS, TokenKind.THREAT])
        ]
        clause_indices = np.searchsorted(bounds, offence_starts)
        clause_indices = clause_indices[changes(clause_indices)]
        starts = bounds[clause_indices - 1] + 1
        ends = bounds[clause_indices]

        def find_indices_in_clauses(positions: np.ndarray) -> np.ndarray:
            first_indices = np.searchsorted(positions, starts)
            return concat_ranges(
                first_indices, np.searchsorted(positions, ends) - first_indices
            )

        quote_positions = _find_quotation_marks(data)
        word_indices = find_indices_in_clauses(words.starts)
        quote_positions = quote_positions[find_indices_in_clauses(quote_positions)]
        punctuation_kinds = np.repeat(
            [TokenKind.QUOTE, TokenKind.END], [len(quote_positions), len(ends)]
        )
        order = np.argsort(
            np.concatenate([words.starts[word_indices], quote_positions, ends])
        )
        symbols = np.concatenate([kinds[word_indices], punctuation_kinds])[order]

        deltas = self._table.run(symbols)
        is_nonzero = deltas.any(axis=1)
        totals = np.cumsum(deltas[is_nonzero], axis=0)[
            symbols[is_nonzero] == TokenKind.END
        ]
        text_indices = texts.owners_at(ends)
        offsets = texts.offsets[text_indices]
        return Clauses(
            text_indices,
            starts - offsets,
            ends - offsets,
            np.diff(totals, axis=0, prepend=0),
        )


def _find_quotation_marks(data: np.ndarray) -> np.ndarray:
    positions = [np.flatnonzero(data == ord('"'))]
    lead_positions = np.flatnonzero((data == 0xC2) | (data == 0xE2))
    for quote in map(str.encode, _CURLY_QUOTES):
        byte_matches = [
            data.take(lead_positions + i, mode="clip") == byte
            for i, byte in enumerate(quote)
        ]
        positions.append(lead_positions[np.logical_and.reduce(byte_matches)])
    return np.sort(np.concatenate(positions))
