"""Deterministic weighted finite-state transducers (FSTs) and their composition.

Each arc's weight is a vector of feature counts, summed along a path. A path's score is the dot
product of that sum with the feature weights, so those can be learned after composition.
"""

from collections import Counter
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

Arc = tuple[Hashable, Hashable, Mapping[str, int]]


@dataclass(frozen=True)
class Transducer:
    """An FST where ``arc(state, symbol)`` returns (next state, output symbol, feature counts)."""

    start: Hashable
    arc: Callable[[Hashable, Hashable], Arc]


def compose(*fsts: Transducer) -> Transducer:
    """Compose transducers so that the output of each is the input of the next."""

    def arc(states: tuple, symbol: Hashable) -> Arc:
        next_states, features = [], Counter()
        for fst, state in zip(fsts, states):
            state, symbol, counts = fst.arc(state, symbol)
            next_states.append(state)
            features.update(counts)
        return tuple(next_states), symbol, features

    return Transducer(tuple(fst.start for fst in fsts), arc)


@dataclass(frozen=True)
class Table:
    """Transition table of reachable states, indexed by state and symbol id. Starts in state 0."""

    following: list[list[int]]
    features: np.ndarray

    @classmethod
    def of(
        cls, fst: Transducer, alphabet: Sequence[Hashable], feature_names: Sequence[str]
    ) -> "Table":
        """Compile a transducer into a table, with feature columns in ``feature_names`` order."""
        states, state_ids = [fst.start], {fst.start: 0}
        transitions, features = [], []
        for state in states:
            arcs = [fst.arc(state, symbol) for symbol in alphabet]
            for next_state, _, _ in arcs:
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
            transitions.append([state_ids[next_state] for next_state, _, _ in arcs])
            features.append(
                [
                    [counts.get(name, 0) for name in feature_names]
                    for _, _, counts in arcs
                ]
            )
        return cls(transitions, np.array(features, np.int8))

    def run(self, symbols: np.ndarray) -> np.ndarray:
        """Return the features of each arc traversed while reading ``symbols``."""
        transitions = self.following
        path = accumulate(
            symbols.tolist(),
            lambda state, symbol: transitions[state][symbol],
            initial=0,
        )
        return self.features[np.fromiter(path, np.int32, len(symbols)), symbols]
