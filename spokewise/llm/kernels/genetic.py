"""Bin packing by a grouping genetic algorithm, whose genes are whole bins.

A packing maps each item to its bin index. See Falkenauer, "A hybrid grouping genetic
algorithm for bin packing" (1996).
"""

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

_UNPLACED = -1
_INJECTED_BINS = 8
_DISSOLVED_BINS = 3


class Island:
    """A population of packings of the same items, with its own random number generator."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: Sequence[int]):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = np.random.default_rng(seed)
        volume_bound = -(-self._lengths.sum() // capacity)
        self.fewest_bins = max(
            volume_bound, np.count_nonzero(2 * self._lengths > capacity)
        )

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return a sort key that prefers fewer bins, then fuller ones, which help empty another."""
        loads = self._loads(packing)
        return len(loads), -float(np.square(loads / self._capacity).sum())

    def evolve(
        self,
        initial_packings: list[np.ndarray],
        population_size: int,
        num_offspring: int,
    ) -> list[np.ndarray]:
        """Generate ``num_offspring`` packings and return the best ``population_size``, best first.

        A new island starts from best-fit decreasing, so it is never worse than that. Evolution
        stops as soon as a packing reaches the lower bound on the number of bins.
        """
        empty = np.full(len(self._lengths), _UNPLACED)
        population = {
            self.cost(packing): packing
            for packing in initial_packings or [self.best_fit(empty, 0)]
        }
        for iteration in range(num_offspring):
            if min(population)[0] == self.fewest_bins:
                return [population[min(population)]]
            if not initial_packings and iteration < population_size - 1:
                child = self.best_fit(empty, noise=0.1)
            else:
                costs = sorted(population)
                winners = self._random.integers(len(costs), size=(2, 2)).min(axis=1)
                child = self.cross(*(population[costs[winner]] for winner in winners))
            population[self.cost(child)] = child
            while len(population) > population_size:
                del population[max(population)]
        return [population[cost] for cost in sorted(population)]

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins and drop the recipient bins that share an item with them.

        As a mutation, some other recipient bins are dropped too, favouring emptier ones.
        All displaced items are then reinserted by best fit.
        """
        injected = self._draw(donor, _INJECTED_BINS, preference=-1.0)[donor]
        dropped = self._draw(recipient, _DISSOLVED_BINS, preference=0.5)
        dropped[recipient[injected]] = True
        child = np.where(
            injected,
            len(dropped) + donor,
            np.where(dropped[recipient], _UNPLACED, recipient),
        )
        return self.best_fit(child, noise=self._random.choice([0, 0.2, 1]))

    def best_fit(self, partial_packing: np.ndarray, noise: float) -> np.ndarray:
        """Assign each unplaced item, roughly longest first, to the fullest bin it fits in."""
        packing = partial_packing.copy()
        loads = self._loads(partial_packing)
        unplaced = np.flatnonzero(partial_packing == _UNPLACED)
        noisy_lengths = self._lengths[unplaced] * self._random.uniform(
            1, 1 + noise, len(unplaced)
        )
        unplaced = unplaced[np.argsort(-noisy_lengths, kind="stable")]

        min_length = self._lengths[unplaced].min(initial=self._capacity)
        unfilled = np.flatnonzero((loads > 0) & (loads + min_length <= self._capacity))
        open_bins = sorted(
            zip((self._capacity - loads[unfilled]).tolist(), unfilled.tolist())
        )
        next_bin_id, assignments = len(loads), []
        for length in self._lengths[unplaced].tolist():
            index = bisect_left(open_bins, (length,))
            if index < len(open_bins):
                free_space, bin_id = open_bins.pop(index)
            else:
                free_space = self._capacity
                bin_id = next_bin_id
                next_bin_id = next_bin_id + 1
            assignments.append(bin_id)
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
        packing[unplaced] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)

    def _draw(
        self, packing: np.ndarray, max_bins: int, preference: float
    ) -> np.ndarray:
        """Sample a mask of up to ``max_bins`` bins, weighted by (free space + 1) ** preference."""
        weights = (self._capacity - self._loads(packing) + 1.0) ** preference
        sort_keys = self._random.exponential(size=len(weights)) / weights
        return (
            sort_keys
            <= np.sort(sort_keys)[: self._random.integers(1, max_bins + 1)][-1]
        )
