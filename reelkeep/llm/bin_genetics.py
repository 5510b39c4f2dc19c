"""Operators of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array mapping each item to a bin id, and bin ids are contiguous. Each gene is a
whole bin: crossover inherits entire bins and mutation empties them.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1
_MAX_CROSSOVER_BINS = 4
_MUTATION_BINS = 2


@dataclass(frozen=True)
class GeneticBinPacker:
    """Genetic bin-packing solver for items of the given ``sizes``."""

    sizes: np.ndarray
    capacity: int
    random: np.random.Generator

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill ratio, rewarding concentrated waste."""
        fill_ratios = self._loads(packing) / self.capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2))

    def is_optimal(self, packing: np.ndarray) -> bool:
        """Check if the bin count meets the lower bound from total size or items over half a bin."""
        volume_bound = -(-int(self.sizes.sum()) // self.capacity)
        return packing.max() < max(
            volume_bound, np.count_nonzero(2 * self.sizes > self.capacity)
        )

    def founder(self, noise_scale: float) -> np.ndarray:
        """Build an initial best-fit decreasing packing, sorting by size with relative noise."""
        noisy_sizes = self.sizes * (
            1 + noise_scale * self.random.standard_normal(len(self.sizes))
        )
        order = np.argsort(-noisy_sizes, kind="stable")
        assignments, open_bins, num_bins = [], [], 0
        for size in self.sizes[order].tolist():
            index = bisect_left(open_bins, (size, 0))
            if index < len(open_bins):
                slack, bin_id = open_bins.pop(index)
            else:
                slack = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            if slack > size:
                insort(open_bins, (slack - size, bin_id))
            assignments.append(bin_id)
        return np.array(assignments)[np.argsort(order)]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled ``donor`` bins and empty the ``receiver`` bins that overlap them."""
        loads = self._loads(donor)
        well_filled = loads >= np.median(loads)
        # Prefer donor bins that are fuller than the current bin of at least one of their items.
        improves_fill = well_filled[donor] & (
            loads[donor] > self._loads(receiver)[receiver]
        )
        candidates = (
            donor[improves_fill] if improves_fill.any() else np.flatnonzero(well_filled)
        )
        count = self.random.integers(1, _MAX_CROSSOVER_BINS + 1)
        injected = np.isin(donor, self.random.choice(candidates, count))
        child = np.where(np.isin(receiver, receiver[injected]), _UNPLACED, receiver)
        child[injected] = receiver.max() + 1 + donor[injected]
        return child

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty a few random bins, favouring those with more unused capacity."""
        loads = self._loads(packing)
        priority = (
            (self.capacity - loads) * (loads > 0) * self.random.random(len(loads))
        )
        worst_bins = np.argsort(priority)[-_MUTATION_BINS:]
        return np.where(
            np.isin(packing, worst_bins[priority[worst_bins] > 0]), _UNPLACED, packing
        )

    def repair(self, packing: np.ndarray) -> np.ndarray:
        """Reinsert unplaced items using best-fit decreasing.

        An item that fits in no bin evicts the smaller item that gives the tightest fit, and the
        evicted item is requeued. A new bin is opened only if no such eviction is possible.
        """
        packing, sizes, loads = packing.copy(), self.sizes, self._loads(packing)
        slack = np.where(loads > 0, self.capacity - loads, 0)
        # Exclude full bins and reindex the rest to keep the search space small.
        movable = np.flatnonzero(
            (packing == _UNPLACED) | (np.append(slack, 0)[packing] > 0)
        )
        bins = np.append(np.cumsum(slack > 0) - 1, _UNPLACED)[packing[movable]]
        sizes, num_bins = sizes[movable], np.count_nonzero(slack)
        pending = sorted(
            (-sizes[item], item) for item in np.flatnonzero(bins == _UNPLACED)
        )
        slack = np.concatenate([slack[slack > 0], np.zeros(len(pending) + 1, np.int64)])
        while pending:
            _, item = heapq.heappop(pending)
            size = sizes[item]
            if len(feasible_bins := np.flatnonzero(slack >= size)):
                bin_id = feasible_bins[slack[feasible_bins].argmin()]
            elif len(
                evictable := np.flatnonzero(
                    (sizes < size) & (sizes + slack[bins] >= size)
                )
            ):
                evicted = evictable[
                    (sizes[evictable] + slack[bins[evictable]]).argmin()
                ]
                bin_id, bins[evicted] = bins[evicted], _UNPLACED
                slack[bin_id] += sizes[evicted]
                heapq.heappush(pending, (-sizes[evicted], evicted))
            else:
                bin_id, slack[num_bins], num_bins = (
                    num_bins,
                    self.capacity,
                    num_bins + 1,
                )
            bins[item] = bin_id
            slack[bin_id] -= size
        packing[movable] = len(loads) + bins
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def evolve(
        self, population: list[np.ndarray], max_stalled: int
    ) -> list[np.ndarray]:
        """Evolve the population with replace-worst selection and return it fittest first.

        Stops at a proven optimum, or after ``max_stalled`` consecutive children fail to reduce the
        bin count.
        """
        ranked = sorted(
            ((self.cost(packing), packing) for packing in population), key=_get_cost
        )
        num_stalled = 0
        while num_stalled < max_stalled and not self.is_optimal(ranked[0][1]):
            first, second, donor = self.random.integers(len(ranked), size=3)
            recombined = self.crossover(ranked[min(first, second)][1], ranked[donor][1])
            child = self.repair(self.mutate(recombined))
            num_stalled = 0 if child.max() < ranked[0][1].max() else num_stalled + 1
            if (cost := self.cost(child)) not in map(_get_cost, ranked):
                insort(ranked, (cost, child), key=_get_cost)
                ranked.pop()
        return [packing for _, packing in ranked]

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)


def _get_cost(rated: tuple[float, np.ndarray]) -> float:
    return rated[0]
