"""Grouping genetic algorithm for a single island.

Based on Falkenauer, "A hybrid grouping genetic algorithm for bin packing" (1996), where each gene
is a whole bin. A packing is an array mapping each item to its bin, numbered consecutively from 0.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNASSIGNED = -1
_INJECTED_BINS = 4
_MUTATED_BINS = 2


@dataclass(frozen=True)
class Island:
    """Evolves packings of items with the given ``lengths`` into bins of a fixed ``capacity``."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, size: int) -> list[np.ndarray]:
        """Build the initial population by best-fit decreasing, with increasingly noisy ordering."""
        packings = []
        for noise_scale in np.linspace(0, 0.1, size):
            noise = 1 + noise_scale * self.random.standard_normal(len(self.lengths))
            order = np.argsort(-self.lengths * noise, kind="stable")
            packings.append(self._best_fit(np.full(len(order), _UNASSIGNED), order))
        return packings

    def evolve(
        self, population: list[np.ndarray], size: int, n_offspring: int
    ) -> list[np.ndarray]:
        """Return the top ``size`` packings, best first, after ``n_offspring`` crossovers.

        Stops early if a packing reaches the lower bound on the number of bins.
        """
        packing_by_cost = {self.cost(packing): packing for packing in population}
        volume_bound = -(-self.lengths.sum() // self.capacity)
        lower_bound = max(volume_bound, np.sum(2 * self.lengths > self.capacity))
        for _ in range(n_offspring):
            costs = sorted(packing_by_cost)
            if costs[0][0] == lower_bound:
                break
            # Select the recipient by binary tournament and the donor uniformly at random.
            first, second, donor_index = self.random.integers(len(costs), size=3)
            recipient_cost = costs[min(first, second)]
            child = self.crossover(
                packing_by_cost[recipient_cost], packing_by_cost[costs[donor_index]]
            )
            # A child only replaces its own parent, which preserves population diversity.
            if (cost := self.cost(child)) <= recipient_cost:
                del packing_by_cost[recipient_cost]
                packing_by_cost[cost] = child
        return [packing_by_cost[cost] for cost in sorted(packing_by_cost)[:size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Rank by fewest bins, then most uneven loads, as a nearly empty bin is easier to remove."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, remove overlapping bins, and repack the displaced items.

        As a mutation, also remove the recipient's emptiest bin and a few other non-full bins.
        """
        loads = self._fills(recipient)
        items_in_open_bins = np.flatnonzero(loads[recipient] < self.capacity)
        if not len(items_in_open_bins):
            return recipient
        candidate_bins = np.unique(
            donor[self.random.choice(items_in_open_bins, 2 * _INJECTED_BINS)]
        )
        fullest_bins = candidate_bins[
            np.argsort(-self._fills(donor)[candidate_bins], kind="stable")
        ]
        is_injected = np.isin(
            donor, fullest_bins[: self.random.integers(1, _INJECTED_BINS + 1)]
        )
        mutated_bins = [
            loads.argmin(),
            *recipient[self.random.choice(items_in_open_bins, _MUTATED_BINS)],
        ]
        child = np.where(
            np.isin(recipient, [*recipient[is_injected], *mutated_bins]),
            _UNASSIGNED,
            recipient,
        )
        child[is_injected] = (
            len(loads) + np.unique(donor[is_injected], return_inverse=True)[1]
        )
        self._trade_up(child)
        return self._best_fit(child, self._loose_by_length(child))

    def _trade_up(self, packing: np.ndarray) -> None:
        """Try to swap each unassigned item with a shorter packed one, choosing the tightest fit."""
        free_space = self.capacity - self._fills(packing)
        packed_items = np.flatnonzero(
            (packing != _UNASSIGNED) & (free_space[packing] > 0)
        )
        bins = packing[packed_items]
        for item in self._loose_by_length(packing):
            gain = self.lengths[item] - self.lengths[packed_items]
            remaining = free_space[bins] - gain
            feasible = np.flatnonzero((gain > 0) & (remaining >= 0))
            if len(feasible):
                best = feasible[remaining[feasible].argmin()]
                packing[[item, packed_items[best]]] = bins[best], _UNASSIGNED
                free_space[bins[best]], packed_items[best] = remaining[best], item

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item in order to the fullest bin it fits in, opening a new bin if needed."""
        free_space = self.capacity - self._fills(packing)
        min_length = int(self.lengths[items].min(initial=self.capacity))
        usable_bins = np.flatnonzero(free_space >= min_length)
        open_bins = sorted(
            zip(free_space[usable_bins].tolist(), usable_bins.tolist(), strict=True)
        )
        n_bins, assignments = len(free_space), []
        for length in self.lengths[items].tolist():
            best_index = bisect_left(open_bins, (length, 0))
            if best_index == len(open_bins):
                open_bins.append((self.capacity, n_bins))
                n_bins += 1
            available, bin_id = open_bins.pop(best_index)
            assignments.append(bin_id)
            if available - length >= min_length:
                insort(open_bins, (available - length, bin_id))
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _loose_by_length(self, packing: np.ndarray) -> np.ndarray:
        unassigned = np.flatnonzero(packing == _UNASSIGNED)
        return unassigned[np.argsort(-self.lengths[unassigned], kind="stable")]

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)
