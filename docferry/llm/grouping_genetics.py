"""One island (subpopulation) of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array that maps each item to its bin. Bins are numbered consecutively, and
crossover operates on whole bins rather than individual items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1
_MAX_INJECTED_BINS = 12
_MAX_DISSOLVED_BINS = 4


@dataclass
class Island:
    """Evolves a population of packings for items whose ``sizes`` range from 1 to ``capacity``."""

    sizes: np.ndarray
    capacity: int
    random: np.random.Generator

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill ratio, which favours full bins over evenly filled ones."""
        fill_ratios = self._loads(packing) / self.capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2))

    def is_optimal(self, packing: np.ndarray) -> bool:
        """Check whether the bin count meets the lower bound set by the total size or by the items over half capacity."""
        lower_bound = max(
            -(-self.sizes.sum() // self.capacity),
            np.count_nonzero(2 * self.sizes > self.capacity),
        )
        return packing.max() + 1 == lower_bound

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population from a best-fit decreasing baseline and packings seeded with exactly filled bins.

        Including the baseline guarantees that the result is never worse than best-fit decreasing.
        """
        baseline = self.best_fit(np.full(len(self.sizes), _UNPLACED))
        return [
            baseline,
            *(self.best_fit(self._exact_bins()) for _ in range(population_size - 1)),
        ]

    def evolve(
        self, packings: list[np.ndarray], survivors: int, children: int
    ) -> list[np.ndarray]:
        """Evolve one child at a time and return the fittest packings, best first. Stop early at an optimum."""
        ranked = sorted(
            ((self.cost(packing), packing) for packing in packings),
            key=lambda entry: entry[0],
        )[:survivors]
        for _ in range(children):
            if self.is_optimal(ranked[0][1]):
                break
            recipient_idx = self.random.integers(len(ranked), size=2).min()
            donor_idx = self.random.integers(len(ranked))
            child = self.best_fit(
                self._mutated(
                    self.crossed(ranked[recipient_idx][1], ranked[donor_idx][1])
                )
            )
            if (cost := self.cost(child)) not in (
                existing_cost for existing_cost, _ in ranked
            ):
                insort(ranked, (cost, child), key=lambda entry: entry[0])
                del ranked[survivors:]
        return [packing for _, packing in ranked]

    def crossed(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled donor bins and remove the recipient bins that share an item with them.

        A donor bin is more likely to be injected when its items occupy recipient bins with more free space.
        """
        loads = self._loads(donor)
        free_space = (self.capacity - self._loads(recipient))[recipient]
        weights = (loads >= np.median(loads)) * (np.bincount(donor, free_space) + 0.01)
        is_injected = np.isin(
            donor, self._drawn(weights, self.random.integers(1, _MAX_INJECTED_BINS + 1))
        )
        child = np.where(
            np.isin(recipient, recipient[is_injected]), _UNPLACED, recipient
        )
        child[is_injected] = donor[is_injected] + len(self.sizes)
        return child

    def best_fit(self, partial_packing: np.ndarray) -> np.ndarray:
        """Assign each unplaced item, largest first, to the fullest bin that fits it, opening a new bin if none does."""
        is_placed = partial_packing != _UNPLACED
        packing = partial_packing.copy()
        packing[is_placed] = (
            np.cumsum(np.bincount(partial_packing[is_placed]) > 0) - 1
        )[partial_packing[is_placed]]
        free_space = self.capacity - np.bincount(
            packing[is_placed], self.sizes[is_placed]
        ).astype(np.int64)
        n_bins = len(free_space)
        open_bin_ids = np.flatnonzero(free_space)
        open_bins = sorted(
            zip(free_space[open_bin_ids].tolist(), open_bin_ids.tolist())
        )
        unplaced_items = np.flatnonzero(~is_placed)
        for size, item in sorted(
            zip(self.sizes[unplaced_items].tolist(), unplaced_items.tolist()),
            reverse=True,
        ):
            if (idx := bisect_left(open_bins, (size,))) < len(open_bins):
                remaining, bin_id = open_bins.pop(idx)
            else:
                remaining = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            packing[item] = bin_id
            if remaining > size:
                insort(open_bins, (remaining - size, bin_id))
        return packing

    def _mutated(self, partial_packing: np.ndarray) -> np.ndarray:
        """Unassign the items of a few random bins, favouring bins with more free space."""
        is_placed = partial_packing != _UNPLACED
        loads = np.bincount(partial_packing[is_placed], self.sizes[is_placed])
        weights = (loads > 0) * (self.capacity - loads + 0.01)
        removed_bins = self._drawn(
            weights, self.random.integers(_MAX_DISSOLVED_BINS + 1)
        )
        return np.where(
            np.isin(partial_packing, removed_bins), _UNPLACED, partial_packing
        )

    def _exact_bins(self) -> np.ndarray:
        """Build a partial packing of exactly filled bins, combining each item, largest first, with up to two others."""
        packing = np.full(len(self.sizes), _UNPLACED)
        size_counts = np.bincount(self.sizes, minlength=self.capacity + 1)
        items_by_size = np.split(
            np.lexsort((self.random.random(len(self.sizes)), self.sizes)),
            np.cumsum(size_counts),
        )

        def pop_item(size: int) -> int:
            size_counts[size] -= 1
            return items_by_size[size][size_counts[size]]

        for size in range(self.capacity, 0, -1):
            remaining = self.capacity - size
            while size_counts[size]:
                bin_items = [pop_item(size)]
                if remaining and size_counts[remaining]:
                    bin_items.append(pop_item(remaining))
                elif remaining:
                    half = (remaining + 1) // 2
                    candidate_sizes = np.logical_and(
                        size_counts[:half],
                        size_counts[remaining : remaining - half : -1],
                    ).nonzero()[0]
                    if not len(candidate_sizes):
                        size_counts[size] += 1
                        break
                    # Prefer even splits to save the small items, which are needed to fill other bins.
                    chosen_size = candidate_sizes[
                        -1 - int(self.random.random() * min(len(candidate_sizes), 3))
                    ]
                    bin_items += [
                        pop_item(chosen_size),
                        pop_item(remaining - chosen_size),
                    ]
                packing[bin_items] = bin_items[0]
        return packing

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.sizes)

    def _drawn(self, weights: np.ndarray, n_samples: int) -> np.ndarray:
        return self.random.choice(len(weights), n_samples, p=weights / weights.sum())
