"""A single island of an island-model grouping genetic algorithm for bin packing (based on Falkenauer, 1996).

A genome maps each item to a bin, but the genes are whole bins: crossover and mutation move, keep or
remove bins rather than individual items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1
_INJECTED_BINS = 6
_DISSOLVED_BINS = 24


@dataclass(frozen=True)
class Island:
    """Evolves packings of items with the given ``lengths`` into bins of a fixed ``capacity``."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def loads(self, genome: np.ndarray) -> np.ndarray:
        """Return the total item length in each bin."""
        return np.bincount(genome + 1, self.lengths)[1:].astype(np.int64)

    def cost(self, genome: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill ratio.

        Squaring favors packings with full bins and a nearly empty one, which are closest to eliminating a bin.
        """
        fill_ratios = self.loads(genome) / self.capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2))

    def is_optimal(self, genome: np.ndarray) -> bool:
        """Check whether the bin count meets the lower bound set by total length or by items over half the capacity."""
        lower_bound = max(
            -(-self.lengths.sum() // self.capacity),
            np.count_nonzero(2 * self.lengths > self.capacity),
        )
        return genome.max() < lower_bound

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Create the initial population: one best-fit decreasing packing, and others seeded with random full bins."""
        empty_genome = np.full(len(self.lengths), _UNPLACED)
        return [
            self.best_fit(empty_genome),
            *[
                self.best_fit(self._with_full_bins(empty_genome))
                for _ in range(population_size - 1)
            ],
        ]

    def evolve(
        self, genomes: list[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve ``genomes`` using tournament selection and return the best ``population_size``, lowest cost first."""
        population = {self.cost(genome): genome for genome in genomes}
        for _ in range(generations):
            costs = sorted(population)[:population_size]
            if self.is_optimal(population[costs[0]]):
                break
            host, donor = [
                population[costs[rank]]
                for rank in self.random.integers(len(costs), size=(2, 2)).min(1)
            ]
            child = self.crossover(host, donor)
            offspring = {
                self.cost(genome): genome
                for genome in (child, self.mutate(child), self.mutate(host))
            }
            population = {cost: population[cost] for cost in costs} | offspring
        return [population[cost] for cost in sorted(population)[:population_size]]

    def crossover(self, host: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, remove the host bins that share their items, and repack the displaced items.

        Bins are sampled from the donor's fuller half, among those with an item whose bin in the host is less full.
        """
        loads = self.loads(donor)
        is_candidate = (loads[donor] >= np.median(loads)) & (
            loads[donor] > self.loads(host)[host]
        )
        is_injected = np.isin(donor, self._some(donor[is_candidate], _INJECTED_BINS))
        child = np.where(np.isin(host, host[is_injected]), _UNPLACED, host)
        child[is_injected] = host.max() + 1 + donor[is_injected]
        return self.best_fit(child)

    def mutate(self, genome: np.ndarray) -> np.ndarray:
        """Remove the emptiest bin, some underfilled bins and some random bins, then repack their items."""
        loads = self.loads(genome)
        underfilled_bins = self._some(
            np.flatnonzero(loads < self.capacity), _DISSOLVED_BINS
        )
        removed_bins = [
            loads.argmin(),
            *underfilled_bins,
            *self._some(np.arange(len(loads)), _DISSOLVED_BINS),
        ]
        return self.best_fit(
            self._with_full_bins(
                np.where(np.isin(genome, removed_bins), _UNPLACED, genome)
            )
        )

    def best_fit(self, genome: np.ndarray) -> np.ndarray:
        """Pack unplaced items using best-fit decreasing, then renumber the bins consecutively from 0."""
        genome, loads = genome.copy(), self.loads(genome)
        underfilled_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        open_bins = sorted(
            zip(
                (self.capacity - loads[underfilled_bins]).tolist(),
                underfilled_bins.tolist(),
            )
        )
        next_bin_id = len(loads)
        for item, length in self._unplaced(genome):
            position = bisect_left(open_bins, (length, 0))
            if position < len(open_bins):
                free_space, bin_id = open_bins.pop(position)
            else:
                free_space = self.capacity
                bin_id = next_bin_id
                next_bin_id = next_bin_id + 1
            genome[item] = bin_id
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
        return (np.cumsum(np.bincount(genome) > 0) - 1)[genome]

    def _with_full_bins(self, genome: np.ndarray) -> np.ndarray:
        """Open a bin for each unplaced item, longest first, if one or two other unplaced items fill it exactly."""
        genome, next_bin_id = genome.copy(), genome.max() + 1
        unplaced = self._unplaced(genome)
        items_by_length = {}
        for item, length in reversed(unplaced):
            items_by_length.setdefault(length, []).append(item)
        length_counts = np.bincount(
            self.lengths[genome == _UNPLACED], minlength=self.capacity + 1
        )
        for _, length in unplaced:
            if not length_counts[length]:
                continue
            length_counts[length] -= 1
            item = items_by_length[length].pop()
            if fill_lengths := self._exact_fill(length_counts, self.capacity - length):
                for fill_length in fill_lengths:
                    length_counts[fill_length] -= 1
                    genome[items_by_length[fill_length].pop()] = next_bin_id
                genome[item], next_bin_id = next_bin_id, next_bin_id + 1
        return genome

    def _exact_fill(
        self, length_counts: np.ndarray, free_space: int
    ) -> tuple[int, ...]:
        if length_counts[free_space]:
            return (free_space,)
        half = (free_space + 1) // 2
        (shorter_lengths,) = (
            length_counts[:half] * length_counts[free_space : free_space - half : -1]
        ).nonzero()
        if not len(shorter_lengths):
            return ()
        length = int(
            shorter_lengths[int(len(shorter_lengths) * self.random.random() ** 0.25)]
        )  # Save short items for last.
        return length, free_space - length

    def _unplaced(self, genome: np.ndarray) -> list[tuple[int, int]]:
        items = np.flatnonzero(genome == _UNPLACED)
        items = items[np.argsort(-self.lengths[items], kind="stable")]
        return list(zip(items.tolist(), self.lengths[items].tolist()))

    def _some(self, values: np.ndarray, max_samples: int) -> np.ndarray:
        return self.random.choice(
            values,
            min(len(values), self.random.integers(1, max_samples + 1)),
            replace=False,
        )
