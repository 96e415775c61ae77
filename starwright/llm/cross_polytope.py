"""Multiprobe cross-polytope locality-sensitive hashing (LSH) with fast Hadamard rotations.

A unit vector is randomly rotated and hashed to the nearest cross-polytope vertex (a signed basis vector). Three
rounds of sign flips and Hadamard transforms approximate the rotation (Andoni et al., "Practical and Optimal LSH for
Angular Distance", 2015).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from starwright.llm.words import chained

_MIN_WIDTH = 64
_BUCKETS_PER_VECTOR = 256
_TRIAL_PAIRS = 400
_VALUES_PER_STEP = 1 << 18


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH index with ``tables`` hash tables, ``hashes`` hashes per bucket key and ``probes`` probes per table."""

    tables: int = 4
    hashes: int = 2
    probes: int = 8
    seed: int = 0

    @classmethod
    def tuned(
        cls, num_vectors: int, dimensions: int, threshold: float, miss_rate: float
    ) -> CrossPolytopeLSH:
        """Choose enough hashes that unrelated vectors rarely collide, and enough tables to meet ``miss_rate``.

        Per-table recall is estimated on random pairs with a cosine similarity of exactly ``threshold``; it depends
        only on the angle between the vectors.
        """
        num_hashes = math.ceil(
            math.log(
                max(num_vectors, 1) * _BUCKETS_PER_VECTOR, 2 * _padded_width(dimensions)
            )
        )
        trial_index = cls(hashes=num_hashes)
        queries, orthogonal = np.random.default_rng(0).standard_normal(
            (2, _TRIAL_PAIRS, max(dimensions, 2))
        )
        queries = unit_vectors(queries)
        orthogonal = unit_vectors(
            orthogonal - queries * (queries * orthogonal).sum(axis=1, keepdims=True)
        )
        neighbors = threshold * queries + math.sqrt(1 - threshold**2) * orthogonal
        recall = (
            (trial_index.buckets(queries) == trial_index.buckets(neighbors)[:, :, :1])
            .any(axis=2)
            .mean()
        )
        return replace(
            trial_index,
            tables=math.ceil(math.log(miss_rate, 1 - np.clip(recall, 0.01, 0.99))),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe, indexed by vector, table and rank. The primary bucket comes first."""
        batch_size = max(
            1,
            _VALUES_PER_STEP
            // (self.tables * self.hashes * _padded_width(vectors.shape[1])),
        )
        batches = np.split(vectors, np.arange(batch_size, len(vectors), batch_size))
        return np.concatenate(
            [self._best_buckets(self.rotate(batch)) for batch in batches]
        )

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Pad the vectors to a power-of-two width and rotate them. The result is indexed by vector, table and hash."""
        width = _padded_width(vectors.shape[1])
        signs = np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), (3, width, 1, self.tables, self.hashes)
        )
        values = np.zeros((width, len(vectors), self.tables, self.hashes), np.float32)
        values[: vectors.shape[1]] = vectors.T[:, :, None, None]
        for round_signs in signs:
            values *= round_signs / np.float32(math.sqrt(width))
            _hadamard(values)
        return np.ascontiguousarray(np.moveaxis(values, 0, -1))

    def _best_buckets(self, rotated: np.ndarray) -> np.ndarray:
        """Return the keys of the ``probes`` lowest-cost buckets for each vector and table.

        The cost is the sum of squared differences in magnitude between each hash's largest and selected coordinates.
        """
        axes = np.argsort(-np.abs(rotated), axis=-1, kind="stable")[..., : self.probes]
        top_coords = np.take_along_axis(rotated, axes, -1)
        vertices = (2 * axes + (top_coords < 0)).astype(np.uint64)
        squared_gaps = (np.abs(top_coords[..., :1]) - np.abs(top_coords)) ** 2
        shape = (len(rotated), self.tables, -1)
        keys = np.arange(1, self.tables + 1, dtype=np.uint64)[None, :, None]
        costs = np.zeros((1, 1, 1), np.float32)
        for hash_index in range(self.hashes):
            keys = chained(keys[..., None], vertices[:, :, None, hash_index]).reshape(
                shape
            )
            costs = (costs[..., None] + squared_gaps[:, :, None, hash_index]).reshape(
                shape
            )
            best_indices = np.argsort(costs, axis=-1, kind="stable")[..., : self.probes]
            keys = np.take_along_axis(keys, best_indices, -1)
            costs = np.take_along_axis(costs, best_indices, -1)
        return keys.view(np.int64)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, rescaling first to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _padded_width(dimensions: int) -> int:
    return max(_MIN_WIDTH, 1 << (dimensions - 1).bit_length())


def _hadamard(values: np.ndarray) -> None:
    """Apply the fast Walsh-Hadamard transform in place along the first axis."""
    for level in range(len(values).bit_length() - 1):
        halves = values.reshape(1 << level, 2, -1)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
