"""Multi-probe locality-sensitive hashing (LSH) for Euclidean distance.

Each hash function projects a vector onto a Gaussian (2-stable) direction and quantises the result
into cells (Datar et al., 2004). A table's bucket combines the cells of several functions. A
neighbour outside the query's bucket most likely lies just across the nearest cell boundaries, so
those buckets are probed next (Lv et al., 2007).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

CALIBRATION_QUERIES = 128
BISECTIONS = 3


@dataclass(frozen=True)
class HashTables:
    """LSH parameters indexed by table and function, plus cell ``width`` and per-table ``probes``."""

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    probes: int
    width: float = 1.0

    @classmethod
    def draw(
        cls, length: int, tables: int, functions: int, probes: int, seed: int
    ) -> HashTables:
        """Generate random hash functions for vectors of dimension ``length``."""
        rng = np.random.default_rng(seed)
        shape = (tables, functions)
        multipliers = rng.integers(-(2**63), 2**63, shape) | 1
        return cls(
            rng.normal(size=(length, *shape)), rng.random(shape), multipliers, probes
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table. Keys differ between tables."""
        return self._keys(np.floor(self._coordinates(vectors)))

    def probe_sequences(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe per vector and table, most likely to hold a neighbour first.

        A bucket's cost is the sum of squared distances to the boundaries crossed to reach it.
        Candidates are pruned after each hash function, which is safe because prefixes of the
        lowest-cost perturbations are also among the lowest-cost prefixes.
        """
        coordinates = self._coordinates(vectors)
        cells = np.floor(coordinates)
        offsets = coordinates - cells
        step_costs = np.stack(
            [np.zeros_like(offsets), offsets**2, (1 - offsets) ** 2], axis=-1
        )
        key_deltas = self.multipliers[..., None] * np.array([0, -1, 1])

        keys = self._keys(cells)[..., None]
        costs = np.zeros(keys.shape)
        flat_shape = (*keys.shape[:2], -1)
        for hash_idx in range(self.shifts.shape[1]):
            keys = (keys[:, :, None] + key_deltas[:, hash_idx, :, None]).reshape(
                flat_shape
            )
            costs = (costs[:, :, None] + step_costs[:, :, hash_idx, :, None]).reshape(
                flat_shape
            )
            best = np.argsort(costs, kind="stable")[..., : self.probes]
            keys = np.take_along_axis(keys, best, -1)
            costs = np.take_along_axis(costs, best, -1)
        return keys

    def calibrated(self, sample: np.ndarray, k: int, recall: float) -> HashTables:
        """Return tables with roughly the smallest cell width that reaches ``recall`` on ``sample``.

        Neighbours are closer in the full dataset than in a sample, so its recall tends to be higher.
        """
        queries = sample[:CALIBRATION_QUERIES]
        k = min(k, len(sample) - 1)
        if k < 1:
            return self
        distances = np.array(
            [np.linalg.norm(sample - query, axis=1) for query in queries]
        )
        np.fill_diagonal(distances, np.inf)
        knn_indices = np.argpartition(distances, k - 1)[:, :k]
        knn_distances = np.take_along_axis(distances, knn_indices, 1)

        def meets_recall(width: float) -> bool:
            tables = replace(self, width=width)
            hits = [
                (tables.buckets(sample[indices])[..., None] == probes).any(axis=(1, 2))
                for indices, probes in zip(knn_indices, tables.probe_sequences(queries))
            ]
            return np.mean(hits) >= recall

        width = (
            float(np.median(knn_distances[knn_distances > 0]))
            if knn_distances.any()
            else 1.0
        )
        while not meets_recall(width):
            width *= 2
        for step in range(1, BISECTIONS + 1):
            candidate_width = width / 2 ** (0.5**step)
            width = candidate_width if meets_recall(candidate_width) else width
        return replace(self, width=width)

    def _coordinates(self, vectors: np.ndarray) -> np.ndarray:
        projected = np.tensordot(vectors, self.directions, 1) / self.width + self.shifts
        return projected.clip(-(2.0**62), 2.0**62)

    def _keys(self, cells: np.ndarray) -> np.ndarray:
        return (cells.astype(np.int64) * self.multipliers).sum(axis=-1) + np.arange(
            cells.shape[1]
        )
