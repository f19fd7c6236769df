"""Locality-sensitive hashing of unit vectors using the E8 lattice (Jegou et al., ICASSP 2008).

Each hash table randomly projects a vector onto one or more eight-dimensional blocks and decodes each
block to its nearest lattice point, giving the vector's base cell. The closest neighboring cells, out
of 240 per block, are also probed. Two vectors form a candidate pair if they share a cell.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import count, product

import numpy as np

# The shortest lattice vectors, which are the offsets from a cell to its neighbors.
ROOTS = np.array(
    [point for point in product((-1, 0, 1), repeat=8) if sum(map(abs, point)) == 2]
    + [point for point in product((-0.5, 0.5), repeat=8) if sum(point) % 2 == 0]
)

# Per-coordinate variance of a point distributed uniformly within a cell.
_CELL_VARIANCE = 929 / 12960
# Bounds on the standard deviation of the per-coordinate projected difference for a pair at the threshold.
_COARSEST, _FINEST = 0.2, 0.3
_CANDIDATES_PER_TABLE = 1500
_TRIAL_PAIRS = 10_000


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Decode the last axis to E8, which consists of the even-sum integer points and those points shifted by 0.5."""
    int_points = _nearest_with_even_sum(points)
    half_int_points = _nearest_with_even_sum(points - 0.5) + 0.5
    int_is_nearer = ((points - int_points) ** 2 - (points - half_int_points) ** 2).sum(
        axis=-1, keepdims=True
    ) <= 0
    return np.where(int_is_nearer, int_points, half_int_points)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to integers. If the sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
    return rounded + is_max_error * np.copysign(1, errors) * (
        rounded.sum(axis=-1, keepdims=True) % 2
    )


@dataclass(frozen=True)
class LatticeTables:
    """E8 hash tables. ``n_cells`` counts the base cell plus its probes; a larger ``scale`` gives finer cells."""

    n_tables: int
    n_blocks: int
    scale: float
    n_cells: int = 4
    seed: int = 0

    @classmethod
    def for_corpus(
        cls, n_vectors: int, threshold: float, recall: float, n_cells: int = 4
    ) -> LatticeTables:
        """Configure tables to find a pair at cosine similarity ``threshold`` with probability ``recall``.

        Cells get finer as the corpus grows, keeping the false positives per vector and table constant, and
        tables are added to maintain recall. Gaussian projections treat all equidistant pairs alike, so the
        table count can be estimated from simulated pairs without reading the data.
        """
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        distance = math.sqrt(2 - 2 * threshold)
        target_cells = max(1.0, n_vectors * n_cells**2 / _CANDIDATES_PER_TABLE)
        for n_blocks in count(1):
            # The collision probability of unrelated vectors is roughly the density of their difference at zero.
            variance = (
                target_cells ** (1 / (4 * n_blocks)) / (4 * math.pi) - _CELL_VARIANCE
            )
            scale = max(math.sqrt(variance), _COARSEST / distance)
            if scale * distance <= _FINEST:
                break
        single_table = cls(1, n_blocks, scale, n_cells)
        rng = np.random.default_rng(0)
        points = rng.uniform(0, 2, (_TRIAL_PAIRS, 1, n_blocks, 8))
        keys_a = single_table._keys(points, 0)
        keys_b = single_table._keys(
            points + rng.normal(0, scale * distance, points.shape), 0
        )
        miss_rate = (
            1 - (keys_a[:, :, None] == keys_b[:, None, :]).any(axis=(1, 2)).mean()
        )
        return replace(
            single_table,
            n_tables=math.ceil(
                math.log(1 - recall) / math.log(max(miss_rate, 1 / _TRIAL_PAIRS))
            ),
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one row of 64-bit cell keys per unit vector. Vectors of different dimensions get different keys."""
        n_vectors, dimension = unit_vectors.shape
        rng = np.random.default_rng([self.seed, dimension, 0])
        projected_dim = self.n_tables * self.n_blocks * 8
        points = unit_vectors @ rng.normal(
            0, self.scale, (dimension, projected_dim)
        ) + rng.uniform(0, 2, projected_dim)
        return self._keys(
            points.reshape(n_vectors, self.n_tables, self.n_blocks, 8), dimension
        )

    def _keys(self, points: np.ndarray, dimension: int) -> np.ndarray:
        """Hash the base and probed cells. Keys are linear in cell coordinates, so each probe key takes one addition."""
        rng = np.random.default_rng([self.seed, dimension, 1])
        coefficients = rng.integers(1 << 63, size=(self.n_tables, self.n_blocks, 8)) | 1
        nearest = nearest_lattice_points(points)
        base_keys = ((2 * nearest).astype(np.int64) * coefficients).sum(
            axis=(2, 3)
        ) + rng.integers(1 << 63, size=self.n_tables)
        key_deltas = (coefficients @ (2 * ROOTS).astype(np.int64).T).reshape(
            1, self.n_tables, -1
        )
        probe_scores = ((points - nearest).reshape(-1, 8) @ ROOTS.T).reshape(
            len(points), self.n_tables, -1
        )
        keys = [base_keys]
        for _ in range(self.n_cells - 1):
            best_probe = probe_scores.argmax(axis=2, keepdims=True)
            np.put_along_axis(probe_scores, best_probe, -np.inf, axis=2)
            keys.append(
                base_keys + np.take_along_axis(key_deltas, best_probe, axis=2)[:, :, 0]
            )
        return np.concatenate(keys, axis=1)
