"""Multiprobe cross-polytope locality-sensitive hashing (LSH; Andoni et al., 2015).

Each vector is rotated by three rounds of random sign flips and fast Hadamard transforms, then
hashed to the index and sign of its largest-magnitude coordinate. Each table combines several such
hashes. Additional probes target the buckets given by the next largest coordinates.
"""

from dataclasses import dataclass, replace
from functools import cached_property
from math import ceil, log, log2

import numpy as np

from accesslake.llm.arrays import mix64

_MIN_WIDTH = 32
_BUCKET_SIZE = 64
_TRIAL_PAIRS = 2000


@dataclass(frozen=True)
class CrossPolytopes:
    """LSH over `tables` hash tables. `axes` gives the axis count of each polytope in a table."""

    dimensions: int
    axes: tuple[int, ...]
    tables: int
    probes: int
    seed: int

    @classmethod
    def tuned(
        cls,
        dimensions: int,
        num_vectors: int,
        angle: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> "CrossPolytopes":
        """Tune the bucket count for `num_vectors` and the table count for `recall` at `angle`.

        The per-table collision probability at a given angle is data-independent, so it is
        estimated from random pairs. Closer pairs have higher recall.
        """
        bits_per_polytope = int(log2(2 * _padded_width(dimensions)))
        full_polytopes, extra_bits = divmod(
            max(bits_per_polytope, ceil(log2(max(num_vectors, 1) / _BUCKET_SIZE))),
            bits_per_polytope,
        )
        axes = (_padded_width(dimensions),) * full_polytopes + (
            (2 ** (extra_bits - 1),) if extra_bits else ()
        )
        single_table = cls(dimensions, axes, 1, probes, seed)

        base, orthogonal = np.random.default_rng(seed).normal(
            size=(2, _TRIAL_PAIRS, axes[0])
        )
        base = normalize_rows(base)
        orthogonal = normalize_rows(
            orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
        )
        left, right = map(
            single_table.buckets,
            (base, np.cos(angle) * base + np.sin(angle) * orthogonal),
        )
        collisions = (
            ((left[..., :1] == right) | (right[..., :1] == left)).any(axis=(1, 2)).sum()
        )
        collision_prob = (collisions + 1) / (_TRIAL_PAIRS + 2)
        return replace(
            single_table, tables=ceil(log(1 - recall) / log(1 - collision_prob))
        )

    @cached_property
    def _signs(self) -> np.ndarray:
        shape = (3, len(self.axes), _padded_width(self.dimensions), self.tables, 1)
        return np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket IDs indexed by `[vector, table, probe]`, with the primary bucket first."""
        shape = (len(vectors), self.tables, 1)
        table_salts = mix64(np.arange(1, self.tables + 1, dtype=np.uint64))
        buckets = np.broadcast_to(table_salts[:, None], shape)
        costs = np.zeros(shape, np.float32)
        for polytope, num_axes in enumerate(self.axes):
            vertices, penalties = self._nearest_corners(
                self._rotate(vectors, polytope)[..., :num_axes]
            )
            buckets = mix64(buckets[..., None] + vertices[..., None, :]).reshape(
                *shape[:2], -1
            )
            costs = (costs[..., None] + penalties[..., None, :]).reshape(buckets.shape)
            best_probes = np.argsort(costs, kind="stable")[..., : self.probes]
            buckets, costs = (
                np.take_along_axis(arr, best_probes, -1) for arr in (buckets, costs)
            )
        return buckets.view(np.int64)

    def _rotate(self, vectors: np.ndarray, polytope: int) -> np.ndarray:
        columns = np.zeros(
            (_padded_width(self.dimensions), 1, len(vectors)), np.float32
        )
        columns[: vectors.shape[1], 0] = vectors.T
        for signs in self._signs[:, polytope]:
            columns = hadamard_transform(columns * signs)
        return np.ascontiguousarray(columns.T)

    def _nearest_corners(self, rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        projections = np.concatenate([rotated, -rotated], axis=-1)
        vertices, values = [], []
        for _ in range(min(self.probes, projections.shape[-1])):
            vertices.append(projections.argmax(axis=-1, keepdims=True))
            values.append(np.take_along_axis(projections, vertices[-1], -1))
            np.put_along_axis(projections, vertices[-1], -np.inf, -1)
        penalties = (values[0] - np.concatenate(values, axis=-1)) ** 2
        return np.concatenate(vertices, axis=-1).astype(np.uint64), penalties


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along axis 0 (of power-of-two length)."""
    size, result = len(columns), columns.copy()
    for level in range(size.bit_length() - 1):
        halves = result.reshape(1 << level, 2, -1)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return result / size**0.5


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _padded_width(dimensions: int) -> int:
    return max(_MIN_WIDTH, 1 << (dimensions - 1).bit_length())
