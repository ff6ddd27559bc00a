"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015)."""

import math

import numpy as np

_ROTATION_ROUNDS = 3
_COSTS_PER_BATCH = 1 << 20


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each column. The row count must be a power of two."""
    size = len(matrix)
    result = np.multiply(matrix, 1 / math.sqrt(size), order="C")
    for stage in range(size.bit_length() - 1):
        halves = result.reshape(size >> (stage + 1), 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
    return result


class CrossPolytopeTables:
    """Independent LSH tables for unit vectors, each with at least `buckets` buckets.

    Each hash function rotates a vector using rounds of random sign flips and Hadamard transforms, then returns the
    nearest signed axis. A bucket ID concatenates as many hashes as needed; the last may use only a subset of the axes.
    """

    def __init__(self, dimensions: int, tables: int, buckets: int, seed: int = 0):
        self.tables = tables
        self.size = 1 << (dimensions - 1).bit_length()
        self.axes, self.buckets = [self.size], 2 * self.size
        while self.buckets < buckets:
            self.axes.append(min(self.size, math.ceil(buckets / self.buckets / 2)))
            self.buckets *= 2 * self.axes[-1]
        shape = (tables, len(self.axes), _ROTATION_ROUNDS, self.size, 1)
        self.signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def probes(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the `k` buckets most likely to contain each unit vector's neighbours, indexed by vector and table.

        The first probe is the vector's own bucket.
        """
        batch_size = max(1, _COSTS_PER_BATCH // (2 * self.size * max(k, 4)))
        batches = [
            np.stack(
                [
                    self._probes(vectors[i : i + batch_size], table, k)
                    for table in range(self.tables)
                ],
                axis=1,
            )
            for i in range(0, len(vectors), batch_size)
        ]
        return np.concatenate(batches)

    def _probes(self, vectors: np.ndarray, table: int, k: int) -> np.ndarray:
        """Return the `k` lowest-cost buckets in one table for each vector.

        A bucket's cost is the sum, over its hashes, of the squared gap between the projections onto the selected
        axis and the nearest axis.
        """
        padded = np.zeros((self.size, len(vectors)), np.float32)
        padded[: vectors.shape[1]] = vectors.T
        buckets = np.zeros((len(vectors), 1), np.int64)
        costs = np.zeros((len(vectors), 1), np.float32)
        for num_axes, round_signs in zip(self.axes, self.signs[table]):
            rotated = padded
            for signs in round_signs:
                rotated = hadamard_transform(rotated * signs)
            projections = np.hstack([rotated[:num_axes].T, -rotated[:num_axes].T])
            squared_gaps = np.square(
                projections.max(axis=1, keepdims=True) - projections
            )
            costs = (costs[:, :, None] + squared_gaps[:, None, :]).reshape(
                len(vectors), -1
            )
            top_k = (
                costs.argmin(axis=1)[:, None]
                if k == 1
                else np.argsort(costs, kind="stable")[:, :k]
            )
            costs = np.take_along_axis(costs, top_k, axis=1)
            buckets = np.take_along_axis(
                buckets, top_k // (2 * num_axes), axis=1
            ) * 2 * num_axes + top_k % (2 * num_axes)
        return buckets
