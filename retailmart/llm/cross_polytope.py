"""Multiprobe cross-polytope LSH for angular distance (Andoni et al., NeurIPS 2015).

Each vector is pseudo-randomly rotated and hashed to the nearest signed axis. Vectors separated by
a small angle usually hash to the same axis or to one of the next closest.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Three sign flips, each followed by a Hadamard transform, approximate a uniform random rotation.
_NUM_TRANSFORMS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to columns of power-of-two length."""
    dimensions, n_columns = columns.shape
    result = np.multiply(columns, dimensions**-0.5, order="C")
    for level in range(dimensions.bit_length() - 1):
        first, second = result.reshape(
            dimensions >> level + 1, 2, n_columns << level
        ).swapaxes(0, 1)
        first[:], second[:] = first + second, first - second
    return result


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hashes vectors of size ``dimensions`` into independent ``tables`` of ``2 ** bits`` buckets."""

    dimensions: int
    bits: int
    tables: int
    seed: int = 0

    def buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return the buckets most likely to hold neighbours, with shape (vector, table, probe).

        The first probe is the vector's own bucket. Bucket id bits above ``bits`` encode the table.
        """
        table_buckets = []
        for table in range(self.tables):
            bucket_ids = np.full((len(vectors), 1), table, np.int64)
            scores = np.zeros((len(vectors), 1), np.float32)
            for projections in self._nearness_to_axes(vectors, table):
                axes, axis_scores = _top_k(projections, probes)
                candidate_ids = (
                    bucket_ids[:, :, None] * projections.shape[1] + axes[:, None]
                )
                candidate_scores = scores[:, :, None] + axis_scores[:, None]
                top_indices, scores = _top_k(
                    candidate_scores.reshape(len(vectors), -1), probes
                )
                bucket_ids = np.take_along_axis(
                    candidate_ids.reshape(len(vectors), -1), top_indices, axis=1
                )
            table_buckets.append(bucket_ids)
        return np.stack(table_buckets, axis=1)

    def _nearness_to_axes(
        self, vectors: np.ndarray, table: int
    ) -> Iterator[np.ndarray]:
        """Yield signed-axis projections per rotation of a table; the last may use fewer axes."""
        width = 1 << (self.dimensions - 1).bit_length()
        padded = np.zeros((width, len(vectors)), np.float32)
        padded[: self.dimensions] = vectors.T
        rng = np.random.default_rng([self.seed, table])
        for remaining_bits in range(self.bits, 0, -width.bit_length()):
            rotated = padded
            for signs in rng.choice(np.float32([-1, 1]), (_NUM_TRANSFORMS, width, 1)):
                rotated = hadamard_transform(rotated * signs)
            coordinates = rotated[: 1 << remaining_bits - 1].T
            yield np.hstack([coordinates, -coordinates])


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's ``k`` largest entries, in descending order."""
    if k == 1:
        indices = values.argmax(axis=1, keepdims=True)
    else:
        indices = np.argsort(-values, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(values, indices, axis=1)
