"""Nearest-centroid assignment of vectors, for a bounded number of centroids."""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from shelfwise.functions.arrays import best_partners, row_blocks, to_matrix
from shelfwise.functions.vectors import elementwise

# Up to this many centroids, brute-force search is faster than pruning candidates.
_BRUTE_FORCE_MAX_CENTRES = 4096

# Upper bound on the relative rounding error of a squared distance.
_ROUNDING_TOLERANCE = 1e-9

# Upper bounds on the float32 relative rounding error per dimension and on the float32 underflow error.
_FLOAT32_TOLERANCE = 2.0**-21
_FLOAT32_UNDERFLOW = 1e-30

# Searching a ball has a fixed overhead, so process several Arrow batches together to amortize it.
_BATCHES_PER_CHUNK = 5


class NearestCentre:
    """Finds each vector's nearest centroid, breaking ties by lowest index.

    Large centroid sets are partitioned into bounding balls. Each vector searches the ball with the nearest centre
    first, then prunes the balls that lie farther away than the centroid found there, as they cannot contain a closer
    one. Few of the remaining balls do either, so a much cheaper float32 matrix product prefilters them.
    """

    def __init__(self, centroids: np.ndarray):
        centroids = np.ascontiguousarray(centroids)
        self.centres = centroids
        self._lifted = _lifted(centroids)
        self._balls = []
        if len(centroids) > _BRUTE_FORCE_MAX_CENTRES:
            _, unique_indices = np.unique(centroids, axis=0, return_index=True)
            self._balls = list(
                _balls(centroids, unique_indices, math.isqrt(len(centroids)))
            )
            ball_centres = np.array(
                [centroids[ball].mean(axis=0) for ball in self._balls]
            )
            offsets = (
                centroids[ball] - ball_centre
                for ball, ball_centre in zip(self._balls, ball_centres)
            )
            self._middles = _lifted(ball_centres)
            self._radii = np.array(
                [np.linalg.norm(offset, axis=1).max() for offset in offsets]
            ) * (1 + _ROUNDING_TOLERANCE)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the nearest centroid for each row."""
        augmented = np.column_stack([vectors, np.ones(len(vectors))])
        if not self._balls:
            return best_partners(augmented, self._lifted)
        cells = np.zeros(len(augmented), dtype=np.int32)
        best_scores = np.full(len(augmented), -np.inf)

        def search_ball(ball: np.ndarray, query_idx: np.ndarray) -> None:
            if len(query_idx):
                queries = augmented.take(query_idx, axis=0)
                nearest = ball[best_partners(queries, self._lifted[ball])]
                new = np.einsum("ij,ij->i", queries, self._lifted.take(nearest, axis=0))
                old = best_scores[query_idx]
                improved = np.flatnonzero(
                    (new > old) | ((new == old) & (nearest < cells[query_idx]))
                )
                cells[query_idx[improved]], best_scores[query_idx[improved]] = (
                    nearest[improved],
                    new[improved],
                )

        nearest_balls = best_partners(augmented, self._middles)
        for ball_idx, ball in enumerate(self._balls):
            search_ball(ball, np.flatnonzero(nearest_balls == ball_idx))

        # A single dot product computes half of (best_dist + radius)^2 - |vector - ball_centre|^2.
        best_dist = np.linalg.norm(vectors - self.centres[cells], axis=1)
        sq_norms = np.square(vectors).sum(axis=1)
        query_terms = np.vstack(
            [
                augmented.T,
                best_dist,
                (
                    np.square(best_dist) * (1 + _ROUNDING_TOLERANCE)
                    - sq_norms * (1 - _ROUNDING_TOLERANCE)
                )
                / 2,
            ]
        )
        ball_terms = np.column_stack(
            [self._middles, self._radii, np.ones(len(self._balls))]
        )
        ball_terms[:, -3] += np.square(self._radii) / 2
        vectors_f32, centroids_f32 = self._in_single_precision(vectors, best_scores)
        for block in row_blocks(len(self._balls), len(augmented)):
            for ball_idx, in_range in enumerate(
                ball_terms[block] @ query_terms >= 0, block.start
            ):
                ball, query_idx = self._balls[ball_idx], np.flatnonzero(
                    in_range & (nearest_balls != ball_idx)
                )
                gains = (
                    centroids_f32[ball] @ vectors_f32.take(query_idx, axis=0).T
                ).max(axis=0)
                search_ball(ball, query_idx[gains >= 0])
        return cells

    def _in_single_precision(
        self, vectors: np.ndarray, merits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build the float32 vector and centroid matrices used for prefiltering.

        A dot product of their rows is negative only if the centroid scores below the vector's best score in ``merits``.
        """
        max_abs = (
            np.abs(points).max(where=np.isfinite(points), initial=0)
            for points in (vectors, self.centres)
        )
        scale = max(max_abs) or 1.0
        tolerance = (vectors.shape[1] + 4) * _FLOAT32_TOLERANCE
        vectors, centroids = vectors / scale, _lifted(self.centres / scale)
        shifts = (
            tolerance * np.square(vectors).sum(axis=1)
            + (tolerance * np.abs(merits) - merits) / scale / scale
        )
        centroids[:, -1] *= 1 - 2 * tolerance
        augmented = np.column_stack(
            [vectors, np.ones(len(vectors)), shifts + _FLOAT32_UNDERFLOW]
        )
        return augmented.astype(np.float32), np.column_stack(
            [centroids, np.ones(len(centroids))]
        ).astype(np.float32)


def assign_to_centres(
    vectors: DataFrame, centroids: np.ndarray, stretch: np.ndarray | None = None
) -> DataFrame:
    """Add ``cell``, the index of the centroid nearest to ``features``, and ``to_centre``, the distance to it.

    If ``stretch`` is given, the vectors are multiplied by that matrix before being compared with the centroids.
    """
    broadcast_index = vectors.sparkSession.sparkContext.broadcast(
        NearestCentre(centroids)
    )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search_index = broadcast_index.value
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            batch = pa.concat_batches(chunk)
            features = to_matrix(batch["features"])
            features = features if stretch is None else features @ stretch
            cells = search_index.of(features)
            distances = np.linalg.norm(features - search_index.centres[cells], axis=1)
            yield batch.append_column("cell", pa.array(cells)).append_column(
                "to_centre", pa.array(distances)
            )

    assignment_schema = StructType.fromDDL("cell int, to_centre double")
    return vectors.mapInArrow(
        assign_partition, StructType(vectors.schema.fields + assignment_schema.fields)
    )


def cell_means(assignments: DataFrame, rank: int) -> DataFrame:
    """Return (cell, size, centre): the row count and mean vector of each non-empty cell."""
    mean = elementwise("avg(features[{i}])", rank)
    return assignments.groupBy("cell").agg(
        count("*").alias("size"), mean.alias("centre")
    )


def _lifted(points: np.ndarray) -> np.ndarray:
    """Append -|point|^2 / 2 to each point, so that closer points have a larger dot product with [vector, 1]."""
    return np.column_stack([points, -np.square(points).sum(axis=1) / 2])


def _balls(
    centroids: np.ndarray, indices: np.ndarray, size: int
) -> Iterator[np.ndarray]:
    """Split recursively on the principal axis, yielding sorted index arrays of at most ``size`` nearby centroids."""
    if len(indices) <= size:
        yield np.sort(indices)
        return
    offsets = centroids[indices] - centroids[indices].mean(axis=0)
    projections = offsets @ np.linalg.eigh(offsets.T @ offsets).eigenvectors[:, -1]
    split_idx = np.clip(
        np.count_nonzero(projections < 0), len(indices) // 4, 3 * len(indices) // 4
    )
    for subset in np.split(indices[np.argsort(projections)], [split_idx]):
        yield from _balls(centroids, subset, size)
