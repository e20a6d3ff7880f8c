"""Inner-product and Euclidean similarity measures. Both are expressed as a score where higher is better."""

from abc import ABC, abstractmethod

import numpy as np

UPPER, LOWER = 1, -1


class Measure(ABC):
    """Interface for scoring pairs of vectors and pruning cells that cannot contain a match."""

    @abstractmethod
    def term(self, query_values: np.ndarray, item_values: np.ndarray) -> np.ndarray:
        """Return one dimension's contribution to the score."""

    @abstractmethod
    def lift_queries(self, queries: np.ndarray, side: int) -> np.ndarray:
        """Augment queries so that their dot products with ``lift_items`` rows bound the scores from the given side.

        The bounds include just enough slack to hold even if the products are computed in single precision.
        """

    @abstractmethod
    def lift_items(self, items: np.ndarray) -> np.ndarray:
        """Augment items to match ``lift_queries``. The last column is all ones, so a query's last value is a bias."""

    @abstractmethod
    def rules_out(
        self,
        queries: np.ndarray,
        thresholds: np.ndarray,
        home_centroids: np.ndarray,
        centroids: np.ndarray,
        radii: np.ndarray,
    ) -> np.ndarray:
        """Return a (query, cell) mask that is true where no member of the cell can meet the query's threshold.

        ``home_centroids`` holds each query's best-scoring centroid.
        """

    def shortlist(
        self,
        queries: np.ndarray,
        thresholds: np.ndarray,
        home_centroids: np.ndarray,
        centroids: np.ndarray,
        radii: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of the cells that cannot be pruned for the whole batch of queries."""
        return np.arange(len(centroids))

    def stretch(self, sample: np.ndarray) -> np.ndarray:
        """Return the symmetric matrix used to transform vectors like ``sample`` before clustering."""
        return np.eye(sample.shape[1])

    def bound(self, queries: np.ndarray, items: np.ndarray, side: int) -> np.ndarray:
        """Return an upper or lower bound, according to ``side``, on the score of every query-item pair."""
        return self.lift_queries(queries, side) @ self.lift_items(items).T


class InnerProduct(Measure):
    """Scores by dot product, as a factor model does. This favours high-norm vectors."""

    def term(self, query_values, item_values):
        return query_values * item_values

    def lift_queries(self, queries, side):
        error_margin = (
            side * _rounding_error_bound(queries) * np.sqrt(_squared_norms(queries))
        )
        return np.column_stack([queries, error_margin, np.zeros(len(queries))])

    def lift_items(self, items):
        return np.column_stack(
            [items, np.sqrt(_squared_norms(items)), np.ones(len(items))]
        )

    def rules_out(self, queries, thresholds, home_centroids, centroids, radii):
        padded_radii = radii + _rounding_error_bound(centroids) * (
            radii + np.sqrt(_squared_norms(centroids))
        )
        upper_bounds = (
            np.column_stack([queries, np.sqrt(_squared_norms(queries))])
            @ np.column_stack([centroids, padded_radii]).T
        )
        return upper_bounds < thresholds[:, None]

    def stretch(self, sample):
        """Return a transform that narrows cells along the directions that dominate the scores.

        This lets a search prune several times more. Queries get the inverse transform, so dot products are unchanged.
        Both sides of a factor model have similar principal directions, so these are estimated from the items. The
        fourth root dampens the scaling in case the queries are distributed differently.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(sample.T @ sample)
        eigenvalue_ratios = eigenvalues / max(eigenvalues.sum(), np.finfo(float).tiny)
        return (eigenvectors * (eigenvalue_ratios + 1e-4) ** 0.25) @ eigenvectors.T


class Euclidean(Measure):
    """Scores by negative squared Euclidean distance."""

    def term(self, query_values, item_values):
        return -np.square(query_values - item_values)

    def lift_queries(self, queries, side):
        scale = np.full(len(queries), 2 * side * _rounding_error_bound(queries) - 1)
        return np.column_stack([2 * queries, scale, scale * _squared_norms(queries)])

    def lift_items(self, items):
        return np.column_stack([items, _squared_norms(items), np.ones(len(items))])

    def rules_out(self, queries, thresholds, home_centroids, centroids, radii):
        has_threshold = np.isfinite(thresholds)
        search_radii = np.sqrt(-np.where(has_threshold, thresholds, 0))
        augmented_queries = self.lift_queries(queries, UPPER)
        augmented_centroids = -self.lift_items(centroids).T
        # A single matrix product computes |query - centroid|^2 - (search radius + cell radius)^2.
        spheres = np.vstack(
            [augmented_centroids, -np.ones(len(radii)), -2 * radii, -np.square(radii)]
        )
        separation = (
            np.column_stack(
                [
                    augmented_queries,
                    np.square(search_radii),
                    search_radii,
                    np.ones(len(search_radii)),
                ]
            )
            @ spheres
        )
        pruned = separation > 0

        # A member is no farther from its own centroid than from the query's, so it lies beyond their bisecting plane.
        # Both sides of the inequality are squared to avoid a square root per pair.
        augmented_queries[:, -1] += _squared_norms(queries - home_centroids)
        distance_gaps = np.matmul(
            augmented_queries, augmented_centroids, out=separation
        )
        limits = (
            self.lift_queries(home_centroids, LOWER)
            * np.square(2 * search_radii)[:, None]
        ) @ augmented_centroids
        pruned |= (distance_gaps > 0) & (
            np.square(distance_gaps, out=distance_gaps) > limits
        )
        pruned[~has_threshold] = False
        return pruned

    def shortlist(self, queries, thresholds, home_centroids, centroids, radii):
        """Treat consecutive queries sharing a home cell as one query at its centroid, with a radius covering all."""
        starts = np.flatnonzero(
            np.append(True, (home_centroids[1:] != home_centroids[:-1]).any(axis=1))
        )
        group_radii = np.maximum.reduceat(
            np.sqrt(_squared_norms(queries - home_centroids)) + np.sqrt(-thresholds),
            starts,
        )
        group_thresholds = -np.square(group_radii) * (
            1 + _rounding_error_bound(queries)
        )
        return np.flatnonzero(
            ~self.rules_out(
                home_centroids[starts],
                group_thresholds,
                home_centroids[starts],
                centroids,
                radii,
            ).all(axis=0)
        )


INNER_PRODUCT = InnerProduct()
EUCLIDEAN = Euclidean()


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _rounding_error_bound(vectors: np.ndarray) -> float:
    """Return an upper bound on the relative error of a single-precision dot product of the augmented vectors."""
    return (vectors.shape[1] + 4) * 2.0**-22
