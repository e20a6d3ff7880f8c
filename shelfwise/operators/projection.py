"""PCA projection of vectors onto their first two principal components."""

from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, least, lit

from shelfwise.functions.vectors import elementwise
from shelfwise.operators.least_squares import gram_matrix
from shelfwise.operators.model import infer_rank


class Projector(Protocol):
    """Interface for projecting ``features`` to ``x`` and ``y`` coordinates."""

    def place(self, vectors: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class Plane:
    """A projection plane defined by an origin and two unit vectors, the rows of ``axes``."""

    origin: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame) -> "Plane | None":
        """Fit the plane through the mean along the first two principal components; return None for empty input.

        Each component's sign is chosen so that its largest element is positive, making the projection reproducible.
        """
        rank = infer_rank(vectors)
        origin = vectors.agg(elementwise("avg(features[{i}])", rank)).first()[0]
        if origin[0] is None:
            return None
        centred = vectors.selectExpr(
            f"array({', '.join(_centred_feature_exprs(origin))}) AS features"
        )
        _, eigenvectors = np.linalg.eigh(gram_matrix(centred, rank))
        axes = np.vstack([eigenvectors.T[::-1], np.zeros(rank)])[:2]
        max_abs_indices = (
            np.abs(axes) >= np.abs(axes).max(axis=1, keepdims=True) - 1e-12
        ).argmax(axis=1)
        return cls(
            np.array(origin), axes * np.sign(axes[[0, 1], max_abs_indices])[:, None]
        )

    def place(self, vectors: DataFrame) -> DataFrame:
        """Replace ``features`` with its ``x`` and ``y`` coordinates along the two axes."""
        return vectors.withColumns(
            {"x": self._coordinate(0), "y": self._coordinate(1)}
        ).drop("features")

    def _coordinate(self, axis: int) -> Column:
        terms = zip(
            _centred_feature_exprs(self.origin.tolist()), self.axes[axis].tolist()
        )
        return expr(" + ".join(f"{offset} * {weight!r}D" for offset, weight in terms))


def project(vectors: DataFrame, projector: Projector | None) -> DataFrame:
    """Project the vectors to 2D. Return no rows if ``projector`` is None because there was no data to fit."""
    if projector is None:
        return (
            vectors.limit(0)
            .withColumns({"x": lit(0.0), "y": lit(0.0)})
            .drop("features")
        )
    return projector.place(vectors)


def with_grid_bins(points: DataFrame, n_bins: int) -> DataFrame:
    """Add 0-based ``bin_x`` and ``bin_y`` indices on a square grid that spans all the points."""
    min_x, max_x, min_y, max_y = points.agg(
        F.min("x"), F.max("x"), F.min("y"), F.max("y")
    ).first()

    def assign_bin(name: str, low: float | None, high: float | None) -> Column:
        if low == high:
            return lit(0)
        return least(
            floor(n_bins * (col(name) - low) / (high - low)), lit(n_bins - 1)
        ).cast("int")

    return points.withColumns(
        {"bin_x": assign_bin("x", min_x, max_x), "bin_y": assign_bin("y", min_y, max_y)}
    )


def _centred_feature_exprs(origin: list[float]) -> list[str]:
    return [f"(features[{i}] - {value!r}D)" for i, value in enumerate(origin)]
