"""Project vectors to 2D with a batch self-organising map (SOM; Kohonen, 2013).

A linear projection keeps two directions of the latent space and collapses vectors that differ only in the others. The
SOM is initialised on that plane and fitted to the data, so it better preserves neighbourhoods and separates genres.
Each pass is one aggregation; only the grid nodes are collected, and their number grows with the square root of the
number of vectors.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, stddev_pop, tanh

from shelfwise.functions.arrays import from_matrix, to_matrix
from shelfwise.functions.vectors import dot
from shelfwise.operators.centres import assign_to_centres, cell_means
from shelfwise.operators.projection import Plane

# The default node count is this multiple of sqrt(n_vectors), capped so that there are enough vectors per node.
_NODES_PER_SQRT = 20
_VECTORS_PER_NODE = 10

_TRAINING_PASSES = 10

# Nodes are updated from the vectors of nearby nodes. The neighbourhood radius, in grid steps, decays to this value.
_FINAL_RADIUS = 0.6


@dataclass(frozen=True)
class Sheet:
    """A self-organising map on a square grid. ``knots[x, y]`` is a node's vector in the latent space."""

    knots: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, grid_size: int | None = None) -> "Sheet | None":
        """Fit a ``grid_size`` by ``grid_size`` map initialised on the principal plane. Return None for empty input."""
        vectors = vectors.select("features")
        plane = Plane.fit(vectors)
        if plane is None:
            return None
        n_vectors, *stddevs = (
            plane.place(vectors)
            .agg(count("*"), stddev_pop("x"), stddev_pop("y"))
            .first()
        )
        n_nodes = min(
            _NODES_PER_SQRT * math.isqrt(n_vectors), n_vectors // _VECTORS_PER_NODE
        )
        grid_size = max(2, grid_size or math.isqrt(n_nodes))
        x_offsets, y_offsets = (
            np.outer(np.linspace(-2, 2, grid_size) * stddevs[i], plane.axes[i])
            for i in (0, 1)
        )
        nodes = plane.origin + x_offsets[:, None] + y_offsets[None, :]
        for radius in np.geomspace(
            max(grid_size / 5, _FINAL_RADIUS), _FINAL_RADIUS, _TRAINING_PASSES
        ):
            nodes = _update_grid_nodes(nodes, vectors, radius)
        return cls(nodes)

    def place(self, vectors: DataFrame) -> DataFrame:
        """Replace ``features`` with ``x`` and ``y``: the nearest node's position, offset by under half a grid step."""
        grid_size, _, rank = self.knots.shape
        nodes = self.knots.reshape(-1, rank)
        jacobians = np.stack(np.gradient(self.knots, axis=(0, 1)), axis=-1).reshape(
            -1, rank, 2
        )
        projections = np.linalg.pinv(jacobians, rtol=1e-6)
        local_frames = {"cell": pa.array(range(len(nodes)), pa.int32())}
        for axis, projection, position in zip(
            "xy",
            projections.swapaxes(0, 1),
            np.divmod(np.arange(len(nodes)), grid_size),
        ):
            local_frames |= {
                axis: position,
                f"{axis}_ruler": from_matrix(projection),
                f"{axis}_zero": (projection * nodes).sum(axis=1),
            }
        local_frames = broadcast(
            vectors.sparkSession.createDataFrame(pa.table(local_frames))
        )

        offsets = {
            axis: dot("features", f"{axis}_ruler", rank) - col(f"{axis}_zero")
            for axis in "xy"
        }
        coordinates = (
            (col(axis) + tanh(2 * offset) / 2).alias(axis)
            for axis, offset in offsets.items()
        )
        assigned = assign_to_centres(vectors, nodes).join(local_frames, "cell")
        return assigned.select(*vectors.columns, *coordinates).drop("features")


def _update_grid_nodes(
    nodes: np.ndarray, vectors: DataFrame, radius: float
) -> np.ndarray:
    """Update each node to a mean of the vectors, weighted by a Gaussian of the grid distance to their nearest node."""
    grid_size, _, rank = nodes.shape
    cells = cell_means(
        assign_to_centres(vectors, nodes.reshape(-1, rank)), rank
    ).toArrow()
    sizes = np.asarray(cells["size"])[:, None]
    totals = np.zeros((grid_size * grid_size, rank + 1))
    totals[np.asarray(cells["cell"])] = np.hstack(
        [sizes * to_matrix(cells["centre"]), sizes]
    )

    grid_offsets = np.subtract.outer(np.arange(grid_size), np.arange(grid_size))
    kernel = np.exp(-np.minimum(np.square(grid_offsets / radius) / 2, 300))
    smoothed = np.einsum(
        "ai,bj,ijd->abd",
        kernel,
        kernel,
        totals.reshape(grid_size, grid_size, -1),
        optimize=True,
    )
    # Round to float32 so that the nodes do not depend on summation order.
    return (
        (smoothed[..., :rank] / smoothed[..., rank:]).astype(np.float32).astype(float)
    )
