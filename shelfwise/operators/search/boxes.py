"""K-d tree sharding for exact nearest-neighbour search.

A shard of whole cells has an irregular boundary, and a query must probe it if any one cell may contain a match. *Boxes*
instead partition the space along its principal axes, as in a k-d tree. A query probes only the boxes within its search
radius, which at low rank means far fewer shards. The vectors of one cell may then span several shards.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Upper bound on the relative rounding error from rotating a vector onto the axes.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class _Cut:
    """A k-d tree node that splits on one axis. Each child is another split or a box id."""

    axis: int
    position: float
    below: "_Cut | int"
    above: "_Cut | int"


@dataclass(frozen=True)
class Boxes:
    """A partition of the space into ``count`` boxes, aligned with the orthonormal columns of ``axes``."""

    axes: np.ndarray
    tree: _Cut | int
    count: int

    @classmethod
    def around(
        cls, centroids: np.ndarray, sizes: np.ndarray, box_rows: float
    ) -> "Boxes":
        """Build boxes of up to about ``box_rows`` vectors each, estimated from the cell centroids and sizes."""
        centred = centroids - centroids.mean(axis=0)
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors
        points = centroids @ axes
        box_ids = itertools.count()

        def build_tree(cells: np.ndarray) -> _Cut | int:
            n_boxes = math.ceil(sizes[cells].sum() / box_rows)
            if n_boxes == 1 or len(cells) == 1:
                return next(box_ids)
            split_axis = int(points[cells].var(axis=0).argmax())
            cells = cells[np.argsort(points[cells, split_axis], kind="stable")]
            cum_sizes = np.cumsum(sizes[cells])
            split_index = max(
                1,
                np.searchsorted(
                    cum_sizes, cum_sizes[-1] * (n_boxes // 2) / n_boxes, side="right"
                ),
            )
            position = float(
                points[cells[split_index - 1 : split_index + 1], split_axis].mean()
            )
            return _Cut(
                split_axis,
                position,
                build_tree(cells[:split_index]),
                build_tree(cells[split_index:]),
            )

        tree = build_tree(np.arange(len(centroids)))
        return cls(axes, tree, count=next(box_ids))

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return, for each vector, the id of a box that contains it."""
        box_ids = np.zeros(len(vectors), dtype=np.int32)
        for rows, box_id in self._reached(vectors, np.zeros(len(vectors))):
            box_ids[rows] = box_id
        return box_ids

    def within(self, vectors: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a (vector, box) mask of whether any point of the box lies within the vector's search radius."""
        radii = radii + _ROUNDING_TOLERANCE * (radii + np.linalg.norm(vectors, axis=1))
        mask = np.zeros((len(vectors), self.count), dtype=bool)
        for rows, box_id in self._reached(vectors, radii):
            mask[rows, box_id] = True
        return mask

    def _reached(
        self, vectors: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Yield (rows in range, box id). ``distances`` holds each row's per-axis distance to the node's region."""
        points = vectors @ self.axes
        stack = [(self.tree, np.arange(len(points)), np.zeros_like(points))]
        while stack:
            node, rows, distances = stack.pop()
            if isinstance(node, int):
                yield rows, node
                continue
            offset = points[rows, node.axis] - node.position
            for child, signed_distance in ((node.below, offset), (node.above, -offset)):
                child_distances = distances.copy()
                child_distances[:, node.axis] = np.maximum(
                    distances[:, node.axis], signed_distance
                )
                if (
                    in_range := ~(np.linalg.norm(child_distances, axis=1) > radii[rows])
                ).any():
                    stack.append((child, rows[in_range], child_distances[in_range]))
