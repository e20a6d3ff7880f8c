"""An inverted-file (IVF) index stored in two tables (Jégou, Douze and Schmid, 2011)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from shelfwise.functions.arrays import from_matrix, run_starts, to_matrix
from shelfwise.functions.draws import uniform
from shelfwise.operators.centres import assign_to_centres, cell_means
from shelfwise.operators.search.boxes import Boxes
from shelfwise.operators.search.measures import EUCLIDEAN, Measure
from shelfwise.sources.scratch import materialize

# Maximum number of vectors searched by one task.
SHARD_ROWS = 100_000

_TRAINING_PASSES = 1

# Number of vectors sampled as queries when comparing two shard layouts.
_N_SAMPLE_QUERIES = 256


@dataclass(frozen=True)
class Cells:
    """The centroid, radius (distance to the farthest member), size and shard of each cell, numbered in shard order.

    Centroids and radii refer to the vectors after the linear transform ``stretch`` is applied.
    """

    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray
    shards: np.ndarray
    stretch: np.ndarray

    def align(self, queries: np.ndarray) -> np.ndarray:
        """Apply the inverse of ``stretch`` to the queries, preserving their scores against the transformed vectors."""
        return queries @ np.linalg.inv(self.stretch)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the cells to a DataFrame."""
        columns = {
            "cell": pa.array(range(len(self.sizes)), pa.int32()),
            "centre": from_matrix(self.centres),
            "radius": pa.array(self.radii, pa.float64()),
            "size": pa.array(self.sizes, pa.int64()),
            "shard": pa.array(self.shards, pa.int32()),
        }
        return spark.createDataFrame(pa.table(columns))

    @classmethod
    def from_frame(cls, cells: DataFrame, stretch: np.ndarray) -> "Cells":
        """Load cells from a DataFrame produced by ``to_frame``."""
        table = cells.toArrow().sort_by("cell")
        radii, sizes, shards = (
            np.asarray(table[name]) for name in ("radius", "size", "shard")
        )
        return cls(to_matrix(table["centre"]), radii, sizes, shards, stretch)

    def shard_sizes(self) -> dict[int, int]:
        """Return the number of vectors in each shard."""
        return dict(
            enumerate(np.bincount(self.shards, self.sizes).astype(int).tolist())
        )


@dataclass(frozen=True)
class VectorIndex:
    """Cell metadata and ``postings``, which has one (shard, cell, id, features) row per indexed vector.

    Vectors are sharded by cell or, if ``boxes`` is set, by the box that contains them.
    """

    measure: Measure
    cells: Cells
    postings: DataFrame
    boxes: Boxes | None = None

    def shard_sizes(self) -> dict[int, int]:
        """Return the number of vectors in each shard."""
        if not self.boxes:
            return self.cells.shard_sizes()
        return dict.fromkeys(range(self.boxes.count), 0) | dict(
            self.postings.groupBy("shard").count().collect()
        )

    def in_boxes(self, boxes: Boxes) -> "VectorIndex":
        """Return a copy of the index resharded by ``boxes``."""

        def assign_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.add_column(
                    0, "shard", pa.array(boxes.of(to_matrix(batch["features"])))
                )

        resharded = self.postings.drop("shard").mapInArrow(
            assign_shards, self.postings.schema
        )
        return VectorIndex(
            self.measure, self.cells, materialize(resharded, "boxed-postings"), boxes
        )


def build_index(
    vectors: DataFrame, measure: Measure, seed: int, n_cells: int | None = None
) -> VectorIndex:
    """Cluster (id, features) rows into at most ``n_cells`` cells, by default about ``2 * sqrt(row count)``.

    The cell table is the only part of an index that is collected or broadcast: 6 MB for a billion vectors of rank 10.
    """
    n_vectors = vectors.count()
    if n_cells is None:
        n_cells = 2 * math.isqrt(n_vectors) + 1
    if n_cells < 1:
        raise ValueError(f"n_cells must be at least 1, not {n_cells}")

    vectors = vectors.select("id", "features")
    centroids, stretch = _train_centroids(vectors, measure, n_vectors, n_cells, seed)
    assigned = materialize(assign_to_centres(vectors, centroids, stretch), "postings")
    cell_stats = assigned.groupBy("cell").agg(
        F.max("to_centre").alias("radius"), count("*").alias("size")
    )
    cell_ids, radii, sizes = (
        np.asarray(column) for column in cell_stats.toArrow().sort_by("cell").columns
    )

    shards = np.zeros(len(cell_ids), dtype=np.int32)
    for shard, members in enumerate(
        _group_cells_into_shards(np.arange(len(cell_ids)), centroids[cell_ids], sizes)
    ):
        shards[members] = shard
    order = np.argsort(shards, kind="stable")
    cells = Cells(
        centroids[cell_ids[order]], radii[order], sizes[order], shards[order], stretch
    )

    cell_mapping = {
        "cell": cell_ids[order],
        "number": np.arange(len(order), dtype=np.int32),
        "shard": cells.shards,
    }
    sharded = assigned.join(
        broadcast(vectors.sparkSession.createDataFrame(pa.table(cell_mapping))), "cell"
    )
    return VectorIndex(
        measure, cells, sharded.selectExpr("shard", "number AS cell", "id", "features")
    )


def build_boxes_if_cheaper(index: VectorIndex) -> Boxes | None:
    """Return a box layout if Euclidean search needs fewer probes with it than with cell-based shards, else None.

    Boxes do not help at high rank or when the vectors form separate clusters. Both layouts are evaluated on a sample
    of the vectors, each with a search radius of half its cell's radius. The layout only affects where work runs,
    never the results.
    """
    cells = index.cells
    if not cells.shards.any() or not np.isfinite(cells.radii).all():
        return None
    # Box sizes are only estimates, so target half the per-task limit.
    boxes = Boxes.around(cells.centres, cells.sizes, SHARD_ROWS / 2)
    sample = (
        index.postings.orderBy(uniform("probes", 0, "id"), "id")
        .limit(_N_SAMPLE_QUERIES)
        .toArrow()
    )
    queries = to_matrix(sample["features"])
    home_cells = np.asarray(sample["cell"])
    search_radii = cells.radii[home_cells] / 2
    cell_mask = ~EUCLIDEAN.rules_out(
        queries,
        -np.square(search_radii),
        cells.centres[home_cells],
        cells.centres,
        cells.radii,
    )
    shard_mask = np.logical_or.reduceat(cell_mask, run_starts(cells.shards), axis=1)
    return (
        boxes if boxes.within(queries, search_radii).sum() < shard_mask.sum() else None
    )


def _train_centroids(
    vectors: DataFrame, measure: Measure, n_vectors: int, n_cells: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means over all vectors and return the centroids and the linear transform used for clustering.

    Approximate centroids weaken pruning but do not affect accuracy. They are initialised by sampling on id and rounded
    to single precision, so they do not depend on row order or partitioning.
    """
    if not n_vectors:
        return np.zeros((1, 1)), np.eye(1)
    sample = (
        vectors.orderBy(uniform("index", seed, "id"), "id")
        .limit(n_cells)
        .select("features")
        .toArrow()
    )
    stretch = measure.stretch(to_matrix(sample["features"]))
    centroids = np.unique(to_matrix(sample["features"]), axis=0) @ stretch
    for _ in range(_TRAINING_PASSES):
        means = cell_means(
            assign_to_centres(vectors, centroids, stretch), len(stretch)
        ).toArrow()
        centroids = (
            np.unique(to_matrix(means["centre"]).astype(np.float32), axis=0) @ stretch
        )
    return centroids, stretch


def _group_cells_into_shards(
    cells: np.ndarray, centroids: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield shard-sized groups of nearby cells by recursively bisecting along the highest-variance dimension."""
    if len(cells) <= 1 or sizes[cells].sum() <= SHARD_ROWS:
        yield cells
        return
    split_dim = centroids[cells].var(axis=0).argmax()
    cells = cells[np.argsort(centroids[cells, split_dim], kind="stable")]
    cumulative_sizes = np.cumsum(sizes[cells])
    split_index = max(1, np.searchsorted(cumulative_sizes, cumulative_sizes[-1] / 2))
    yield from _group_cells_into_shards(cells[:split_index], centroids, sizes)
    yield from _group_cells_into_shards(cells[split_index:], centroids, sizes)
