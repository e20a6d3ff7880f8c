"""The vectors that can still enter a list once every query has a floor, under the inner product.

A query's *demand* is the query divided by how far its floor lies above the merit of the mean vector. A vector reaches
the floor just if its offset from the mean has a dot product of at least 1 with the demand. Demands are clustered like
any vectors, and a shard of them is a *group* of queries that want much the same. One scan tests every vector against
the cells of demands, and keeps it as a *contender* for the groups that it may satisfy. No match is lost.

So a query meets only its own group's contenders rather than most shards, and most vectors are sent nowhere.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.types import StructType

from shelfwise.functions.arrays import (
    from_entries,
    from_matrix,
    row_blocks,
    run_starts,
    to_matrix,
)
from shelfwise.operators.search import index
from shelfwise.operators.search.measures import EUCLIDEAN, INNER_PRODUCT
from shelfwise.operators.search.tiles import Shards
from shelfwise.sources.scratch import materialize

# Upper bound on the relative rounding error of a double-precision dot product.
_ROUNDING_TOLERANCE = 1e-9

# Centroids are stored in single precision, so threshold vectors with a larger norm cannot be clustered.
_MAX_CONSTRAINT_NORM = 1e30

# Candidates from one cell are assigned to the same tile, unless the cell exceeds this fraction of a shard.
_BATCH_FRACTION = 0.25


@dataclass(frozen=True)
class CandidateGroups:
    """One probe per query routed to its group, the probe count per group, and one shard of candidates per group."""

    visits: DataFrame
    load: dict[int, int]
    contenders: Shards


def find_group_candidates(
    probes: DataFrame, n_probes: int, postings: DataFrame, cells: index.Cells
) -> CandidateGroups:
    """Group (id, features, floor, home) probes and select each group's candidates from ``postings``.

    ``postings`` and ``cells`` belong to the same index. If the mean vector already meets a query's threshold, the
    query has no threshold vector. Such queries form a final fallback group, for which every vector is a candidate.
    """
    centroids = cells.centres @ np.linalg.inv(cells.stretch)
    mean = np.average(centroids, axis=0, weights=cells.sizes)
    stretch = INNER_PRODUCT.stretch(centroids - mean)
    group_index = index.build_index(
        materialize(_build_threshold_vectors(probes, mean, stretch), "demands"),
        EUCLIDEAN,
        seed=0,
    )
    probe_counts = group_index.cells.shard_sizes()
    fallback_group = len(probe_counts)
    n_fallback_probes = n_probes - sum(probe_counts.values())

    large_cells = np.flatnonzero(
        cells.sizes > _BATCH_FRACTION * index.SHARD_ROWS
    ).tolist()
    batch_key = when(col("cell").isin(large_cells), col("id")).otherwise(col("cell"))
    postings = postings.select("cell", "id", "features")
    candidate_dfs = []
    candidate_counts = dict.fromkeys(probe_counts, 0)
    if probe_counts:
        filtered = materialize(
            _filter_candidate_postings(postings, group_index.cells, mean, stretch),
            "contenders",
        )
        candidate_dfs.append(
            filtered.select(*postings.columns, explode("groups").alias("shard"))
        )
        candidate_counts.update(candidate_dfs[0].groupBy("shard").count().collect())
    if n_fallback_probes:
        candidate_dfs.append(postings.withColumn("shard", lit(fallback_group)))
        probe_counts[fallback_group], candidate_counts[fallback_group] = (
            n_fallback_probes,
            int(cells.sizes.sum()),
        )

    grouped = probes.join(
        group_index.postings.select("id", "shard"), "id", "left"
    ).fillna(fallback_group, ["shard"])
    return CandidateGroups(
        grouped,
        probe_counts,
        Shards(
            reduce(DataFrame.unionByName, candidate_dfs), candidate_counts, batch_key
        ),
    )


def _build_threshold_vectors(
    probes: DataFrame, mean: np.ndarray, stretch: np.ndarray
) -> DataFrame:
    """Return (id, features) threshold vectors, multiplied by ``stretch``, for the queries that have one."""

    def to_threshold_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries = to_matrix(batch["features"])
            thresholds = np.asarray(batch["floor"])
            norms = np.linalg.norm(queries, axis=1)
            margins = (
                thresholds
                - queries @ mean
                - _ROUNDING_TOLERANCE
                * (np.abs(thresholds) + norms * np.linalg.norm(mean))
            )
            rows = np.flatnonzero(margins > norms / _MAX_CONSTRAINT_NORM)
            threshold_vectors = queries[rows] @ stretch / margins[rows, None]
            yield pa.record_batch(
                {
                    "id": batch["id"].take(rows),
                    "features": from_matrix(threshold_vectors),
                }
            )

    thresholds_df = probes.selectExpr("bigint(id) AS id", "features", "floor")
    return thresholds_df.mapInArrow(
        to_threshold_vectors, "id bigint, features array<double>"
    )


def _filter_candidate_postings(
    postings: DataFrame,
    threshold_cells: index.Cells,
    mean: np.ndarray,
    stretch: np.ndarray,
) -> DataFrame:
    """Keep the postings that may meet some query's threshold, adding the ``groups`` they are candidates for."""
    padded_radii = threshold_cells.radii + _ROUNDING_TOLERANCE * (
        threshold_cells.radii + np.linalg.norm(threshold_cells.centres, axis=1)
    )
    spheres_broadcast = postings.sparkSession.sparkContext.broadcast(
        np.vstack([threshold_cells.centres.T, padded_radii])
    )
    group_starts = run_starts(threshold_cells.shards)
    inverse_stretch = np.linalg.inv(stretch)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spheres = spheres_broadcast.value
        for batch in batches:
            offsets = (to_matrix(batch["features"]) - mean) @ inverse_stretch
            augmented = np.column_stack([offsets, np.linalg.norm(offsets, axis=1)])
            cell_masks = (
                augmented[block] @ spheres >= 1
                for block in row_blocks(len(augmented), spheres.shape[1])
            )
            group_mask = np.vstack(
                [
                    np.logical_or.reduceat(mask, group_starts, axis=1)
                    for mask in cell_masks
                ]
            )
            candidate_rows = np.flatnonzero(group_mask.any(axis=1))
            rows, groups = np.nonzero(group_mask[candidate_rows])
            yield batch.take(candidate_rows).append_column(
                "groups",
                from_entries(rows, groups.astype(np.int32), len(candidate_rows)),
            )

    groups_schema = StructType.fromDDL("groups array<int>")
    return postings.mapInArrow(
        filter_batches, StructType(postings.schema.fields + groups_schema.fields)
    )
