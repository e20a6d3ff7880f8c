"""Routing of queries to the shards they need to search.

A *probe* is a row (id, features, floor, home, shard). ``floor`` is a score threshold that ``k`` of the query's matches
are already known to meet, and ``home`` is the cell whose centroid scores highest for the query.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfwise.functions.arrays import best_partners, row_blocks, run_starts, to_matrix
from shelfwise.operators.search.boxes import Boxes
from shelfwise.operators.search.index import Cells
from shelfwise.operators.search.measures import UPPER, Measure

NO_THRESHOLD = float("-inf")

_PROBE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SearchContext:
    """Settings shared by all tasks of a search. Without a cell table, all vectors are treated as one cell."""

    measure: Measure
    k: int
    effort: float = 1.0
    cell_table: Broadcast | None = None
    boxes: Boxes | None = None

    def __post_init__(self):
        if self.k < 1:
            raise ValueError(f"k must be at least 1, not {self.k}")
        if not 0 <= self.effort <= 1:
            raise ValueError(f"effort must lie between 0 and 1, not {self.effort}")

    @property
    def cells(self) -> Cells:
        return Cells(**self.cell_table.value)

    def worth_visiting(
        self, probes: pa.RecordBatch, thresholds: np.ndarray, cell_ids: np.ndarray
    ) -> np.ndarray:
        """Return a (probe, cell) mask of the cells in ``cell_ids`` that may contain a match meeting the threshold.

        At effort 1, cells are pruned on their best possible score, so no match is lost. Lower values scale each cell's
        radius by ``effort``, making the search approximate.
        """
        cells = self.cells
        queries = cells.align(to_matrix(probes["features"]))
        home_centroids = cells.centres[np.asarray(probes["home"])]
        centroids = cells.centres[cell_ids]
        radii = cells.radii[cell_ids] * self.effort
        shortlist = self.measure.shortlist(
            queries, thresholds, home_centroids, centroids, radii
        )
        centroids = centroids[shortlist]
        radii = radii[shortlist]
        cell_mask = np.zeros((len(cell_ids), len(queries)), dtype=bool)
        for rows in row_blocks(len(queries), len(shortlist)):
            cell_mask[shortlist, rows] = ~self.measure.rules_out(
                queries[rows], thresholds[rows], home_centroids[rows], centroids, radii
            ).T
        return cell_mask.T

    def shards_worth_visiting(self, probes: pa.RecordBatch) -> np.ndarray:
        """Return a (probe, shard) mask of the shards that may contain a match meeting the probe's threshold."""
        thresholds = np.asarray(probes["floor"])
        shards = self.cells.shards
        if self.boxes:
            return self.boxes.within(
                to_matrix(probes["features"]), np.sqrt(-thresholds)
            )
        cell_mask = self.worth_visiting(probes, thresholds, np.arange(len(shards)))
        return np.column_stack(
            [mask.any(axis=1) for mask in np.hsplit(cell_mask, run_starts(shards)[1:])]
        )


def build_primary_probes(queries: DataFrame, search: SearchContext) -> DataFrame:
    """Build one probe per (id, features) query, with no threshold, routed to its box or else its home cell's shard."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, measure = search.cells, search.measure
        augmented_centroids = measure.lift_items(cells.centres)
        for batch in batches:
            vectors = to_matrix(batch["features"])
            home_cells = best_partners(
                measure.lift_queries(cells.align(vectors), UPPER), augmented_centroids
            )
            thresholds = np.full(len(home_cells), NO_THRESHOLD)
            shards = (
                search.boxes.of(vectors) if search.boxes else cells.shards[home_cells]
            )
            yield pa.record_batch(
                [*batch.columns, thresholds, home_cells, shards], schema.names
            )

    schema = StructType(
        queries.schema.fields
        + StructType.fromDDL("floor double, home int, shard int").fields
    )
    return queries.mapInArrow(route, schema)


def build_secondary_probes(
    primary_probes: DataFrame, search: SearchContext
) -> DataFrame:
    """Build a probe for each remaining shard that cannot be pruned by the threshold found by the primary probe."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PROBE_BATCH_SIZE):
                probes = batch.slice(start, _PROBE_BATCH_SIZE)
                shard_mask = search.shards_worth_visiting(probes)
                shard_mask &= (
                    np.arange(shard_mask.shape[1])
                    != np.asarray(probes["shard"])[:, None]
                )
                rows, other_shards = np.nonzero(shard_mask)
                yield probes.drop_columns("shard").take(rows).append_column(
                    "shard", pa.array(other_shards, pa.int32())
                )

    probes = primary_probes.select("id", "features", "floor", "home", "shard")
    # Sort so that cells can be pruned for whole runs of queries sharing a home cell. Boxes do not need this ordering.
    return (probes if search.boxes else probes.sortWithinPartitions("home")).mapInArrow(
        route, probes.schema
    )
