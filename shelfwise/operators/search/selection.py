"""Top-k selection within a tile: multiply queries by vectors and keep each query's best matches.

The single-precision matrix product is only a prefilter. Pairs that pass are rescored in double precision, one
dimension at a time, so a pair has the same score in every tile and identical vectors tie exactly.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from shelfwise.functions.arrays import (
    from_entries,
    row_blocks,
    run_starts,
    to_entries,
    to_matrix,
)
from shelfwise.operators.search.measures import LOWER, UPPER
from shelfwise.operators.search.routing import NO_THRESHOLD, SearchContext

# One row per query: its matches and their scores, best first, and the number of vectors it was compared with.
TOP_K_SCHEMA = (
    "id bigint, matches array<bigint>, merits array<double>, n_compared bigint"
)

_QUERY_BATCH_SIZE = 4096
_VECTOR_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 4_000_000

# A query without a threshold gets one from an initial scan of its best cells: at least three, covering a fifth of the
# shard, clamped to between two and eight times its search depth. For a very large cell, 32 vectors per bucket suffice.
_INITIAL_SCAN_CELLS = 3
_INITIAL_SCAN_FRACTION = 0.2
_INITIAL_SCAN_K_MULTIPLES = (2, 8)
_INITIAL_SCAN_SPAN = 32

# Single precision is used only well within its range.
_LARGEST, _SMALLEST = 1e15, 1e-35


def find_top_k_in_tile(
    probes: pa.Table,
    items: pa.Table,
    search: SearchContext,
    passthrough_columns: Sequence[str] = (),
) -> pa.Table:
    """Return the top-k (cell, match, vector) items for each (id, features, floor, home) probe.

    Ids in a probe's ``excluded`` column are omitted. The probe's ``passthrough_columns`` are copied to the output.
    """
    if not probes.num_rows or not items.num_rows:
        empty = np.zeros(0, dtype=np.int64)
        top_k = _build_top_k_table(
            probes["id"],
            empty,
            empty,
            np.zeros(0),
            np.zeros(probes.num_rows, dtype=np.int64),
        )
    else:
        if search.cell_table:
            # Queries sharing a home cell scan similar cells, so batching them gives fewer, larger matrix products.
            probes = probes.sort_by("home")
        top_k = pa.concat_tables(
            map(_Shard(items, search).best, _split_into_batches(probes, search.k))
        )
    for name in passthrough_columns:
        top_k = top_k.append_column(probes.field(name), probes[name])
    return top_k


def merge_top_k_in_tile(
    probes: pa.Table, items: pa.Table, search: SearchContext
) -> pa.Table:
    """Like ``find_top_k_in_tile``, but merge in the previous results from the probes' ``TOP_K_SCHEMA`` columns."""

    def merge_with_previous(top_k: pa.Table, probe_table: pa.Table) -> pa.Table:
        previous_top_k = probe_table.select(top_k.column_names).cast(top_k.schema)
        return merge_lists(
            pa.concat_tables([top_k, previous_top_k]).sort_by("id"), search.k
        )

    if not probes.num_rows or not items.num_rows:
        return merge_with_previous(find_top_k_in_tile(probes, items, search), probes)
    shard = _Shard(items, search)
    return pa.concat_tables(
        merge_with_previous(shard.best(batch), pa.table(batch))
        for batch in _split_into_batches(probes, search.k)
    )


def compute_thresholds_in_tile(
    probes: pa.Table, items: pa.Table, search: SearchContext
) -> pa.Table:
    """Return the probes as (id, features, floor, home), each with a threshold met by ``k`` non-excluded items."""
    thresholds = [np.full(probes.num_rows, NO_THRESHOLD)]
    if probes.num_rows and items.num_rows:
        thresholds = list(
            map(_Shard(items, search).floors, _split_into_batches(probes, search.k))
        )
    return probes.select(["id", "features", "home"]).add_column(
        2, "floor", [np.concatenate(thresholds)]
    )


def merge_lists(partial_lists: pa.Table, k: int) -> pa.Table:
    """Merge per-tile top-k lists, which must be sorted by query id, into one list per query."""
    ids = np.asarray(partial_lists["id"])
    starts = run_starts(ids)
    (source_rows, matches), (_, scores) = to_entries(
        partial_lists["matches"]
    ), to_entries(partial_lists["merits"])
    rows = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(ids)))[
        source_rows
    ]
    top_indices = _select_top_k_indices(rows, matches, scores, k)
    n_compared = np.add.reduceat(np.asarray(partial_lists["n_compared"]), starts)
    return _build_top_k_table(
        ids[starts],
        rows[top_indices],
        matches[top_indices],
        scores[top_indices],
        n_compared,
    )


class _Shard:
    """A tile's vectors. An *item* is an index in id order, and a *pair* is encoded as ``query_row * n_items + item``.

    For matrix multiplication, vectors are sorted by cell, then by duplicate rank: the number of identical vectors with
    a smaller id. A query fetching ``depth`` matches needs at most that many duplicates, so it skips the rest.
    """

    def __init__(self, items: pa.Table, search: SearchContext):
        items = items.sort_by("match")
        vectors = to_matrix(items["vector"])
        cells = np.asarray(items["cell"])
        self.search = search
        self.ids = np.asarray(items["match"])
        self.dimensions = np.ascontiguousarray(vectors.T)
        self.largest = np.abs(vectors).max()

        duplicate_ranks = _count_preceding_duplicates(vectors)
        self.arranged = np.lexsort((duplicate_ranks, cells))
        self.earlier_copies = duplicate_ranks[self.arranged]
        self.lifted = np.ascontiguousarray(
            search.measure.lift_items(vectors[self.arranged]).T
        )
        self.cells, self.sizes = np.unique(cells, return_counts=True)

    def floors(self, probes: pa.RecordBatch) -> np.ndarray:
        queries = to_matrix(probes["features"])
        depths = self.search.k + np.bincount(
            _get_excluded_pairs(probes)[0], minlength=len(queries)
        )
        return self._learn_floors(queries, depths, self._opening_cells(queries, depths))

    def best(self, probes: pa.RecordBatch) -> pa.Table:
        queries = to_matrix(probes["features"])
        thresholds = np.array(probes["floor"])
        excluded_rows, excluded_ids = _get_excluded_pairs(probes)
        excluded_pairs = excluded_rows * len(self.ids) + np.searchsorted(
            self.ids, excluded_ids
        )
        # Over-fetch by the number of exclusions so that k matches remain after filtering.
        depths = self.search.k + np.bincount(excluded_rows, minlength=len(queries))

        cell_mask = np.zeros((len(queries), len(self.cells)), dtype=bool)
        if (needs_threshold := thresholds == NO_THRESHOLD).any():
            cell_mask[needs_threshold] = self._opening_cells(
                queries[needs_threshold], depths[needs_threshold]
            )
            thresholds[needs_threshold] = self._learn_floors(
                queries[needs_threshold],
                depths[needs_threshold],
                cell_mask[needs_threshold],
            )
        if self.search.cell_table:
            cell_mask |= self.search.worth_visiting(probes, thresholds, self.cells)
        else:
            cell_mask[:] = True

        pending = [np.zeros(0, dtype=np.int64)]
        n_pending = 0
        # A threshold filters nothing for a query that scores 0 against every item, so take the smallest ids directly.
        for row in np.flatnonzero(
            ~self.search.measure.lift_queries(queries, UPPER).any(axis=1)
        ):
            cell_mask[row] = False
            pending.append(
                row * len(self.ids) + np.arange(min(depths[row], len(self.ids)))
            )
        for pairs in self._screen(queries, depths, thresholds, cell_mask):
            pending.append(pairs)
            n_pending += len(pairs)
            if n_pending > _PAIR_BATCH_SIZE:
                pending = [self._rank(queries, pending, excluded_pairs)[0]]
                n_pending = 0
        pairs, scores = self._rank(queries, pending, excluded_pairs)
        rows, items = np.divmod(pairs, len(self.ids))
        return _build_top_k_table(
            probes["id"],
            rows,
            self.ids[items],
            scores,
            np.einsum("ij,j->i", cell_mask, self.sizes),
        )

    def _opening_cells(self, queries: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return a (query, cell) mask of the best-scoring cells to use for the initial scan."""
        if not self.search.cell_table:
            return np.ones((len(queries), 1), dtype=bool)
        cell_table = self.search.cells
        bound = self.search.measure.bound
        queries = cell_table.align(queries)
        centroids = cell_table.centres[self.cells]
        n_vectors = np.clip(
            _INITIAL_SCAN_FRACTION * len(self.ids),
            *np.outer(_INITIAL_SCAN_K_MULTIPLES, depths),
        )
        cell_mask = np.empty((len(queries), len(centroids)), dtype=bool)
        for rows in row_blocks(*cell_mask.shape):
            cell_mask[rows] = _select_top_cells(
                bound(queries[rows], centroids, UPPER), self.sizes, n_vectors[rows]
            )
        return cell_mask

    def _learn_floors(
        self, queries: np.ndarray, depths: np.ndarray, cell_mask: np.ndarray
    ) -> np.ndarray:
        """Compute a threshold met by ``depth`` vectors: bucket their scores and take the depth-th largest maximum."""
        width = max(256, min(4 * self.search.k, len(self.ids)))
        n_buckets = width + min(width, self.sizes.max())
        bucket_maxima = np.full(
            (len(queries), n_buckets), NO_THRESHOLD, dtype=self._precision(queries)
        )
        augmented = self.search.measure.lift_queries(queries, LOWER).astype(
            bucket_maxima.dtype
        )
        for rows, offset, products in self._products(
            augmented, depths, cell_mask, 8 * width, _INITIAL_SCAN_SPAN * width
        ):
            if (n_per_bucket := products.shape[1] // width) > 0:
                products = (
                    products[:, : n_per_bucket * width]
                    .reshape(len(rows), n_per_bucket, width)
                    .max(axis=1)
                )
            buckets = slice(offset % width, offset % width + products.shape[1])
            bucket_maxima[rows, buckets] = np.maximum(
                bucket_maxima[rows, buckets], products, out=products
            )
        bucket_maxima.sort(axis=1)
        thresholds = (
            bucket_maxima[
                np.arange(len(queries)), -np.minimum(depths, n_buckets)
            ].astype(float)
            - _SMALLEST
        )
        return np.where(depths <= n_buckets, thresholds, NO_THRESHOLD)

    def _screen(self, queries, depths, thresholds, cell_mask) -> Iterator[np.ndarray]:
        """Yield the pairs in the selected cells that may meet their query's threshold."""
        augmented = self.search.measure.lift_queries(queries, UPPER)
        augmented[:, -1] += _SMALLEST - thresholds
        for rows, offset, products in self._products(
            augmented.astype(self._precision(queries)), depths, cell_mask
        ):
            local_rows, columns = np.divmod(
                _sparse_flatnonzero(products >= 0), products.shape[1]
            )
            yield rows[local_rows] * len(self.ids) + self.arranged[offset + columns]

    def _products(
        self,
        augmented_queries,
        depths,
        cell_mask,
        batch_size=_VECTOR_BATCH_SIZE,
        max_per_cell=None,
    ) -> Iterator[tuple]:
        """Yield (query rows, offset into the sorted vectors, products) for selected cells, in cache-sized blocks."""
        for query_mask, end, size in zip(
            np.ascontiguousarray(cell_mask.T), np.cumsum(self.sizes), self.sizes
        ):
            rows = np.flatnonzero(query_mask)
            start = end - size
            stop = start + np.searchsorted(
                self.earlier_copies[start:end][:max_per_cell],
                depths[rows].max(initial=0),
            )
            for offset in range(start, stop, batch_size):
                rows = rows[depths[rows] > self.earlier_copies[offset]]
                item_batch = self.lifted[
                    :, offset : min(offset + batch_size, stop)
                ].astype(augmented_queries.dtype)
                for block in row_blocks(len(rows), item_batch.shape[1]):
                    with np.errstate(invalid="ignore"):
                        products = (
                            augmented_queries.take(rows[block], axis=0) @ item_batch
                        )
                    yield rows[block], offset, products

    def _rank(
        self, queries, pending: list[np.ndarray], excluded_pairs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` non-excluded pairs in rank order, with their exact scores."""
        pairs = np.sort(np.concatenate(pending))
        if len(excluded_pairs) and len(pairs):
            positions = np.minimum(
                np.searchsorted(pairs, excluded_pairs), len(pairs) - 1
            )
            pairs = np.delete(pairs, positions[pairs[positions] == excluded_pairs])
        rows, items = np.divmod(pairs, len(self.ids))
        scores = np.zeros(len(pairs))
        for block in row_blocks(len(pairs), len(self.dimensions)):
            for query_values, item_values in zip(queries.T, self.dimensions):
                scores[block] += self.search.measure.term(
                    query_values[rows[block]], item_values[items[block]]
                )
        top_indices = _select_top_k_indices(rows, items, scores, self.search.k)
        return pairs[top_indices], scores[top_indices]

    def _precision(self, queries: np.ndarray) -> type:
        return (
            np.float32
            if max(self.largest, np.abs(queries).max()) < _LARGEST
            else np.float64
        )


def _split_into_batches(probes: pa.Table, k: int) -> list[pa.RecordBatch]:
    return probes.combine_chunks().to_batches(
        min(_QUERY_BATCH_SIZE, 1 + _PAIR_BATCH_SIZE // (8 * k))
    )


def _select_top_cells(
    centroid_scores: np.ndarray, sizes: np.ndarray, n_vectors: np.ndarray
) -> np.ndarray:
    """Return a mask of each row's best-scoring cells, selected until they cover ``n_vectors`` members.

    Uses repeated argmax because a box has too many cells to justify a full sort when so few are needed.
    """
    rows = np.arange(len(centroid_scores))
    n_needed = n_vectors.copy()
    remaining_scores = centroid_scores.copy()
    cutoffs = np.empty(len(centroid_scores))
    for n_selected in range(1, len(sizes) + 1):
        best_cells = remaining_scores[rows].argmax(axis=1)
        cutoffs[rows], remaining_scores[rows, best_cells] = (
            remaining_scores[rows, best_cells],
            -np.inf,
        )
        n_needed[rows] -= sizes[best_cells]
        if n_selected >= _INITIAL_SCAN_CELLS and not len(
            rows := rows[n_needed[rows] > 0]
        ):
            break
    return centroid_scores >= cutoffs[:, None]


def _get_excluded_pairs(probes: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the (row index, id) entries of the ``excluded`` column, or empty arrays if it is absent."""
    if "excluded" in probes.column_names:
        return to_entries(probes["excluded"])
    return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)


def _count_preceding_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Count the identical rows before each row. May undercount, as rows are grouped by an arbitrary weighted sum."""
    order = np.argsort(
        (vectors * np.cos(np.arange(vectors.shape[1]))).sum(axis=1), kind="stable"
    )
    is_run_start = np.append(
        True, (vectors[order[1:]] != vectors[order[:-1]]).any(axis=1)
    )
    positions = np.arange(len(order))
    counts = np.empty_like(order)
    counts[order] = positions - np.maximum.accumulate(
        np.where(is_run_start, positions, 0)
    )
    return counts


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Equivalent to ``np.flatnonzero``, but several times faster on a very sparse mask."""
    packed = np.packbits(mask)
    nonzero_bytes = np.flatnonzero(packed != 0)
    bits = np.flatnonzero(np.unpackbits(packed[nonzero_bytes]).view(bool))
    return nonzero_bytes[bits >> 3] * 8 + (bits & 7)


def _select_top_k_indices(
    rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each row's top ``k`` entries, breaking ties by smaller id. ``rows`` must be sorted."""
    costs, starts = -scores, run_starts(rows)
    lengths = np.diff(starts, append=len(rows))
    n_selected = np.minimum(lengths, k)
    is_long = lengths > k + 100
    offsets = np.cumsum(n_selected) - n_selected
    top_indices = np.empty(n_selected.sum(), dtype=np.int64)
    for length in np.unique(lengths[~is_long]):
        same_length_runs = np.flatnonzero(lengths == length)
        indices = starts[same_length_runs, None] + np.arange(length)
        order = np.lexsort((ids[indices], costs[indices]))[:, :k]
        top_indices[offsets[same_length_runs, None] + np.arange(order.shape[1])] = (
            starts[same_length_runs, None] + order
        )
    for start, length, offset in zip(
        starts[is_long], lengths[is_long], offsets[is_long]
    ):
        run_costs = costs[start : start + length]
        indices = start + np.flatnonzero(
            ~(run_costs > np.partition(run_costs, k - 1)[k - 1])
        )
        top_indices[offset : offset + k] = indices[
            np.lexsort((ids[indices], costs[indices]))[:k]
        ]
    return top_indices


def _build_top_k_table(
    ids,
    rows: np.ndarray,
    matches: np.ndarray,
    scores: np.ndarray,
    n_compared: np.ndarray,
) -> pa.Table:
    matches = from_entries(rows, matches, len(ids))
    scores = from_entries(rows, scores, len(ids))
    return pa.table(
        {"id": ids, "matches": matches, "merits": scores, "n_compared": n_compared}
    )
