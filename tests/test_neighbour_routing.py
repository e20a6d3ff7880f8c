"""Tests that batched routing and ranking of neighbouring queries match the per-query results."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from shelfwise.functions.arrays import from_matrix
from shelfwise.operators.search.index import Cells
from shelfwise.operators.search.measures import Euclidean
from shelfwise.operators.search.routing import SearchContext
from shelfwise.operators.search.selection import merge_lists


def test_distant_cells_are_pruned_once_per_home_cell():
    centres = np.indices((40, 40)).reshape(2, -1).T.astype(float)
    pair_counts = []

    class EuclideanSpy(Euclidean):
        def rules_out(self, queries, thresholds, home_centres, centres, radii):
            pair_counts.append(len(queries) * len(centres))
            return super().rules_out(queries, thresholds, home_centres, centres, radii)

    home_cells = np.repeat([0, 410, 1599], 100)
    radii = np.full(len(centres), 0.7)
    thresholds = np.full(300, -0.3)
    queries = centres[home_cells] + np.random.default_rng(0).uniform(
        -0.5, 0.5, (300, 2)
    )
    cells = Cells(
        centres, radii, np.ones(len(centres)), np.zeros(len(centres)), np.eye(2)
    )
    context = SearchContext(
        EuclideanSpy(), 5, cell_table=SimpleNamespace(value=vars(cells))
    )
    probes = pa.record_batch({"features": from_matrix(queries), "home": home_cells})
    probe_mask = context.worth_visiting(probes, thresholds, np.arange(len(centres)))

    query_dists, home_dists = (
        np.linalg.norm(points[:, None] - centres, axis=2)
        for points in (queries, centres[home_cells])
    )
    sq_dist_gaps = np.square(query_dists) - np.square(
        query_dists.min(axis=1, keepdims=True)
    )
    search_radius = np.sqrt(0.3)
    assert probe_mask[
        (query_dists <= search_radius + radii)
        & (sq_dist_gaps <= 2 * search_radius * home_dists)
    ].all()
    assert not probe_mask[
        Euclidean().rules_out(queries, thresholds, centres[home_cells], centres, radii)
    ].any()
    assert sum(pair_counts) < probe_mask.size / 10


def test_merge_lists_sorts_short_lists_in_batches_and_breaks_ties_by_lowest_id(
    monkeypatch,
):
    rng = np.random.default_rng(1)
    sort_calls = []
    lexsort = np.lexsort
    lengths = [0, 3, 20] * 100 + [400]
    matches = [rng.permutation(n) for n in lengths]
    scores = [rng.integers(4, size=n) / 2 for n in lengths]
    partials = pa.table(
        {
            "id": range(len(lengths)),
            "matches": matches,
            "merits": scores,
            "n_compared": lengths,
        }
    )
    expected = [
        ids[lexsort((ids, -values))[:5]].tolist()
        for ids, values in zip(matches, scores)
    ]
    monkeypatch.setattr(
        np, "lexsort", lambda keys: sort_calls.append(1) or lexsort(keys)
    )
    assert merge_lists(partials, 5)["matches"].to_pylist() == expected
    assert len(sort_calls) == 3
