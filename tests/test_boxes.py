"""Tests that box partitioning reduces shard probes in Euclidean search without changing the top-k results."""

import numpy as np
import pytest

from shelfwise.operators.search import (
    EUCLIDEAN,
    build_index,
    index,
    search_exact,
    search_index,
)
from shelfwise.operators.search.boxes import Boxes
from tests import brute_force
from tests.test_search import collect_top_k, create_vectors_df
from tests.traffic import measure_shuffle_writes

CORRELATED_POINTS = np.random.default_rng(0).normal(
    size=(3000, 4)
) @ np.random.default_rng(1).normal(size=(4, 4))
GRID = np.indices((30, 20)).reshape(2, -1).T.astype(float)


def test_candidate_boxes_cover_all_neighbours_within_radius():
    vectors = CORRELATED_POINTS[:600]
    boxes = Boxes.around(vectors[::10], np.full(60, 10), box_rows=50)
    candidate_mask = boxes.within(vectors, np.full(600, 0.5))
    query_indices, neighbour_indices = np.nonzero(
        brute_force.pairwise_distances(vectors, vectors) <= 0.5
    )
    assert (
        candidate_mask[query_indices, boxes.of(vectors)[neighbour_indices]].all()
        and candidate_mask.mean() < 0.5
    )
    assert boxes.count == 12 and boxes.within(vectors, np.full(600, np.inf)).all()


def test_exact_search_shuffles_fewer_rows_than_cell_partitioned_search(
    spark, monkeypatch
):
    monkeypatch.setattr(index, "SHARD_ROWS", 700)
    vectors = create_vectors_df(spark, CORRELATED_POINTS)
    results = []

    def count_rows_shuffled_on_collect(top_k) -> int:
        return measure_shuffle_writes(
            spark, lambda: results.append(collect_top_k(top_k))
        ).n_rows

    cell_shuffle_rows = count_rows_shuffled_on_collect(
        search_index(vectors, build_index(vectors, EUCLIDEAN, seed=0), 3, 1.0)
    )
    box_shuffle_rows = count_rows_shuffled_on_collect(
        search_exact(vectors, vectors, EUCLIDEAN, 3)
    )
    assert results[0] == results[1] and box_shuffle_rows < cell_shuffle_rows


def test_exact_search_preserves_results_for_duplicate_query_ids(spark, monkeypatch):
    monkeypatch.setattr(index, "SHARD_ROWS", 700)
    items = create_vectors_df(spark, CORRELATED_POINTS)
    queries = items.selectExpr("id % 2900 AS id", "features")
    item_index = build_index(items, EUCLIDEAN, seed=0)
    assert index.build_boxes_if_cheaper(item_index)
    actual = search_exact(queries, items, EUCLIDEAN, 5)
    expected = search_index(queries, item_index, 5, 1.0)
    assert actual.orderBy("id").collect() == expected.orderBy("id").collect()
