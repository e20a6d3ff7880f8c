"""Tests that exact search matches brute force on every code path and approximate search has high recall."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from shelfwise.functions.arrays import from_matrix
from shelfwise.operators.recommending import top_k_books
from shelfwise.operators.search import (
    EUCLIDEAN,
    INNER_PRODUCT,
    build_index,
    search_exact,
    search_index,
)
from shelfwise.operators.search.routing import SearchContext
from shelfwise.operators.search.selection import find_top_k_in_tile
from shelfwise.plans import exploration
from tests import brute_force
from tests.support import sql_to_pandas, load_factors, to_pandas

parametrize_measures = pytest.mark.parametrize(
    "measure", [INNER_PRODUCT, EUCLIDEAN], ids=["inner product", "euclidean"]
)
parametrize_data_dirs = pytest.mark.parametrize(
    "data_dir", ["tiny", "small", "hostile"], indirect=True
)


def create_vectors_df(spark, vectors: np.ndarray):
    columns = {
        "id": np.arange(len(vectors)),
        "features": from_matrix(vectors.astype(np.float32)),
    }
    return spark.createDataFrame(pa.table(columns))


def brute_force_scores(measure, queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    queries = queries.astype(np.float32).astype(float)
    items = items.astype(np.float32).astype(float)
    terms = (
        queries[:, None] * items
        if measure is INNER_PRODUCT
        else -np.square(queries[:, None] - items)
    )
    return np.cumsum(terms, axis=2)[:, :, -1]


def brute_force_top_k(
    scores: np.ndarray, k: int, excluded: set[tuple[int, int]] = frozenset()
) -> dict[int, list[int]]:
    ranked = np.argsort(-scores, axis=1, kind="stable").tolist()
    return {
        query: [item for item in items if (query, item) not in excluded][:k]
        for query, items in enumerate(ranked)
    }


def collect_top_k(top_k_df) -> dict[int, list[int]]:
    return {row.id: row.matches for row in top_k_df.collect()}


def make_edge_case_vectors(n: int, seed: int) -> np.ndarray:
    """Generate vectors whose norms span several orders of magnitude, with a third identical and a few zero."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(n, 6)) * rng.lognormal(sigma=1.5, size=(n, 1))
    vectors[::3] = 4.0
    vectors[1::50] = 0.0
    return vectors


@parametrize_measures
@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(data=st.data())
def test_tile_top_k_matches_brute_force_for_finite_vectors(measure, data):
    exponent = data.draw(st.sampled_from([-100, -60, 0, 20, 49, 127]))
    values = st.sampled_from([0.0, 1.0, -1.0, 0.5]) | st.floats(
        -(2.0**exponent), 2.0**exponent, width=32
    )
    queries = data.draw(
        arrays(np.float32, st.tuples(st.integers(1, 5), st.just(3)), elements=values)
    )
    items = data.draw(
        arrays(np.float32, st.tuples(st.integers(1, 80), st.just(3)), elements=values)
    )
    exclusions = [
        sorted(data.draw(st.sets(st.integers(0, len(items) - 1)))) for _ in queries
    ]
    k = data.draw(st.integers(1, 6))

    probes = {
        "id": np.arange(len(queries)),
        "features": from_matrix(queries),
        "floor": np.full(len(queries), -np.inf),
        "excluded": pa.array(exclusions, pa.list_(pa.int64())),
    }
    candidates = {
        "cell": np.zeros(len(items)),
        "match": np.arange(len(items)),
        "vector": from_matrix(items),
    }
    actual = find_top_k_in_tile(
        pa.table(probes), pa.table(candidates), SearchContext(measure, k)
    )

    excluded_pairs = {
        (query, item)
        for query, excluded_items in enumerate(exclusions)
        for item in excluded_items
    }
    expected = brute_force_top_k(
        brute_force_scores(measure, queries, items), k, excluded_pairs
    )
    assert actual["matches"].to_pylist() == list(expected.values())


@parametrize_measures
def test_higher_effort_increases_comparisons_and_recall(spark, measure):
    rng = np.random.default_rng(5)
    queries = rng.normal(size=(200, 4))
    items = rng.normal(size=(6000, 4))
    ground_truth = brute_force_top_k(brute_force_scores(measure, queries, items), 30)
    index = build_index(create_vectors_df(spark, items), measure, seed=42)
    recalls, mean_comparisons = [], []
    for effort in (0.0, 0.6, 1.0):
        rows = search_index(
            create_vectors_df(spark, queries), index, 30, effort
        ).collect()
        assert all(len(row.matches) == 30 for row in rows)
        recalls.append(
            np.mean(
                [len(set(row.matches) & set(ground_truth[row.id])) / 30 for row in rows]
            )
        )
        mean_comparisons.append(np.mean([row.n_compared for row in rows]))
    assert recalls[0] < recalls[1] <= recalls[2] == 1
    assert (
        mean_comparisons[0] < mean_comparisons[1] < mean_comparisons[2] < len(items) / 4
    )


def test_inner_product_ranks_larger_norm_above_identical_vector(spark):
    users_df = create_vectors_df(spark, np.array([[1, 0]]))
    books_df = create_vectors_df(spark, np.array([[1, 0], [4, 4]]))
    assert top_k_books(users_df, books_df, 2).first().books == [1, 0]


def assert_valid_approximate_top_k(results, data_dir: str) -> None:
    users = load_factors(data_dir, "user")
    books = load_factors(data_dir, "book")
    val_users = set(
        sql_to_pandas(data_dir, "FROM heldout_ratings WHERE panel = 'val'").user_id
    ) & set(users.index)
    k = min(500, len(books))
    results = to_pandas(results)
    recalls = []
    assert set(results.user_id) == val_users
    for user, user_rows in results.sort_values(
        ["score", "book_id"], ascending=[False, True]
    ).groupby("user_id"):
        scores = books @ users.loc[user]
        assert (
            user_rows["rank"].tolist() == list(range(1, k + 1))
            and user_rows.book_id.is_unique
        )
        np.testing.assert_allclose(
            user_rows.score, scores.loc[user_rows.book_id], atol=1e-12
        )
        recalls.append((user_rows.score >= scores.nlargest(k).min()).mean())
    assert np.mean(recalls) >= 0.95


@parametrize_data_dirs
def test_approximate_neighbours_have_high_recall(spark, data_dir):
    books = load_factors(data_dir, "book")
    distances = brute_force.pairwise_distances(books.to_numpy(), books.to_numpy())
    edges = to_pandas(exploration.book_neighbours_approximate(spark, data_dir))
    edges = edges.sort_values(["book_id", "distance", "neighbour_id"])
    sources = books.index.get_indexer(edges.book_id)
    targets = books.index.get_indexer(edges.neighbour_id)
    assert edges["rank"].tolist() == list(range(1, 16)) * len(books)
    assert (sources != targets).all() and not edges.duplicated(
        ["book_id", "neighbour_id"]
    ).any()
    np.testing.assert_allclose(edges.distance, distances[sources, targets], rtol=1e-12)
    assert (
        edges.distance <= np.sort(distances, axis=1)[sources, 15] + 1e-12
    ).mean() >= 0.95
