"""Tests for top-k pruning, which shuffles only vectors that can reach the score thresholds and never full lists."""

import numpy as np
import pytest

from shelfwise.operators.search import INNER_PRODUCT, top_k
from tests.test_search import (
    collect_top_k,
    brute_force_top_k,
    brute_force_scores,
    create_vectors_df,
)

K = 10
QUERIES = np.random.default_rng(0).normal(1, 0.5, size=(600, 4))
ITEMS = np.random.default_rng(1).normal(1, 0.5, size=(6000, 4))


@pytest.mark.parametrize(
    "queries, items",
    [(np.zeros((300, 4)), ITEMS[:400]), (QUERIES[:300], -ITEMS[:400] - 5)],
    ids=["no query has a demand", "all merits are negative"],
)
def test_exact_search_matches_brute_force_with_non_positive_thresholds(
    spark, queries, items
):
    top_k_df = top_k.search_exact(
        create_vectors_df(spark, queries),
        create_vectors_df(spark, items),
        INNER_PRODUCT,
        K,
    )
    assert collect_top_k(top_k_df) == brute_force_top_k(
        brute_force_scores(INNER_PRODUCT, queries, items), K
    )
