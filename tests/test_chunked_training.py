"""Tests that chunked training, which shares vectors within a block, bounds task memory without changing the model."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from shelfwise.operators import least_squares
from shelfwise.sources.scratch import RollingCheckpoint
from tests.support import to_pandas


@pytest.mark.parametrize("shared_gram", [None, np.eye(6) + 1])
def test_fit_links_matches_normal_equations_solution(shared_gram):
    rng = np.random.default_rng(0)
    n_links = np.arange(1, 40)
    targets = np.repeat(n_links, n_links)
    fixed_factors = rng.normal(size=(30, 6))
    links = rng.integers(30, size=len(targets)), *rng.random((2, len(targets)))
    *_, sums = least_squares.sum_links(targets, fixed_factors, *links)
    actual = least_squares.fit_links(
        n_links, fixed_factors, *links, 0.01 * n_links, shared_gram
    )
    np.testing.assert_allclose(
        actual,
        least_squares.solve_normal_equations(sums, n_links, 6, 0.01, shared_gram),
        atol=1e-10,
    )


def test_fit_links_does_not_retain_a_gram_matrix_per_target():
    ones = np.ones(30_000, dtype=int)
    tracemalloc.start()
    vectors = least_squares.fit_links(
        ones, np.ones((2, 20)), ones, ones, ones, ones, np.eye(20)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 3 * vectors.nbytes
