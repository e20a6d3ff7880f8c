"""Tests that normal-equation sums from padded matrix products match a per-target loop."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.operators.least_squares import sum_links


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 40) | st.sampled_from([9_000, 9_001]), max_size=12),
    st.integers(1, 12),
)
def test_sum_links_matches_per_target_sums(sizes, rank):
    rng = np.random.default_rng(rank)
    targets = np.repeat(np.arange(len(sizes)) * 7, sizes)
    fixed_factors = rng.normal(size=(30, rank))
    sources, (weights, values) = rng.integers(30, size=len(targets)), rng.random(
        (2, len(targets))
    )
    target_ids, n_links, sums = sum_links(
        targets, fixed_factors, sources, weights, values
    )
    assert n_links.tolist() == sizes
    for target_id, actual in zip(target_ids, sums, strict=True):
        mask = targets == target_id
        vectors = fixed_factors[sources[mask]]
        gram = vectors.T * weights[mask] @ vectors
        np.testing.assert_allclose(
            actual, [*gram[np.triu_indices(rank)], *values[mask] @ vectors], atol=1e-8
        )
