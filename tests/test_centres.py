"""Tests that nearest-centre lookup is exact and avoids comparing every centre."""

import numpy as np
import pytest

from shelfwise.functions.arrays import best_partners
from shelfwise.operators import centres

GRID = np.indices((80, 80)).reshape(2, -1).T.astype(float)
RNG = np.random.default_rng(0)


@pytest.mark.parametrize(
    "points, vectors",
    [
        (
            RNG.normal(size=(5000, 10)),
            RNG.normal(size=(300, 10)) * RNG.lognormal(size=(300, 1)),
        ),
        (
            RNG.permutation(np.vstack([GRID, GRID])),
            RNG.integers(-20, 180, size=(300, 2)) / 2,
        ),
        (np.ones((5000, 3)), RNG.normal(size=(5, 3))),
    ],
    ids=["scattered", "ties and copies", "all equal"],
)
def test_finds_nearest_centre_and_breaks_ties_by_index(points, vectors):
    expected = [np.square(points - vector).sum(axis=1).argmin() for vector in vectors]
    assert centres.NearestCentre(points).of(vectors).tolist() == expected


def test_prunes_distant_centres(monkeypatch):
    pair_counts = []

    def best_partners_spy(rows, candidates):
        pair_counts.append(len(rows) * len(candidates))
        return best_partners(rows, candidates)

    monkeypatch.setattr(centres, "best_partners", best_partners_spy)
    assert centres.NearestCentre(GRID).of(GRID + 0.25).tolist() == list(
        range(len(GRID))
    )
    assert sum(pair_counts) < len(GRID) ** 2 / 10


@pytest.mark.parametrize("scale", [1e-30, 1, 1e30])
def test_vectors_far_from_coplanar_centres_need_few_exact_comparisons(
    monkeypatch, scale
):
    pair_counts, rng = [], np.random.default_rng(1)

    def best_partners_spy(rows, candidates):
        pair_counts.append(len(rows) * len(candidates))
        return best_partners(rows, candidates)

    monkeypatch.setattr(centres, "best_partners", best_partners_spy)
    coplanar_centres = np.column_stack([GRID, np.zeros(len(GRID))]) * scale
    vectors = np.column_stack([rng.uniform(0, 79, (400, 2)), np.full(400, 60)]) * scale
    expected = [
        np.square(coplanar_centres - vector).sum(axis=1).argmin() for vector in vectors
    ]
    assert centres.NearestCentre(coplanar_centres).of(vectors).tolist() == expected
    assert sum(pair_counts) < len(vectors) * len(coplanar_centres) / 20
