"""Single-machine NumPy reference implementations of the numerical jobs, written for clarity."""

import numpy as np
import pandas as pd


def solve_explicit_factors(
    ratings: pd.DataFrame, factors: pd.DataFrame, side: str, reg: float = 0.01
) -> pd.DataFrame:
    """Solve a ridge regression for each user or book, holding the other side's ``factors`` fixed."""
    other_id_col = "book_id" if side == "user" else "user_id"
    solutions = {}
    for key, group in ratings[ratings[other_id_col].isin(factors.index)].groupby(
        f"{side}_id"
    ):
        design = factors.loc[group[other_id_col]].to_numpy()
        penalty = reg * len(group) * np.eye(design.shape[1])
        solutions[key] = np.linalg.solve(
            design.T @ design + penalty, design.T @ group.rating.to_numpy()
        )
    return pd.DataFrame.from_dict(solutions, orient="index")


def solve_implicit_factors(
    strengths: np.ndarray, factors: np.ndarray, reg: float = 0.01
) -> np.ndarray:
    """Solve against fixed ``factors`` for implicit feedback, given as a dense matrix with 0 for unobserved pairs."""
    solutions = []
    for row in strengths:
        weighted = factors.T * (1 + row)
        penalty = reg * np.count_nonzero(row) * np.eye(factors.shape[1])
        solutions.append(
            np.linalg.solve(weighted @ factors + penalty, weighted @ (row > 0))
        )
    return np.array(solutions)


def run_als(
    ratings: pd.DataFrame, users: pd.DataFrame, reg: float = 0.01
) -> tuple[pd.DataFrame, pd.DataFrame]:
    for _ in range(10):
        books = solve_explicit_factors(ratings, users, "book", reg)
        users = solve_explicit_factors(ratings, books, "user", reg)
    return users, books


def rating_rmse(
    ratings: pd.DataFrame, users: pd.DataFrame, books: pd.DataFrame
) -> float:
    scores = (
        users.loc[ratings.user_id].to_numpy() * books.loc[ratings.book_id].to_numpy()
    ).sum(axis=1)
    return float(np.sqrt(np.mean(np.square(scores - ratings.rating.to_numpy()))))


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([np.sqrt(np.square(right - point).sum(axis=1)) for point in left])


def find_nearest_neighbours(points: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of each point's ``k`` nearest neighbours, excluding the point itself."""
    distances = pairwise_distances(points, points)
    np.fill_diagonal(distances, np.inf)
    return np.argsort(distances, axis=1, kind="stable")[:, :k]


def neighbour_recall(
    original: np.ndarray, projected: np.ndarray, k: int = 15
) -> np.ndarray:
    """Return the fraction of each point's ``k`` nearest neighbours preserved by a projection."""
    return np.array(
        [
            len(set(a) & set(b)) / k
            for a, b in zip(
                find_nearest_neighbours(original, k),
                find_nearest_neighbours(projected, k),
            )
        ]
    )


def project_pca_2d(books: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Project the points onto the first two principal components of the book vectors."""
    components = np.linalg.svd(books - books.mean(axis=0), full_matrices=False)[2][:2]
    components = np.array(
        [
            component * np.sign(component[np.abs(component).argmax()])
            for component in components
        ]
    )
    return (points - books.mean(axis=0)) @ components.T


def k_means_cost(points: np.ndarray, k: int) -> float:
    unique_points = np.unique(points, axis=0)
    centroids = unique_points[
        np.random.default_rng(0).choice(len(unique_points), k, replace=False)
    ]
    for _ in range(200):
        labels = pairwise_distances(centroids, points).argmin(axis=0)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return float(np.square(pairwise_distances(centroids, points).min(axis=0)).sum())
