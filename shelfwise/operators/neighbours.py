"""The k-nearest-neighbour (k-NN) graph of a set of vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    col,
    collect_list,
    flatten,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    zip_with,
)

from shelfwise.defaults import NEIGHBOURS
from shelfwise.functions.arrays import from_matrix, to_matrix
from shelfwise.operators.search import (
    EUCLIDEAN,
    build_index,
    search_exact,
    search_index,
)
from shelfwise.operators.skew import lookup_join
from shelfwise.sources.scratch import materialize


def neighbour_lists(
    vectors: DataFrame, k: int, effort: float = 1.0, seed: int = 0
) -> DataFrame:
    """Return (id, neighbours) with the ``k`` nearest other vectors as (neighbour_id, distance), nearest first.

    Uses Euclidean distance and breaks ties by the smaller id. With ``effort`` below 1 the search is approximate.
    """
    vectors = vectors.select("id", "features")
    if effort == 1:
        lists = search_exact(vectors, vectors, EUCLIDEAN, k + 1)
    else:
        lists = search_index(
            vectors, build_index(vectors, EUCLIDEAN, seed), k + 1, effort
        )
    neighbours = zip_with(
        "matches",
        "merits",
        lambda match, score: struct(
            match.alias("neighbour_id"), sqrt(F.abs(score)).alias("distance")
        ),
    )
    without_self = F.filter(
        neighbours, lambda neighbour: neighbour["neighbour_id"] != col("id")
    )
    return lists.select("id", F.slice(without_self, 1, k).alias("neighbours"))


def neighbour_graph(
    books: DataFrame, k: int, effort: float = 1.0, seed: int = 0
) -> DataFrame:
    """Explode ``neighbour_lists`` into (book_id, rank, neighbour_id, distance) edges."""
    edges = neighbour_lists(books, k, effort, seed).select(
        "id", posexplode("neighbours")
    )
    return edges.select(
        col("id").alias("book_id"), (col("pos") + 1).alias("rank"), "col.*"
    )


def neighbour_overlap(lists: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return (id, overlap), the recall of each list against the true neighbours; null if there are none."""
    retrieved = lists.select("id", col("neighbours.neighbour_id").alias("found"))
    joined = retrieved.join(
        ground_truth.select("id", col("neighbours.neighbour_id").alias("wanted")), "id"
    )
    overlap = try_divide(size(array_intersect("found", "wanted")), size("wanted"))
    return joined.select("id", overlap.alias("overlap"))


def project_by_neighbours(
    queries: DataFrame,
    references: DataFrame,
    points: DataFrame,
    seed: int,
    k: int = NEIGHBOURS,
) -> DataFrame:
    """Project each query to (id, x, y), where the ``points`` of its ``k`` nearest ``references`` are densest.

    A 2D embedding splits some neighbourhoods, so the mean over all neighbours could be far from every one of them.
    """
    lists = materialize(
        search_index(queries, build_index(references, EUCLIDEAN, seed), k, 1.0), "hosts"
    )
    nearest = lists.select("id", posexplode("matches").alias("rank", "host"))
    with_points = lookup_join(
        nearest, points.selectExpr("id AS host", "array(x, y) AS point"), "host"
    )
    per_query = with_points.groupBy("id").agg(
        sort_array(collect_list(struct("rank", "point"))).alias("hosts")
    )
    position = arrow_udf(_densest_subset_mean, "array<double>")(flatten("hosts.point"))
    return per_query.select("id", position[0].alias("x"), position[1].alias("y"))


def _densest_subset_mean(coordinates: pa.Array) -> pa.Array:
    """Return the centroid of the most tightly clustered third of each row's points."""
    points = to_matrix(coordinates).reshape(len(coordinates), -1, 2)
    distances = np.linalg.norm(points[:, :, None] - points[:, None], axis=3)
    closest = np.argsort(distances, axis=2, kind="stable")[
        :, :, : (points.shape[1] + 2) // 3
    ]
    rows = np.arange(len(points))
    centres = np.take_along_axis(distances, closest, axis=2).sum(axis=2).argmin(axis=1)
    return from_matrix(points[rows[:, None], closest[rows, centres]].mean(axis=1))
