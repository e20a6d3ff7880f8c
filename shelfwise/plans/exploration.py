"""Jobs that explore the latent space: genres, neighbours, clusters and 2D projections."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, when

from shelfwise.defaults import MAP_BOOKS, MAP_SEED, NEIGHBOUR_EFFORT, NEIGHBOURS, SEED
from shelfwise.functions.genres import GENRES, top_genre, max_votes
from shelfwise.functions.vectors import vector_to_columns
from shelfwise.operators.clustering import cluster_vectors
from shelfwise.operators.genres import (
    favourite_genres,
    genre_labels,
    count_genre_pairs,
    labelled_vectors,
    get_latest_documents,
    with_genre,
)
from shelfwise.operators.model import infer_rank
from shelfwise.operators.neighbours import (
    neighbour_graph,
    neighbour_lists,
    neighbour_overlap,
)
from shelfwise.operators.projection import Plane, project, with_grid_bins
from shelfwise.operators.sampling import sample_exact_size
from shelfwise.operators.sheet import Sheet
from shelfwise.plans.inputs import Inputs
from shelfwise.session import run_concurrently
from shelfwise.sources import store
from shelfwise.sources.genre_json import read_genre_json
from shelfwise.sources.scratch import materialize
from shelfwise.sources.workspace import resolve_workspace

__all__ = [
    "book_neighbours_approximate",
    "book_neighbours_exact",
    "cluster_book_factors",
    "cluster_genre_profile",
    "compare_book_maps",
    "dominant_genre",
    "genre_density_grid",
    "label_book_factors",
    "map_books_by_genre",
    "neighbour_genre_mix",
    "project_books_and_users",
    "unfold_book_map",
    "user_favourite_genre",
]


def dominant_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's most-voted genre and its vote count, keyed by external id."""
    votes = col("genres")
    records = Inputs(spark, data_dir).table("book_genres")
    return records.select(
        "book_id", top_genre(votes).alias("genre"), max_votes(votes).alias("votes")
    )


def label_book_factors(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Label each book vector with its dominant genre and flatten it into scalar columns for external analysis."""
    inputs = Inputs(spark, data_dir, model_path)
    labelled = labelled_vectors(inputs.books, inputs.genre_labels)
    return labelled.select(
        col("id").alias("book_id"),
        "genre",
        *vector_to_columns("features", infer_rank(inputs.books)),
    )


def user_favourite_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each user with their most-liked genre, so that plots can colour both users and books by genre."""
    inputs = Inputs(spark, data_dir)
    return favourite_genres(inputs.log, inputs.genre_labels)


def book_neighbours_exact(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = NEIGHBOURS,
    model_path: str | None = None,
) -> DataFrame:
    """Build the exact k-nearest-neighbour graph of the book vectors, used for similar-book recommendations."""
    return neighbour_graph(Inputs(spark, data_dir, model_path).books, k)


def book_neighbours_approximate(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = NEIGHBOURS,
    effort: float = NEIGHBOUR_EFFORT,
    seed: int = SEED,
    model_path: str | None = None,
) -> DataFrame:
    """Build an approximate k-nearest-neighbour graph of the books by probing only the most promising index cells."""
    return neighbour_graph(Inputs(spark, data_dir, model_path).books, k, effort, seed)


def neighbour_genre_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = NEIGHBOURS,
    model_path: str | None = None,
) -> DataFrame:
    """Measure genre separation: for each genre, the genre distribution of its books' nearest labelled neighbours."""
    inputs = Inputs(spark, data_dir, model_path)
    books = materialize(
        labelled_vectors(inputs.books, inputs.genre_labels), "labelled-books"
    )
    pair_counts = count_genre_pairs(neighbour_lists(books, k), books)
    return pair_counts.withColumn(
        "share", col("n_pairs") / F.sum("n_pairs").over(Window.partitionBy("genre"))
    )


def cluster_book_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    n_clusters: int = 10,
    seed: int = SEED,
    model_path: str | None = None,
) -> DataFrame:
    """Cluster the books in the latent space, for comparison with genres or browsing by taste."""
    books = Inputs(spark, data_dir, model_path).books
    return cluster_vectors(books, n_clusters, seed).withColumnRenamed("id", "book_id")


def cluster_genre_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    n_clusters: int = 10,
    seed: int = SEED,
    model_path: str | None = None,
) -> DataFrame:
    """Compute the book count, share and lift of each genre within each cluster.

    ``lift`` is the genre's share of the cluster divided by its share of the catalogue; above 1 it is overrepresented.
    """
    inputs = Inputs(spark, data_dir, model_path)
    members = cluster_vectors(inputs.books, n_clusters, seed).withColumnRenamed(
        "id", "book_id"
    )
    counts = (
        with_genre(members, inputs.genre_labels)
        .groupBy("cluster_no", "genre")
        .agg(count("*").alias("n_books"))
    )
    cluster_total, genre_total, grand_total = (
        F.sum("n_books").over(Window.partitionBy(*keys))
        for keys in (["cluster_no"], ["genre"], [])
    )
    share = col("n_books") / cluster_total
    return counts.withColumns(
        {"share": share, "lift": share / (genre_total / grand_total)}
    )


def project_books_and_users(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Project all books and users onto the first two principal components of the book vectors."""
    model = Inputs(spark, data_dir, model_path).model
    return project(model.vectors(), Plane.fit(model.books))


def genre_density_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    n_bins: int = 50,
    model_path: str | None = None,
) -> DataFrame:
    """Count books per genre and grid cell of the PCA projection, to plot the whole catalogue without sampling."""
    inputs = Inputs(spark, data_dir, model_path)
    points = with_grid_bins(project(inputs.books, Plane.fit(inputs.books)), n_bins)
    per_cell_genre = labelled_vectors(points, inputs.genre_labels).groupBy(
        "bin_x", "bin_y", "genre"
    )
    return per_cell_genre.agg(count("*").alias("n_books"))


def map_books_by_genre(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = MAP_BOOKS,
    seed: int = MAP_SEED,
    genres: Sequence[str] = GENRES,
    model_path: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Write (book_id, genre, x, y) for a scatter plot of ``size`` books, labelled from the raw genre documents."""
    inputs = Inputs(spark, data_dir, model_path)
    labels = genre_labels(
        get_latest_documents(read_genre_json(spark, inputs.genre_files(), genres)),
        inputs.book_map,
    )
    sample = sample_exact_size(
        materialize(labelled_vectors(inputs.books, labels), "labelled-books"),
        "id",
        size,
        seed,
    )
    points = project(sample, Sheet.fit(sample)).withColumnRenamed("id", "book_id")
    return store.publish(
        points,
        f"{resolve_workspace(spark, workspace)}/book_map",
        {"size": size, "seed": seed},
    )


def unfold_book_map(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Write (book_id, genre, x, y) for all books, projected nonlinearly to separate genres that overlap under PCA."""
    inputs = Inputs(spark, data_dir, model_path)
    points = project(inputs.books, Sheet.fit(inputs.books)).withColumnRenamed(
        "id", "book_id"
    )
    labelled = with_genre(points, inputs.genre_labels).select(
        "book_id", "genre", "x", "y"
    )
    return store.publish(
        labelled, f"{resolve_workspace(spark, workspace)}/unfolded_book_map"
    )


def compare_book_maps(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = NEIGHBOURS,
    model_path: str | None = None,
) -> DataFrame:
    """Evaluate the PCA (plane) and nonlinear (sheet) projections of the labelled books against the latent space.

    ``neighbours_kept`` is the mean fraction of a book's ``k`` nearest neighbours preserved by the projection, and
    ``same_genre_share`` is the fraction of its neighbours in the projection that have the same genre.
    """
    inputs = Inputs(spark, data_dir, model_path)
    books = materialize(
        labelled_vectors(inputs.books, inputs.genre_labels), "labelled-books"
    )
    true_neighbours = materialize(neighbour_lists(books, k), "neighbours")
    projections = {"learned_space": None, "plane": Plane, "sheet": Sheet}

    def evaluate_layout(layout: str) -> DataFrame:
        neighbours = true_neighbours
        if projection_cls := projections[layout]:
            points = project(books, projection_cls.fit(books)).select(
                "id", array("x", "y").alias("features")
            )
            neighbours = materialize(
                neighbour_lists(materialize(points, "points"), k), "neighbours"
            )
        overlap = neighbour_overlap(neighbours, true_neighbours).select("overlap")
        same_genre_pairs = when(
            col("genre") == col("neighbour_genre"), col("n_pairs")
        ).otherwise(0)
        return overlap.unionByName(
            count_genre_pairs(neighbours, books), allowMissingColumns=True
        ).agg(
            lit(layout).alias("layout"),
            count("overlap").alias("n_books"),
            avg("overlap").alias("neighbours_kept"),
            (F.sum(same_genre_pairs) / F.sum("n_pairs")).alias("same_genre_share"),
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, evaluate_layout, projections)
    )
