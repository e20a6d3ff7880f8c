"""Jobs that sample, split and encode the interaction log for training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from shelfwise.defaults import MIN_RATINGS, SEED
from shelfwise.functions.ratings import is_rated
from shelfwise.operators.dense_core import filter_k_core
from shelfwise.operators.feedback import (
    index_map,
    matrix_indices,
    compute_implicit_strengths,
    with_indices,
)
from shelfwise.operators.genres import with_genre
from shelfwise.operators.grouping import aggregate_in_bounded_tasks
from shelfwise.operators.sampling import smallest_sample_percent
from shelfwise.operators.skew import estimate_task_count
from shelfwise.operators.splitting import (
    active_histories,
    cohort,
    is_odd_row,
    of_seen_books,
)
from shelfwise.plans import stages
from shelfwise.plans.inputs import Inputs
from shelfwise.sources import store
from shelfwise.sources.catalog import table_path
from shelfwise.sources.workspace import Dataset, resolve_workspace

__all__ = [
    "alternate_history_halves",
    "assign_user_cohorts",
    "dense_rating_core",
    "downsample_users",
    "drop_unseen_books",
    "encode_dense_ids",
    "implicit_strength",
    "sample_ladder",
    "split_train_val_test",
    "write_genre_subsets",
]


def downsample_users(
    spark: SparkSession,
    data_dir: str,
    *,
    percent: float = 25,
    seed: int = SEED,
    workspace: str | None = None,
) -> DataFrame:
    """Write a seeded sample of users, with all their interactions, as a small dataset for prototyping."""
    log_path = table_path(data_dir, "interactions")
    workspace = resolve_workspace(spark, workspace)
    return stages.downsample(spark, log_path, workspace, percent=percent, seed=seed)


def sample_ladder(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (1, 5, 25),
    seed: int = SEED,
    workspace: str | None = None,
) -> DataFrame:
    """Write nested user samples and return each user's smallest sample percentage and row count.

    Each sample is drawn from the next larger one, so only the largest scans the full log.
    """
    source_path = table_path(data_dir, "interactions")
    workspace = resolve_workspace(spark, workspace)
    for percent in sorted(set(percents), reverse=True):
        stages.downsample(spark, source_path, workspace, percent=percent, seed=seed)
        source_path = Dataset.of_percent(workspace, percent).sample
    by_user = (
        Inputs(spark, data_dir)
        .log.filter(col("user_id").isNotNull())
        .groupBy("user_id")
    )
    return by_user.agg(
        smallest_sample_percent(percents, seed).alias("smallest_percent"),
        count("*").alias("n_rows"),
    )


def split_train_val_test(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = SEED,
    workspace: str | None = None,
) -> DataFrame:
    """Split active users 60/20/20; validation and test users keep half of their ratings in training."""
    dataset = Dataset.of_percent(resolve_workspace(spark, workspace))
    return stages.split(
        spark, dataset.folder, seed=seed, source=table_path(data_dir, "interactions")
    )


def assign_user_cohorts(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = SEED,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Return each active user's split cohort, rating count and held-out rating count.

    This needs only one aggregation, so a seed can be checked before splitting the log, e.g. for a user with
    very many ratings being assigned to validation.
    """
    rating_counts = (
        Inputs(spark, data_dir)
        .ratings.groupBy("user_id")
        .agg(count("*").alias("n_ratings"))
    )
    active_users = rating_counts.filter(col("n_ratings") >= min_ratings).withColumn(
        "cohort", cohort(seed)
    )
    held_out_expr = "CASE cohort WHEN 'val' THEN (n_ratings + 1) div 2 WHEN 'test' THEN n_ratings div 2 ELSE 0 END"
    return active_users.selectExpr(
        "user_id", "cohort", "n_ratings", f"{held_out_expr} AS n_held_out"
    )


def alternate_history_halves(
    spark: SparkSession, data_dir: str, *, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Hold out every other rating of each active user, to evaluate on all users rather than one cohort."""
    return active_histories(Inputs(spark, data_dir).ratings, min_ratings).withColumn(
        "held_out", is_odd_row()
    )


def drop_unseen_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop held-out ratings of cold-start books, which collaborative filtering cannot score without training data."""
    inputs = Inputs(spark, data_dir)
    return of_seen_books(inputs.heldout, inputs.ratings)


def encode_dense_ids(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Encode sparse 64-bit ids as 1-based matrix indices, and write the ratings with their index-to-id maps."""
    ratings = Inputs(spark, data_dir).ratings
    indices = matrix_indices(ratings)
    staged = store.StagedVersion(
        spark, f"{resolve_workspace(spark, workspace)}/encoded_ratings"
    )
    index_maps = staged.write_all(
        user_index=index_map(indices, "user"), book_index=index_map(indices, "book")
    )
    staged.write(
        with_indices(ratings, *index_maps).select(
            "user_id", "book_id", "user_index", "book_index", "rating"
        )
    )
    return staged.commit().table()


def implicit_strength(
    spark: SparkSession,
    data_dir: str,
    *,
    shelved: float = 1.0,
    read: float = 1.0,
    reviewed: float = 1.0,
) -> DataFrame:
    """Combine the shelved, read and reviewed signals into one implicit-feedback strength per user and book."""
    return compute_implicit_strengths(
        Inputs(spark, data_dir).log, shelved, read, reviewed
    )


def write_genre_subsets(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Write the log partitioned by dominant genre, for smaller recommenders, and return counts per genre.

    Each task writes its own rows to all genre partitions, so a large genre does not cause skew. This requires
    a sort by genre within each task, so the number of rows per task is bounded.
    """
    inputs = Inputs(spark, data_dir)
    target = f"{resolve_workspace(spark, workspace)}/genre_subsets"
    labelled = with_genre(
        inputs.log, inputs.genre_labels, n_tasks=estimate_task_count(inputs.log)
    )
    subsets = store.publish(labelled, target, partition_by=["genre"])
    count_exprs = count("*").alias("n_rows"), count_if(is_rated()).alias("n_rated")
    pair_counts = aggregate_in_bounded_tasks(
        subsets, ["genre", "user_id", "book_id"], *count_exprs
    )
    return pair_counts.groupBy("genre").agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("book_id").alias("n_books"),
        coalesce(F.sum("n_rated"), lit(0)).alias("n_rated"),
    )


def dense_rating_core(
    spark: SparkSession, data_dir: str, *, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return the k-core of the ratings by iteratively dropping users and books with too few ratings."""
    return filter_k_core(Inputs(spark, data_dir).ratings, min_ratings)
