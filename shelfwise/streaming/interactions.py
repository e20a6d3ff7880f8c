"""Streaming jobs over interactions. Both maintain per-user sums using map-side partial aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if

from shelfwise.defaults import MIN_RATINGS, REG
from shelfwise.functions.ratings import is_liked
from shelfwise.operators.feedback import extract_ratings
from shelfwise.operators.least_squares import (
    partial_sums,
    solve_keeping_sums,
    to_explicit_feedback,
)
from shelfwise.operators.model import infer_rank
from shelfwise.streaming.sinks import SHUFFLE_HASH, BatchedTable, run_foreach_batch


def track_eligible_users(
    interactions: DataFrame,
    target_path: str,
    min_ratings: int = MIN_RATINGS,
    interval: str | None = None,
) -> DataFrame:
    """Maintain (user_id, n_rated, n_liked, mean_rating) at ``target_path`` for users meeting ``min_ratings``."""
    user_stats = (
        extract_ratings(interactions)
        .groupBy("user_id")
        .agg(
            count("*").alias("n_rated"),
            count_if(is_liked()).alias("n_liked"),
            avg("rating").alias("mean_rating"),
        )
    )
    schema = "user_id bigint, n_rated bigint, n_liked bigint, mean_rating double"
    # The aggregates are already partitioned by user, so each task holds exactly one bucket and writes one file.
    table = BatchedTable(
        interactions.sparkSession,
        target_path,
        schema,
        keys=["user_id"],
        key_hash=SHUFFLE_HASH,
    )
    return run_foreach_batch(
        user_stats,
        table,
        lambda df, _: df.filter(col("n_rated") >= min_ratings),
        interval,
    )


def refresh_user_vectors(
    interactions: DataFrame,
    books: DataFrame,
    target_path: str,
    reg: float = REG,
    interval: str | None = None,
) -> DataFrame:
    """Maintain (user_id, n_ratings, features) at ``target_path``, fitted to all ratings so far with fixed book factors.

    The table also stores each user's least-squares sums, whose size is independent of the number of ratings. Each
    micro-batch updates the sums and re-solves only for its own users. Book factors are joined per micro-batch rather
    than in the streaming plan, because only there can a sudden hot key be spread across tasks to mitigate skew.
    """
    rank = infer_rank(books)
    schema = (
        "user_id bigint, n_ratings bigint, sums array<double>, features array<double>"
    )
    table = BatchedTable(
        interactions.sparkSession, target_path, schema, keys=["user_id"]
    )

    def solve_user_factors(ratings: DataFrame, _: int) -> DataFrame:
        new_sums = partial_sums(to_explicit_feedback(ratings), "user", books)
        old_sums = table.read(among=ratings).drop("features").toDF(*new_sums.columns)
        return solve_keeping_sums(new_sums.union(old_sums), rank, reg).toDF(
            "user_id", "n_ratings", "sums", "features"
        )

    return run_foreach_batch(
        extract_ratings(interactions), table, solve_user_factors, interval
    ).drop("sums")
