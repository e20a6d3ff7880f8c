"""Data profiling and data quality jobs to run before modelling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwise.defaults import MIN_RATINGS
from shelfwise.functions.genres import voted_genres
from shelfwise.operators import profiling
from shelfwise.operators.feedback import count_rows_per_id
from shelfwise.operators.skew import materialize_unless_small
from shelfwise.plans.inputs import Inputs

__all__ = [
    "approximate_activity_quantiles",
    "approximate_genre_audience",
    "audit_heldout_leakage",
    "audit_id_coverage",
    "book_rating_stats",
    "profile_interaction_log",
    "user_activity",
]


def profile_interaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the log's size, density, duplicate pairs, null ids and out-of-range values in one row."""
    return profiling.profile_log(Inputs(spark, data_dir).log)


def user_activity(
    spark: SparkSession, data_dir: str, *, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Count the books each user shelved, read, reviewed and rated, and flag users eligible for the experiment."""
    return profiling.activity_per_user(Inputs(spark, data_dir).log, min_ratings)


def book_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's audience, rating stats and popularity rank, to show how many have enough training data."""
    return profiling.audience_per_book(Inputs(spark, data_dir).log)


def audit_id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the log's users and books that lack an external id, a vector or a genre record.

    Downstream joins on these tables would silently drop the listed ids. ``n_rows`` is the number of affected log rows.
    """
    inputs = Inputs(spark, data_dir)
    reference_tables = {
        "has_external_id": {"user": inputs.user_map, "book": inputs.book_map},
        "has_vector": {"user": inputs.users, "book": inputs.books},
        "has_genre_record": {
            "book": inputs.genre_votes.withColumnRenamed("book_id", "id")
        },
    }
    return profiling.find_uncovered_ids(count_rows_per_id(inputs.log), reference_tables)


def audit_heldout_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each held-out panel for pairs leaked into training, unseen users and books, and shared users."""
    inputs = Inputs(spark, data_dir)
    return profiling.leakage_per_panel(inputs.heldout, inputs.ratings)


def approximate_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users and user-book pairs per genre, to size genre subsets cheaply.

    A book counts towards every genre that it has votes for. The 'all' row covers the whole log.
    """
    inputs = Inputs(spark, data_dir)
    genres = inputs.genre_votes.withColumn(
        "genres", voted_genres(col("genres"))["genre"]
    )
    return profiling.estimate_audience(
        inputs.log, materialize_unless_small(genres, "voted-genres")
    )


def approximate_activity_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of rating counts per user and per book, to choose activity thresholds and detect skew."""
    return profiling.activity_quantiles(Inputs(spark, data_dir).ratings, percentiles)
