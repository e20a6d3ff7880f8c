"""Structured Streaming jobs over the tables in the data directory.

Each job processes the available files and returns its output table. A rerun with the same workspace resumes from
the checkpoint and processes only new files. If ``interval`` is set, the job keeps running.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.defaults import REG
from shelfwise.plans.inputs import Inputs
from shelfwise.sources import store
from shelfwise.sources.catalog import stream_table
from shelfwise.sources.interaction_csv import stream_interaction_csv
from shelfwise.sources.workspace import resolve_workspace
from shelfwise.streaming.interactions import refresh_user_vectors, track_eligible_users
from shelfwise.streaming.reviews import (
    track_daily_error,
    track_weekly_top_books,
    upsert_ratings,
)
from shelfwise.streaming.sinks import run_append_stream

__all__ = [
    "stream_daily_model_error",
    "stream_ingest_interactions",
    "stream_refresh_user_vectors",
    "stream_upsert_review_ratings",
    "stream_user_eligibility",
    "stream_weekly_top_books",
]


def watch(
    spark: SparkSession,
    inbox: str,
    target: str,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append each CSV file arriving under ``inbox`` to the typed table at ``target`` exactly once."""
    return run_append_stream(
        stream_interaction_csv(spark, inbox, files_per_batch), target, interval
    )


def stream_ingest_interactions(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Stream the delivered CSV files into a typed table, recording each row's source file.

    If the input lines change, the files are regenerated and ingested into a new table. Use ``watch`` to ingest
    a growing directory incrementally.
    """
    workspace = resolve_workspace(spark, workspace)
    inbox = Inputs(spark, data_dir).interaction_files(workspace)
    target = f"{workspace}/streamed_interactions/delivery_{store.get_change_token(spark, inbox.rpartition('/')[0])}"
    return watch(spark, inbox, target, files_per_batch=files_per_batch)


def stream_user_eligibility(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Maintain running rating counts from the interaction stream for users who meet the activity threshold."""
    interactions = stream_table(spark, data_dir, "interactions", files_per_batch)
    return track_eligible_users(
        interactions,
        f"{resolve_workspace(spark, workspace)}/eligible_users",
        interval=interval,
    )


def stream_refresh_user_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    reg: float = REG,
    files_per_batch: int | None = None,
    interval: str | None = None,
    model_path: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Refit user vectors as ratings arrive, keeping recommendations up to date between training runs."""
    interactions = stream_table(spark, data_dir, "interactions", files_per_batch)
    target = f"{resolve_workspace(spark, workspace)}/fresh_user_vectors"
    return refresh_user_vectors(
        interactions, Inputs(spark, data_dir, model_path).books, target, reg, interval
    )


def stream_upsert_review_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Upsert incoming reviews into a table of current ratings, handling edits, duplicates and late-arriving rows."""
    inputs = Inputs(spark, data_dir)
    reviews = stream_table(spark, data_dir, "book_reviews", files_per_batch)
    target = f"{resolve_workspace(spark, workspace)}/review_ratings"
    return upsert_ratings(reviews, inputs.user_map, inputs.book_map, target, interval)


def stream_daily_model_error(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
    model_path: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Track the stored model's daily RMSE and coverage on incoming ratings to detect when it needs retraining."""
    inputs = Inputs(spark, data_dir, model_path)
    reviews = stream_table(spark, data_dir, "book_reviews", files_per_batch)
    target = f"{resolve_workspace(spark, workspace)}/daily_model_error"
    return track_daily_error(
        reviews, inputs.model, inputs.user_map, inputs.book_map, target, interval
    )


def stream_weekly_top_books(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Maintain each week's most-liked books from the review stream, as a fallback for cold-start users."""
    reviews = stream_table(spark, data_dir, "book_reviews", files_per_batch)
    target = f"{resolve_workspace(spark, workspace)}/weekly_top_books"
    return track_weekly_top_books(reviews, target, interval=interval)
