"""Jobs that score and recommend books with the stored model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwise.defaults import EVALUATION_K, RECOMMENDATION_K
from shelfwise.operators.feedback import unread_pairs
from shelfwise.operators.identity import with_external_id
from shelfwise.operators.recommending import (
    top_k_books,
    top_k_candidates,
    top_k_users,
    explode_lists,
)
from shelfwise.operators.skew import materialize_unless_small
from shelfwise.plans.inputs import Inputs
from shelfwise.sources import store
from shelfwise.sources.workspace import resolve_workspace

__all__ = [
    "publish_recommendations",
    "recommend_readers_for_books",
    "recommend_top_books",
    "recommend_unseen_books",
    "rerank_unread_shelf",
    "score_heldout_pairs",
]


def score_heldout_pairs(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Predict the rating of every held-out row, dropping those whose user or book has no vector."""
    inputs = Inputs(spark, data_dir, model_path)
    return inputs.model.score(inputs.heldout)


def recommend_top_books(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = EVALUATION_K,
    panel: str = "val",
    model_path: str | None = None,
) -> DataFrame:
    """Return the exact top ``k`` books in the full catalogue for each user in ``panel``, including shelved books."""
    inputs = Inputs(spark, data_dir, model_path)
    return explode_lists(
        top_k_books(inputs.model.users_among(inputs.panel(panel)), inputs.books, k)
    )


def recommend_unseen_books(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = RECOMMENDATION_K,
    model_path: str | None = None,
) -> DataFrame:
    """Return the top ``k`` books for each user, excluding books they have already shelved."""
    inputs = Inputs(spark, data_dir, model_path)
    return explode_lists(top_k_books(inputs.users, inputs.books, k, exclude=inputs.log))


def rerank_unread_shelf(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = RECOMMENDATION_K,
    model_path: str | None = None,
) -> DataFrame:
    """Return each user's top ``k`` shelved but unread books, among those they are predicted to like."""
    inputs = Inputs(spark, data_dir, model_path)
    return top_k_candidates(
        inputs.model.score(unread_pairs(inputs.log), hot=inputs.log), k
    )


def recommend_readers_for_books(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = RECOMMENDATION_K,
    model_path: str | None = None,
) -> DataFrame:
    """Return the top ``k`` users by predicted score for each book, for targeted promotion."""
    return top_k_users(Inputs(spark, data_dir, model_path).model, k)


def publish_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = RECOMMENDATION_K,
    model_path: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Publish each user's top ``k`` books with external ids and titles, replacing the previous version.

    Books without an external id are filtered out before ranking to avoid gaps in the ranks.
    """
    inputs = Inputs(spark, data_dir, model_path)
    titles = inputs.table("book_details").select(
        col("book_id").alias("external_id"), "title"
    )
    catalogue = materialize_unless_small(
        inputs.book_map.join(titles, "external_id", "left"), "titles"
    )
    users = inputs.users.join(inputs.user_map, "id", "left_semi")
    books = inputs.books.join(inputs.book_map, "id", "left_semi")

    top_k_lists = materialize_unless_small(top_k_books(users, books, k), "lists")
    exploded = explode_lists(with_external_id(top_k_lists, inputs.user_map, "user"))
    output_df = with_external_id(exploded, catalogue, "book").select(
        "user_id", "rank", "book_id", "title", "score"
    )
    return store.publish(
        output_df, f"{resolve_workspace(spark, workspace)}/recommendations", {"k": k}
    )
