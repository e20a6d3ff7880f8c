"""Jobs that evaluate the stored model and two baselines on held-out ratings.

A user's recommendations are their exact top ``k`` books, excluding those predicted below three stars. Their
relevant books are the held-out books that they rated three stars or higher.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    get,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from shelfwise.defaults import EVALUATION_K
from shelfwise.functions.ranking import average_precision, precision_at
from shelfwise.functions.ratings import has_both_ids
from shelfwise.operators.baselines import DAMPING, BiasModel, most_liked_books
from shelfwise.operators.evaluation import (
    aggregate_hits,
    find_hits,
    build_evaluation_lists,
    compute_model_metrics,
    ranking_metrics_at_k,
    ranking_metric_aggregates,
    rmse,
    build_ground_truth_lists,
)
from shelfwise.operators.feedback import liked_pairs
from shelfwise.operators.genres import with_genre
from shelfwise.operators.recommending import explode_lists
from shelfwise.plans.inputs import Inputs
from shelfwise.plans.reports import compute_and_log_summary

__all__ = [
    "bias_baseline",
    "evaluate_model_exact",
    "evaluate_unseen_lists",
    "evaluate_val_and_test",
    "per_user_ranking_metrics",
    "popularity_baseline",
    "ranking_report",
    "rating_error_by_genre",
    "rating_error_by_history_size",
    "recommendation_and_truth_lists",
    "recommendation_exposure",
]


def evaluate_model_exact(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = EVALUATION_K,
    panel: str = "val",
    model_path: str | None = None,
) -> DataFrame:
    """Report the model's RMSE, precision and mean average precision on one panel, along with the elapsed time."""
    inputs = Inputs(spark, data_dir, model_path)
    return compute_and_log_summary(
        "Exact ranking and evaluation",
        lambda: compute_model_metrics(inputs.model, inputs.panel(panel), k),
    )


def evaluate_val_and_test(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = EVALUATION_K,
    model_path: str | None = None,
) -> DataFrame:
    """Compute the model's RMSE, precision and mean average precision for each panel."""
    inputs = Inputs(spark, data_dir, model_path)
    return compute_model_metrics(inputs.model, inputs.heldout, k, by=["panel"])


def evaluate_unseen_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = EVALUATION_K,
    panel: str = "val",
    model_path: str | None = None,
) -> DataFrame:
    """Evaluate recommendations that exclude books the user rated in training, matching serving behaviour."""
    inputs = Inputs(spark, data_dir, model_path)
    return _compute_user_hits(inputs, panel, k, exclude=inputs.ratings).agg(
        *ranking_metric_aggregates(k)
    )


def ranking_report(
    spark: SparkSession,
    data_dir: str,
    *,
    lengths: Sequence[int] = (10, 100, 500),
    panel: str = "val",
    model_path: str | None = None,
) -> DataFrame:
    """Compute precision, recall, truncated mean average precision and NDCG at each cutoff in ``lengths``."""
    return ranking_metrics_at_k(
        _compute_user_hits(Inputs(spark, data_dir, model_path), panel, max(lengths)),
        lengths,
    )


def per_user_ranking_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = EVALUATION_K,
    panel: str = "val",
    model_path: str | None = None,
) -> DataFrame:
    """Compute ranking metrics for each user in a panel, to identify users the model performs poorly for."""
    hits = col("hits")
    return _compute_user_hits(Inputs(spark, data_dir, model_path), panel, k).select(
        "user_id",
        "n_relevant",
        "n_listed",
        F.size(hits).alias("n_hits"),
        get(hits, 0).alias("first_hit"),
        precision_at(hits, lit(k)).alias("precision_at_k"),
        average_precision(hits, col("n_relevant")).alias("average_precision"),
    )


def recommendation_and_truth_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = EVALUATION_K,
    panel: str = "val",
    model_path: str | None = None,
) -> DataFrame:
    """Return each user's ranked recommendations and relevant books as arrays, for use with any ranking metric."""
    inputs = Inputs(spark, data_dir, model_path)
    heldout = inputs.panel(panel)
    lists = build_evaluation_lists(
        inputs.model, liked_pairs(heldout), k, attach=build_ground_truth_lists(heldout)
    )
    return lists.select(
        "user_id",
        col("books").alias("predicted"),
        "scores",
        "relevant",
        "relevant_distinct",
    )


def recommendation_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = EVALUATION_K,
    panel: str = "val",
    model_path: str | None = None,
) -> DataFrame:
    """Count the recommendations and ratings for each book.

    This shows catalogue coverage and which long-tail books are over-recommended.
    """
    inputs = Inputs(spark, data_dir, model_path)
    recs = explode_lists(build_evaluation_lists(inputs.model, inputs.panel(panel), k))
    exposure = recs.groupBy("book_id").agg(
        count("*").alias("n_lists"), F.min("rank").alias("best_rank")
    )
    rating_counts = inputs.ratings.groupBy("book_id").agg(count("*").alias("n_ratings"))
    books = inputs.books.select(col("id").alias("book_id"))
    return (
        books.join(exposure, "book_id", "left")
        .join(rating_counts, "book_id", "left")
        .fillna(0, ["n_lists", "n_ratings"])
    )


def rating_error_by_history_size(
    spark: SparkSession,
    data_dir: str,
    *,
    panel: str = "val",
    model_path: str | None = None,
) -> DataFrame:
    """Compute rating error and total versus scored row counts, bucketed by each user's number of ratings."""
    inputs = Inputs(spark, data_dir, model_path)
    error = col("score") - col("rating")
    scored = inputs.model.score(
        inputs.panel(panel).filter(has_both_ids()), keep_cold=True
    )
    per_user = scored.groupBy("user_id").agg(
        count("*").alias("n_rows"),
        count(error).alias("n_scored"),
        F.sum(F.pow(error, 2)).alias("squared"),
        F.sum(F.abs(error)).alias("absolute"),
    )
    size = zeroifnull("count")
    bucket = (
        when(size <= 10, "0-10")
        .when(size <= 50, "11-50")
        .when(size <= 200, "51-200")
        .otherwise("201+")
    )
    with_history = per_user.join(
        inputs.ratings.groupBy("user_id").count(), "user_id", "left"
    )
    return with_history.groupBy(bucket.alias("band")).agg(
        count("*").alias("n_users"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_scored").alias("n_scored"),
        sqrt(try_divide(F.sum("squared"), F.sum("n_scored"))).alias("rmse"),
        try_divide(F.sum("absolute"), F.sum("n_scored")).alias("mae"),
    )


def rating_error_by_genre(
    spark: SparkSession,
    data_dir: str,
    *,
    panel: str = "val",
    model_path: str | None = None,
) -> DataFrame:
    """Compute rating error per genre, to show where the model over- or underpredicts."""
    inputs = Inputs(spark, data_dir, model_path)
    heldout = inputs.panel(panel)
    per_genre = with_genre(
        inputs.model.score(heldout), inputs.genre_labels, hot=heldout
    ).groupBy("genre")
    return per_genre.agg(
        count("*").alias("n_scored"),
        avg("rating").alias("mean_rating"),
        avg("score").alias("mean_score"),
        rmse().alias("rmse"),
    )


def popularity_baseline(
    spark: SparkSession, data_dir: str, *, k: int = EVALUATION_K
) -> DataFrame:
    """Evaluate recommending the ``k`` most-liked books to every user, as a baseline for personalised ranking."""
    inputs = Inputs(spark, data_dir)
    top_books = broadcast(most_liked_books(inputs.log, k))
    relevant_ranks = liked_pairs(inputs.heldout, "panel").join(
        top_books, "book_id", "left"
    )
    return (
        aggregate_hits(relevant_ranks, ["panel", "user_id"])
        .groupBy("panel")
        .agg(*ranking_metric_aggregates(k))
    )


def bias_baseline(
    spark: SparkSession, data_dir: str, *, damping: float = DAMPING
) -> DataFrame:
    """Evaluate predicting the global mean plus book and user biases, as an error baseline for factor models."""
    inputs = Inputs(spark, data_dir)
    model = BiasModel.fit(inputs.ratings, damping)
    per_panel = model.score(inputs.heldout.filter(has_both_ids())).groupBy("panel")
    return per_panel.agg(
        count("*").alias("n_rows"),
        rmse(lit(model.mean).cast("double")).alias("rmse_global"),
        rmse().alias("rmse_offsets"),
    )


def _compute_user_hits(
    inputs: Inputs, panel: str, k: int, exclude: DataFrame | None = None
) -> DataFrame:
    relevant = liked_pairs(inputs.panel(panel))
    return find_hits(
        relevant, build_evaluation_lists(inputs.model, relevant, k, exclude=exclude)
    )
