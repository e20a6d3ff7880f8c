"""Measuring predicted ratings and recommendation lists against held-out ratings.

A user's *relevant* books are the distinct held-out books that they like, whether or not the model knows them.
``by`` names columns of the held-out ratings, such as the panel, for which results are kept apart.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_repeat,
    avg,
    col,
    collect_list,
    count,
    flatten,
    inline,
    lit,
    nullif,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from shelfwise.defaults import MIN_LIKED_RATING
from shelfwise.functions import ranking
from shelfwise.functions.ratings import has_both_ids, is_liked
from shelfwise.operators.feedback import liked_pairs, filter_by_users
from shelfwise.operators.model import FactorModel
from shelfwise.operators.recommending import top_k_books, truncate_lists
from shelfwise.operators.skew import lookup_join
from shelfwise.sources.scratch import materialize


def rmse(score: Column | str = "score") -> Column:
    """The root mean squared difference between score and rating, over the rows that have a score."""
    score = col(score) if isinstance(score, str) else score
    return sqrt(avg(F.pow(score - col("rating"), 2)))


def build_evaluation_lists(
    model: FactorModel,
    rows: DataFrame,
    k: int,
    min_score: float | None = MIN_LIKED_RATING,
    exclude: DataFrame | None = None,
    attach: DataFrame | None = None,
) -> DataFrame:
    """The true top ``k`` of each user in ``rows`` who has a vector, less the books below ``min_score``.

    ``exclude`` and ``attach`` are as for ``best_books``.
    """
    if exclude is not None:
        exclude = filter_by_users(exclude, rows)
    return truncate_lists(
        top_k_books(model.users_among(rows), model.books, k, exclude, attach),
        min_score=min_score,
    )


def find_hits(
    relevant: DataFrame, lists: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """(user_id, n_listed, n_relevant, hits) for each user with a list, even an empty one, and a relevant book."""
    placed = lookup_join(relevant, lists.select("user_id", "books"), "user_id").select(
        *by,
        "user_id",
        size("books").alias("n_listed"),
        nullif(array_position("books", col("book_id")), lit(0))
        .cast("int")
        .alias("position"),
    )
    return aggregate_hits(placed, [*by, "user_id", "n_listed"])


def aggregate_hits(placed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reduce one row per relevant book, with its ``position`` in the list or null, to one row per user."""
    return placed.groupBy(*keys).agg(
        count("*").alias("n_relevant"),
        sort_array(collect_list("position")).alias("hits"),
    )


def ranking_metric_aggregates(k: int) -> list[Column]:
    """The aggregates ``n_users``, ``precision_at_k`` and ``mean_ap`` over rows that have ``hits``."""
    hits = col("hits")
    return [
        count(hits).alias("n_users"),
        avg(when(hits.isNotNull(), ranking.precision_at(hits, lit(k)))).alias(
            "precision_at_k"
        ),
        avg(ranking.average_precision(hits, col("n_relevant"))).alias("mean_ap"),
    ]


def ranking_metrics_at_k(user_hits: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Mean precision, recall, truncated average precision and NDCG: one row per list length, in one pass."""
    hits = col("hits")
    n_relevant = col("n_relevant")

    def means(k: Column) -> Column:
        return struct(
            k.alias("k"),
            count("*").alias("n_users"),
            avg(ranking.precision_at(hits, k)).alias("precision_at_k"),
            avg(ranking.recall_at(hits, n_relevant, k)).alias("recall_at_k"),
            avg(ranking.average_precision_at(hits, n_relevant, k)).alias("map_at_k"),
            avg(ranking.ndcg_at(hits, n_relevant, k)).alias("ndcg_at_k"),
        )

    per_length = array(*(means(lit(k)) for k in lengths))
    return user_hits.agg(per_length.alias("lengths")).select(inline("lengths"))


def compute_model_metrics(
    model: FactorModel,
    heldout: DataFrame,
    k: int,
    by: Sequence[str] = (),
    min_score: float | None = MIN_LIKED_RATING,
) -> DataFrame:
    """(n_scored, rmse, n_users, precision_at_k, mean_ap) per group; a mean over nothing is null.

    The error covers every held-out row that the model can score. The ranking metrics cover every user with a
    vector and a relevant book, and a user whose list is empty scores 0.
    """
    heldout = heldout.filter(has_both_ids())
    relevant = liked_pairs(heldout, *by)
    user_hits = find_hits(
        relevant, build_evaluation_lists(model, relevant, k, min_score), by
    )
    scored = model.score(heldout, keep_cold=True).select(*by, "rating", "score")
    evidence = scored.unionByName(user_hits, allowMissingColumns=True)
    return evidence.groupBy(*by).agg(
        count("score").alias("n_scored"),
        rmse().alias("rmse"),
        *ranking_metric_aggregates(k),
    )


def build_ground_truth_lists(heldout: DataFrame) -> DataFrame:
    """(user_id, relevant, relevant_distinct): liked books in ascending order, with and without repeats.

    A row holds all of a user's liked books, so this is for handing to outside tools; the metrics here do
    without it. Repeats travel as counts.
    """
    copies = (
        heldout.filter(has_both_ids() & is_liked())
        .groupBy("user_id", "book_id")
        .count()
    )
    books = copies.groupBy("user_id").agg(
        sort_array(collect_list(struct("book_id", "count"))).alias("books")
    )
    repeated = transform(
        "books", lambda book: array_repeat(book["book_id"], book["count"].cast("int"))
    )
    return books.select(
        "user_id",
        flatten(repeated).alias("relevant"),
        col("books.book_id").alias("relevant_distinct"),
    )


def search_recall(exact: DataFrame, approximate: DataFrame) -> DataFrame:
    """Per user, how much of the true list an approximate list recovers.

    Books are judged by score, so one that ties with the last of the true list is no miss.
    """
    # Once their size is known the cutoffs can be broadcast, which spares shuffling the far larger approximate lists.
    return recall_at_cutoffs(
        materialize(get_score_cutoffs(exact), "cutoffs"), approximate
    )


def get_score_cutoffs(exact: DataFrame) -> DataFrame:
    """(user_id, n_exact, cutoff_score): all that recall needs to know of the true lists."""
    return exact.filter(size("scores") > 0).select(
        "user_id",
        size("scores").alias("n_exact"),
        array_min("scores").alias("cutoff_score"),
    )


def recall_at_cutoffs(cutoffs: DataFrame, approximate: DataFrame) -> DataFrame:
    """``search_recall`` from ``cutoffs_of`` the true lists, for judging several searches by the same ones."""
    n_found = size(F.filter("scores", lambda score: score >= col("cutoff_score")))
    compared = cutoffs.join(approximate, "user_id").withColumn("n_found", n_found)
    return compared.withColumn("recall", col("n_found") / col("n_exact"))
