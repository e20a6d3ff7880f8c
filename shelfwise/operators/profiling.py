"""Statistics and data quality checks for the interaction log.

Distinct counts first aggregate to one row per (user, book) pair. This composite key spreads even the most skewed
user or book across all tasks, and duplicate pairs are combined map-side before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    lit,
    percentile_approx,
    try_divide,
    when,
    xxhash64,
)

from shelfwise.defaults import MIN_RATINGS
from shelfwise.functions.ratings import has_both_ids, is_rated, is_set
from shelfwise.operators.feedback import PAIR_KEYS, select_side, count_rows_per_id
from shelfwise.operators.grouping import aggregate_in_bounded_tasks
from shelfwise.operators.numbering import rank_by_count
from shelfwise.operators.skew import lookup_join, materialize_unless_small
from shelfwise.sources.scratch import materialize

ALL_GENRES = "all"

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def profile_log(log: DataFrame) -> DataFrame:
    """Return one row of exact counts describing the log's size, sparsity and data quality."""
    has_valid_rating = col("rating").between(0, 5)
    has_valid_flags = col("is_read").isin(0, 1) & col("is_reviewed").isin(0, 1)
    conditions = {
        "n_null_ids": ~has_both_ids(),
        "n_rated": is_rated(),
        "n_bad_ratings": ~has_valid_rating.eqNullSafe(True),
        "n_bad_flags": ~has_valid_flags.eqNullSafe(True),
    }
    pairs = aggregate_in_bounded_tasks(
        log,
        PAIR_KEYS,
        count("*").alias("n_rows"),
        *(count_if(cond).alias(name) for name, cond in conditions.items()),
    )
    profile = pairs.agg(
        _sum_or_zero("n_rows"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("book_id").alias("n_books"),
        count_if(has_both_ids()).alias("n_pairs"),
        count_if(has_both_ids() & (col("n_rows") > 1)).alias("n_repeated_pairs"),
        *(_sum_or_zero(name) for name in conditions),
    )
    possible_pairs = col("n_users").cast("double") * col("n_books")
    return profile.withColumn("density", try_divide("n_pairs", possible_pairs))


def activity_per_user(log: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Aggregate activity per user. Read, review and rating metrics ignore rows with a null ``book_id``."""
    has_book = col("book_id").isNotNull()
    rating = when(has_book & is_rated(), col("rating"))
    activity = (
        log.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("book_id").alias("n_books"),
            count_if(has_book & is_set("is_read")).alias("n_read"),
            count_if(has_book & is_set("is_reviewed")).alias("n_reviewed"),
            count(rating).alias("n_rated"),
            avg(rating).alias("mean_rating"),
        )
    )
    return activity.withColumn("eligible", col("n_rated") >= min_ratings)


def audience_per_book(log: DataFrame) -> DataFrame:
    """Compute each book's distinct user, reader and rater counts, rating statistics, and rank by rater count."""
    pairs = (
        log.filter(has_both_ids())
        .groupBy(*PAIR_KEYS)
        .agg(
            F.max(is_set("is_read")).alias("was_read"),
            count_if(is_rated()).alias("ratings"),
            F.sum(when(is_rated(), col("rating"))).alias("stars"),
        )
    )
    books = pairs.groupBy("book_id").agg(
        count("*").alias("n_users"),
        count_if("was_read").alias("n_readers"),
        count_if(col("ratings") > 0).alias("n_raters"),
        F.sum("ratings").alias("n_ratings"),
        try_divide(F.sum("stars"), F.sum("ratings")).alias("mean_rating"),
    )
    return rank_by_count(
        materialize(books, "book-audience"), "n_raters", "popularity_rank"
    )


def find_uncovered_ids(
    ids: DataFrame, references: Mapping[str, Mapping[str, DataFrame]]
) -> DataFrame:
    """Return the (side, id, n_rows) rows missing from any reference table, with one boolean column per check.

    ``references`` maps each check and side to the table whose ``id`` column should contain the ids; a check is null
    for a side with no table. The tables are unioned and aggregated once, as joins would shuffle the ids once per table.
    """
    unioned = ids
    for check, tables in references.items():
        for side, table in tables.items():
            present_ids = table.select(
                lit(side).alias("side"), "id", lit(True).alias(check)
            )
            unioned = unioned.unionByName(present_ids, allowMissingColumns=True)
    checks = (
        when(col("side").isin(*references[check]), count(check) > 0).alias(check)
        for check in references
    )
    coverage = unioned.groupBy("side", "id").agg(
        F.sum("n_rows").alias("n_rows"), *checks
    )
    return coverage.filter(
        col("n_rows").isNotNull() & array_contains(array(*references), False)
    )


def leakage_per_panel(heldout: DataFrame, training: DataFrame) -> DataFrame:
    """Count each panel's leaked and cold-start held-out rows, and the users it shares with other panels."""
    pairs = (
        heldout.filter(has_both_ids())
        .groupBy("panel", *PAIR_KEYS)
        .agg(count("*").alias("copies"))
    )
    pairs = materialize_unless_small(pairs, "heldout-pairs")
    leaked = lookup_join(
        training.select(*PAIR_KEYS), pairs.select(*PAIR_KEYS), PAIR_KEYS, "left_semi"
    ).distinct()
    train_ids = materialize_unless_small(count_rows_per_id(training), "trained-ids")

    flagged = lookup_join(
        pairs,
        select_side(train_ids, "book").withColumnRenamed("n_rows", "book_rows"),
        "book_id",
        "left",
    )
    flagged = flagged.join(
        leaked.withColumn("leaked", lit(True)), list(PAIR_KEYS), "left"
    )
    per_user = flagged.groupBy("user_id", "panel").agg(
        F.sum("copies").alias("n_rows"),
        F.sum(when(col("leaked"), col("copies"))).alias("n_leaked"),
        F.sum(when(col("book_rows").isNull(), col("copies"))).alias("n_cold_book"),
    )
    per_user = per_user.join(
        select_side(train_ids, "user").withColumnRenamed("n_rows", "user_rows"),
        "user_id",
        "left",
    )
    per_user = per_user.withColumns(
        {
            "n_cold_user": when(col("user_rows").isNull(), col("n_rows")),
            "n_panels": count("*").over(Window.partitionBy("user_id")),
        }
    )
    return per_user.groupBy("panel").agg(
        *(
            _sum_or_zero(name)
            for name in ("n_rows", "n_leaked", "n_cold_user", "n_cold_book")
        ),
        count("*").alias("n_users"),
        count_if(col("n_panels") > 1).alias("n_shared_users"),
    )


def estimate_audience(log: DataFrame, book_genres: DataFrame) -> DataFrame:
    """Estimate distinct users and pairs per genre and for ``ALL_GENRES``, given (book_id, genres) arrays.

    Only HyperLogLog sketches are shuffled: a few kilobytes per genre and task.
    """
    joined = lookup_join(
        log.filter(has_both_ids()).select(*PAIR_KEYS), book_genres, "book_id", "left"
    )
    genres = array_append(coalesce("genres", array().cast("array<string>")), ALL_GENRES)
    exploded = joined.select(
        "user_id", xxhash64(*PAIR_KEYS).alias("pair"), explode(genres).alias("genre")
    )
    sketches = exploded.groupBy("genre").agg(
        hll_sketch_agg("user_id", _SKETCH_BITS).alias("n_users"),
        hll_sketch_agg("pair", _SKETCH_BITS).alias("n_pairs"),
    )
    # Union each sketch with itself: an unmerged sketch's estimate depends on update order, a merged one's does not.
    estimates = (
        hll_sketch_estimate(hll_union(name, name)).alias(name)
        for name in ("n_users", "n_pairs")
    )
    return sketches.select("genre", *estimates)


def activity_quantiles(ratings: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return approximate percentiles of the rating count per user and per book as (side, pct, n_ratings)."""
    quantiles = percentile_approx(
        "n_rows", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    per_side = (
        count_rows_per_id(ratings).groupBy("side").agg(quantiles.alias("n_ratings"))
    )
    labelled = per_side.withColumn("pct", lit(list(percentiles)))
    return labelled.select("side", inline(arrays_zip("pct", "n_ratings")))


def _sum_or_zero(name: str) -> Column:
    return coalesce(F.sum(name), lit(0)).alias(name)
