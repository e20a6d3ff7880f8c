"""Streaming jobs over the review feed, which contains updates, duplicates and records that arrive weeks late."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    date_sub,
    desc,
    lit,
    sqrt,
    struct,
    try_divide,
    weekday,
    when,
)

from shelfwise.defaults import RECOMMENDATION_K
from shelfwise.functions.ratings import has_both_ids, has_valid_rating, is_liked
from shelfwise.operators.feedback import PAIR_KEYS
from shelfwise.operators.grouping import get_latest_per_key, top_k
from shelfwise.operators.identity import with_numeric_ids
from shelfwise.operators.model import FactorModel
from shelfwise.streaming.sinks import BatchedTable, run_foreach_batch

_RECENCY_ORDER_COLUMNS = ("updated_at", "received_at", "review_id")
_VERSION_COLUMNS = (
    "rating int, review_id bigint, updated_at timestamp_ntz, received_at timestamp_ntz"
)


def upsert_ratings(
    reviews: DataFrame,
    user_map: DataFrame,
    book_map: DataFrame,
    target_path: str,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the latest rating per (user_id, book_id) into ``target_path``; 0 if the latest review has no valid rating.

    Rows with a null or unmapped id are quarantined with their external ids; see ``get_unmapped_reviews``.
    """
    spark = reviews.sparkSession
    schema = f"user_id bigint, book_id bigint, {_VERSION_COLUMNS}"
    table = BatchedTable(
        spark, target_path, schema, keys=PAIR_KEYS, order=_RECENCY_ORDER_COLUMNS
    )
    unmapped_table = get_unmapped_reviews(spark, target_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        joined = with_numeric_ids(
            batch_df.withColumn("external", struct(*PAIR_KEYS)), user_map, book_map
        )
        unmapped = joined.filter(~has_both_ids()).select(
            "external.*", "rating", *_RECENCY_ORDER_COLUMNS
        )
        unmapped_table.apply(unmapped, batch_id)
        latest = get_latest_per_key(
            joined.filter(has_both_ids()).drop("external"),
            PAIR_KEYS,
            _RECENCY_ORDER_COLUMNS,
        )
        return latest.withColumn(
            "rating", when(has_valid_rating(), col("rating")).otherwise(0)
        )

    return run_foreach_batch(
        reviews.drop("review_text"), table, process_batch, interval
    ).drop("received_at")


def get_unmapped_reviews(spark: SparkSession, target_path: str) -> BatchedTable:
    """Return the quarantine table of reviews whose ids ``upsert_ratings`` could not map."""
    return BatchedTable(
        spark,
        f"{target_path}/unmapped",
        f"user_id string, book_id string, {_VERSION_COLUMNS}",
    )


def track_daily_error(
    reviews: DataFrame,
    model: FactorModel,
    user_map: DataFrame,
    book_map: DataFrame,
    target_path: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain (review_date, n_ratings, n_scored, rmse) at ``target_path``. Late ratings count by event date."""
    rated = reviews.filter(has_valid_rating() & col("updated_at").isNotNull())
    deduplicated = _deduplicate_stream(
        rated.select("review_id", *PAIR_KEYS, "rating", "updated_at")
    )
    schema = "review_date date, n_ratings bigint, n_scored bigint, squared_error double, rmse double"
    table = BatchedTable(
        reviews.sparkSession, target_path, schema, keys=["review_date"], n_buckets=1
    )

    def compute_daily_metrics(batch_df: DataFrame, _: int) -> DataFrame:
        scored = model.score(
            with_numeric_ids(batch_df, user_map, book_map), keep_cold=True
        )
        increments = scored.select(
            col("updated_at").cast("date").alias("review_date"),
            lit(1).alias("n_ratings"),
            col("score").isNotNull().cast("int").alias("n_scored"),
            F.pow(col("score") - col("rating"), 2).alias("squared_error"),
        )
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("n_ratings", "n_scored", "squared_error")
        )
        daily_totals = (
            increments.unionByName(table.read().drop("rmse"))
            .groupBy("review_date")
            .agg(*sum_exprs)
        )
        return daily_totals.withColumn(
            "rmse", sqrt(try_divide("squared_error", "n_scored"))
        )

    return run_foreach_batch(deduplicated, table, compute_daily_metrics, interval).drop(
        "squared_error"
    )


def track_weekly_top_books(
    reviews: DataFrame,
    target_path: str,
    k: int = RECOMMENDATION_K,
    interval: str | None = None,
) -> DataFrame:
    """Maintain (week_start, rank, book_id, n_users) at ``target_path``: the weekly top k books by distinct user likes.

    Counts only increase, so the candidates are the week's previous top k and the books whose counts just changed.
    """
    day = col("updated_at").cast("date")
    likes = reviews.filter(
        has_both_ids() & has_valid_rating() & is_liked() & day.isNotNull()
    )
    unique_likes = _deduplicate_stream(
        likes.select(date_sub(day, weekday(day)).alias("week_start"), *PAIR_KEYS)
    )
    counts = unique_likes.groupBy("week_start", "book_id").agg(
        count("*").alias("n_users")
    )
    schema = "week_start date, rank int, book_id string, n_users bigint"
    table = BatchedTable(
        reviews.sparkSession,
        target_path,
        schema,
        keys=["week_start", "rank"],
        n_buckets=1,
    )

    def compute_weekly_top_k(updated_counts: DataFrame, _: int) -> DataFrame:
        candidates = updated_counts.unionByName(table.read().drop("rank")).groupBy(
            "week_start", "book_id"
        )
        latest_counts = candidates.agg(F.max("n_users").alias("n_users"))
        return top_k(
            latest_counts, ["week_start"], [desc("n_users"), asc("book_id")], k
        )

    return run_foreach_batch(counts, table, compute_weekly_top_k, interval)


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream.

    Streaming deduplication has no map-side aggregation, so a heavily duplicated row would skew the shuffle onto
    one task. To avoid this, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()
