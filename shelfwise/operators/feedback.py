"""Transformations from the raw interaction log to feedback data for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from shelfwise.functions.ratings import has_both_ids, is_liked, is_rated, is_set
from shelfwise.operators.numbering import number_globally
from shelfwise.operators.skew import (
    lookup_join,
    lookup_join_each,
    materialize_unless_small,
)

SIDES = ("user", "book")
PAIR_KEYS = ("user_id", "book_id")


def extract_ratings(log: DataFrame) -> DataFrame:
    """Return (user_id, book_id, rating) for rows that have both ids and a rating. Duplicates are kept."""
    return log.filter(has_both_ids() & is_rated()).select(*PAIR_KEYS, "rating")


def liked_pairs(ratings: DataFrame, *by: str) -> DataFrame:
    """Return the distinct (user_id, book_id) pairs in which the user likes the book, per ``by`` group."""
    return (
        ratings.filter(has_both_ids() & is_liked()).select(*by, *PAIR_KEYS).distinct()
    )


def filter_by_users(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Keep the rows whose user also appears in ``reference_df``."""
    users = materialize_unless_small(reference_df.select("user_id").distinct(), "users")
    return lookup_join(df, users, "user_id", "left_semi").select(*df.columns)


def compute_implicit_strengths(
    log: DataFrame,
    shelved_weight: float = 1.0,
    read_weight: float = 1.0,
    reviewed_weight: float = 1.0,
) -> DataFrame:
    """Compute each pair's implicit-feedback strength as the weighted sum of its shelved, read and reviewed signals."""
    pairs = (
        log.filter(has_both_ids())
        .groupBy(*PAIR_KEYS)
        .agg(
            F.max(is_set("is_read")).alias("was_read"),
            F.max(is_set("is_reviewed")).alias("was_reviewed"),
        )
    )
    was_read = col("was_read").cast("double")
    was_reviewed = col("was_reviewed").cast("double")
    return pairs.withColumn(
        "strength",
        shelved_weight + read_weight * was_read + reviewed_weight * was_reviewed,
    )


def unread_pairs(log: DataFrame) -> DataFrame:
    """Return the distinct pairs that are marked unread at least once and never marked read."""
    valid_rows = log.filter(has_both_ids() & col("is_read").isin(0, 1))
    return (
        valid_rows.groupBy(*PAIR_KEYS)
        .agg(F.max("is_read").alias("is_read"))
        .filter("is_read = 0")
        .select(*PAIR_KEYS)
    )


def unpivot_ids(df: DataFrame) -> DataFrame:
    """Unpivot ``user_id`` and ``book_id`` into (side, id) rows, dropping null ids."""
    id_structs = array(
        *(
            struct(lit(side).alias("side"), col(f"{side}_id").alias("id"))
            for side in SIDES
        )
    )
    return df.select(inline(id_structs)).filter(col("id").isNotNull())


def count_rows_per_id(df: DataFrame) -> DataFrame:
    """Return (side, id, n_rows) for every user and every book in a single scan."""
    return unpivot_ids(df).groupBy("side", "id").agg(count("*").alias("n_rows"))


def select_side(df: DataFrame, side: str) -> DataFrame:
    """Select the users or the books of a (side, id, ...) table, renaming ``id`` to ``user_id`` or ``book_id``."""
    return (
        df.filter(col("side") == side)
        .drop("side")
        .withColumnRenamed("id", f"{side}_id")
    )


def matrix_indices(df: DataFrame) -> DataFrame:
    """Return (side, id, n_rows, index), giving users and books separate contiguous 1-based indices in id order."""
    global_indices = number_globally(count_rows_per_id(df), ["side", "id"], "index")
    is_book = col("side") == "book"
    offset = when(is_book, 0).otherwise(global_indices.filter(is_book).count())
    return global_indices.withColumn("index", col("index") - offset)


def index_map(indices: DataFrame, side: str) -> DataFrame:
    """Return one side of ``matrix_indices`` as (``<side>_id``, ``<side>_index``)."""
    return select_side(indices, side).select(
        f"{side}_id", col("index").alias(f"{side}_index")
    )


def with_indices(df: DataFrame, user_map: DataFrame, book_map: DataFrame) -> DataFrame:
    """Add ``user_index`` and ``book_index`` from the two index maps."""
    return lookup_join_each(df, {"user_id": user_map, "book_id": book_map})
