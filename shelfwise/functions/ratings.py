"""Column predicates for the interaction log."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from shelfwise.defaults import MIN_LIKED_RATING


def has_both_ids() -> Column:
    """Check whether ``user_id`` and ``book_id`` are both non-null."""
    return col("user_id").isNotNull() & col("book_id").isNotNull()


def is_rated() -> Column:
    """Check whether the row has a rating; 0 means shelved but unrated."""
    return col("rating") > 0


def has_valid_rating() -> Column:
    """Check whether the rating is between 1 and 5, inclusive."""
    return col("rating").between(1, 5)


def is_liked() -> Column:
    """Check whether the rating is high enough to count the book as a relevant recommendation."""
    return col("rating") >= MIN_LIKED_RATING


def is_set(flag: str) -> Column:
    """Check whether the flag equals 1. Null and all other values evaluate to false."""
    return col(flag).eqNullSafe(1)
