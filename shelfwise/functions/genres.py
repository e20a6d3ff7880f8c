"""Column expressions for a book's genre votes. Ties go to the first name in code-point order."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    array_union,
    bitwise_not,
    coalesce,
    exists,
    get,
    lit,
    map_keys,
    map_values,
    struct,
    transform,
    when,
    zeroifnull,
)

# Default genres that readers vote on.
GENRES = (
    "adventure",
    "biography",
    "children",
    "comics",
    "fantasy",
    "fiction",
    "history",
    "mystery",
    "poetry",
    "romance",
)

# Fallback labels for a book whose record has no vote counts, and for a book with no record.
NO_GENRE = "none"
UNKNOWN_GENRE = "unknown"


def votes_type(genres: Sequence[str] = GENRES) -> str:
    """Return the DDL type string for a struct with one vote count per genre."""
    return "struct<" + ", ".join(f"`{genre}`: bigint" for genre in genres) + ">"


def max_votes(votes: Column, genres: Sequence[str] = GENRES) -> Column:
    """Return the highest vote count, treating nulls as 0, or null if all counts are null."""
    has_count = coalesce(*(votes[genre] for genre in genres)).isNotNull()
    return when(has_count, array_max(_counts(votes, genres)))


def top_genre(votes: Column, genres: Sequence[str] = GENRES) -> Column:
    """Return the genre with the most votes, or ``NO_GENRE`` if all counts are null."""
    genres = sorted(genres)
    position = array_position(_counts(votes, genres), max_votes(votes, genres)).cast(
        "int"
    )
    return coalesce(get(lit(genres), position - 1), lit(NO_GENRE))


def top_genre_of_map(votes: Column, extra_genres: Sequence[str]) -> Column:
    """Compute ``top_genre`` for a genre-to-count map. Any ``extra_genres`` missing from the map count as 0."""
    names = array_union(map_keys(votes), lit(list(extra_genres)).cast("array<string>"))
    sort_keys = transform(
        names,
        lambda name: struct(bitwise_not(zeroifnull(votes[name])), name.alias("name")),
    )
    has_count = exists(map_values(votes), lambda count: count.isNotNull())
    return when(has_count, array_min(sort_keys)["name"]).otherwise(NO_GENRE)


def voted_genres(votes: Column, genres: Sequence[str] = GENRES) -> Column:
    """Return an array of (genre, votes) structs for the genres with a positive count."""
    entries = (
        struct(lit(genre).alias("genre"), votes[genre].alias("votes"))
        for genre in genres
    )
    return F.filter(array(*entries), lambda entry: entry["votes"] > 0)


def _counts(votes: Column, genres: Sequence[str]) -> Column:
    return array(*(coalesce(votes[genre], lit(0)) for genre in genres))
