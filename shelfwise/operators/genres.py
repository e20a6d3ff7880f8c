"""Genre labelling for books and users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_keys,
    min_by,
    struct,
)

from shelfwise.functions.genres import (
    NO_GENRE,
    UNKNOWN_GENRE,
    top_genre,
    top_genre_of_map,
)
from shelfwise.operators.feedback import liked_pairs
from shelfwise.operators.grouping import get_latest_per_key
from shelfwise.operators.identity import rekey_by_numeric_id
from shelfwise.operators.skew import (
    is_broadcastable,
    lookup_join,
    materialize_unless_small,
    get_shuffle_partitions,
)


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return (book_id, genres) from each book's latest genre document, ignoring null book ids."""
    valid_documents = documents.filter(col("book_id").isNotNull())
    return get_latest_per_key(valid_documents, ["book_id"], ["position"]).select(
        "book_id", "genres"
    )


def genre_labels(votes: DataFrame, book_map: DataFrame) -> DataFrame:
    """Convert (book_id, genres) votes to (book_id, genre) labels keyed by numeric id, dropping unmapped books."""
    genre = top_genre(col("genres"), votes.schema["genres"].dataType.names)
    return rekey_by_numeric_id(votes.select("book_id", genre.alias("genre")), book_map)


def genre_names(documents: DataFrame) -> DataFrame:
    """Return (genre, n_documents) for every key of the ``genres`` map column, ignoring null book ids."""
    valid_documents = documents.filter(col("book_id").isNotNull())
    return (
        valid_documents.select(explode(map_keys("genres")).alias("genre"))
        .groupBy("genre")
        .agg(count("*").alias("n_documents"))
    )


def dynamic_genre_labels(
    documents: DataFrame, all_genres: DataFrame, book_map: DataFrame
) -> DataFrame:
    """Compute ``genre_labels`` for documents with map-typed votes, choosing among all their ``genre_names``.

    Of the genres missing from a book's map, only the first in sort order can be chosen, so it is enough to collect
    one more name than the largest map has keys.
    """
    max_map_size = documents.agg(F.max(array_size(map_keys("genres")))).first()[0] or 0
    fallback_genres = [
        row.genre for row in all_genres.orderBy("genre").take(max_map_size + 1)
    ]
    genre = top_genre_of_map(col("genres"), fallback_genres)
    return rekey_by_numeric_id(
        get_latest_documents(documents).select("book_id", genre.alias("genre")),
        book_map,
    )


def with_genre(
    df: DataFrame,
    labels: DataFrame,
    hot: DataFrame | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Add each book's genre, defaulting to ``UNKNOWN_GENRE``. See ``lookup_join`` for ``hot`` and ``n_tasks``."""
    joined = lookup_join(
        df,
        materialize_unless_small(labels, "genre-labels"),
        "book_id",
        "left",
        hot,
        n_tasks,
    )
    return joined.select(
        *df.columns, coalesce("genre", lit(UNKNOWN_GENRE)).alias("genre")
    )


def labelled_vectors(books: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (id, features, genre) for the books that have both a vector and a label."""
    return books.join(labels.withColumnRenamed("book_id", "id"), "id")


def favourite_genres(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (user_id, genre, n_liked, share) with the most frequent genre among each user's liked books."""
    valid_labels = materialize_unless_small(
        labels.filter(col("genre") != NO_GENRE), "genre-labels"
    )
    genre_counts = (
        lookup_join(liked_pairs(log), valid_labels, "book_id", hot=log)
        .groupBy("user_id", "genre")
        .count()
    )
    return genre_counts.groupBy("user_id").agg(
        min_by("genre", struct(-col("count"), "genre")).alias("genre"),
        F.sum("count").alias("n_liked"),
        (F.max("count") / F.sum("count")).alias("share"),
    )


def count_genre_pairs(neighbour_lists: DataFrame, books: DataFrame) -> DataFrame:
    """Count the edges in a neighbour graph of (id, genre) books, returning (genre, neighbour_genre, n_pairs)."""
    labels = books.select("id", "genre")
    adjacency = neighbour_lists.select(
        "id", col("neighbours.neighbour_id").alias("neighbour_ids")
    )
    if not is_broadcastable(labels):
        # Spark coalesces partitions by byte size, which for these narrow lists gives each task too many edges.
        adjacency = adjacency.repartition(
            get_shuffle_partitions(adjacency.sparkSession), "id"
        )
    edges = adjacency.join(labels, "id").select(
        "genre", explode("neighbour_ids").alias("neighbour_id")
    )
    # Pre-aggregate to avoid join skew: even a book that appears in every list is reduced to a few rows.
    incoming_counts = edges.groupBy("genre", "neighbour_id").count()
    labelled = incoming_counts.join(
        labels.toDF("neighbour_id", "neighbour_genre"), "neighbour_id"
    )
    return labelled.groupBy("genre", "neighbour_genre").agg(
        F.sum("count").alias("n_pairs")
    )
