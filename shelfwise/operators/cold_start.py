"""Cold-start vectors for unrated books, estimated from catalogue metadata."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    broadcast,
    col,
    concat_ws,
    explode,
    greatest,
    inline,
    lit,
    log,
    lower,
    trim,
    when,
)

from shelfwise.functions.arrays import from_matrix, to_matrix
from shelfwise.functions.genres import GENRES, voted_genres
from shelfwise.functions.text import words
from shelfwise.functions.vectors import elementwise
from shelfwise.operators.model import infer_rank
from shelfwise.operators.ridge import NO_FOLD, Ridge, with_inputs
from shelfwise.operators.skew import lookup_join, get_shuffle_partitions
from shelfwise.sources import store
from shelfwise.sources.scratch import materialize

_PENALTY = 3.0
_AUTHOR_DAMPING = 3.0


def genre_centre_vectors(books: DataFrame, votes: DataFrame) -> DataFrame:
    """Return (book_id, n_genres, features) for books without a vector, as a vote-weighted mean of genre centroids.

    ``votes`` is (book_id, genres), keyed by numeric id.
    """
    rank = infer_rank(books)
    catalogue = votes.join(books.withColumnRenamed("id", "book_id"), "book_id", "left")
    book_genres = catalogue.select(
        "book_id", "features", inline(voted_genres(col("genres")))
    )
    has_vector = col("features").isNotNull()
    centroids = (
        book_genres.filter(has_vector)
        .groupBy("genre")
        .agg(elementwise("avg(features[{i}])", rank).alias("centre"))
    )
    cold_books = book_genres.filter(~has_vector).join(broadcast(centroids), "genre")
    return cold_books.groupBy("book_id").agg(
        F.count("*").cast("int").alias("n_genres"),
        elementwise("sum(votes * centre[{i}]) / sum(double(votes))", rank).alias(
            "features"
        ),
    )


def book_profiles(catalogue: DataFrame, *extra_columns: str) -> DataFrame:
    """Build (book_id, author_id, slots, inputs) profiles from book details and ``genres``, any of which may be null."""
    vote_counts = [
        greatest(col("genres")[genre], lit(0)).cast("double") for genre in GENRES
    ]
    repartitioned = catalogue.repartition(
        get_shuffle_partitions(catalogue.sparkSession), "book_id"
    )
    with_vote_totals = repartitioned.withColumn(
        "_votes", greatest(sum(vote_counts), lit(1.0))
    )
    year = col("publication_year")
    pages = col("num_pages")
    numeric_features = (
        *(count / col("_votes") for count in vote_counts),
        when(year.between(1800, 2100), (year - 2000) / 50).otherwise(0.0),
        when(pages.between(1, 10_000), log(pages / 300)).otherwise(0.0),
    )
    language = concat_ws(":", lit("language"), lower(trim("language_code")))
    terms = array_append(words(concat_ws(" ", "title", "description")), language)
    return with_inputs(with_vote_totals, terms, numeric_features).select(
        "book_id", "author_id", "slots", "inputs", *extra_columns
    )


@dataclass(frozen=True)
class ContentMapping:
    """Maps a book's profile to a vector using ridge regression plus the author's damped mean residual.

    Both the regression weights and the ``authors`` rows (author_id, fold, offset) are fitted out-of-fold. Each book
    is predicted with the parameters that hold out its own fold, so its own vector never leaks into the prediction.
    """

    regression: Ridge
    authors: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, rank: int, n_folds: int = 0) -> "ContentMapping":
        """Fit on profiles with a ``target`` vector, a ``weight`` of at most 1, and a 1-based ``fold``.

        The mapping covers ``NO_FOLD`` and the first ``n_folds`` folds.
        """
        folds = [NO_FOLD, *range(1, n_folds + 1)]
        regression = Ridge.fit(examples, rank, folds, _PENALTY)

        other_folds = array_remove(lit(folds), col("fold"))
        train_by_fold = examples.filter(col("author_id").isNotNull()).withColumn(
            "fold", explode(other_folds)
        )
        offset_expr = f"sum(weight * (target[{{i}}] - regressed[{{i}}])) / (sum(weight) + {_AUTHOR_DAMPING})"
        per_author = regression.predict(train_by_fold, "regressed").groupBy(
            "author_id", "fold"
        )
        return cls(
            regression,
            materialize(
                per_author.agg(elementwise(offset_expr, rank).alias("offset")),
                "authors",
            ),
        )

    def predict(self, profiles: DataFrame) -> DataFrame:
        """Return (book_id, fold, features) per profile. Without a ``fold`` column, use the fit on all examples."""
        if "fold" not in profiles.columns:
            profiles = profiles.withColumn("fold", lit(NO_FOLD))
        predictions = self.regression.predict(profiles, "regressed").select(
            "book_id", "author_id", "fold", "regressed"
        )
        features = elementwise(
            "regressed[{i}] + coalesce(offset[{i}], 0)",
            self.regression.weights.shape[2],
        )
        with_author = lookup_join(
            predictions, self.authors, ["author_id", "fold"], "left", hot=profiles
        )
        return with_author.select("book_id", "fold", features.alias("features"))

    def save(self, path: str) -> None:
        """Save the ``NO_FOLD`` weights and author offsets needed to predict vectors for new books."""
        spark = self.authors.sparkSession
        weights = {
            "slot": self.regression.slots,
            "weights": from_matrix(self.regression.weights[:, NO_FOLD]),
        }
        staged = store.StagedVersion(spark, path)
        staged.write_all(
            weights=spark.createDataFrame(pa.table(weights)).coalesce(1),
            authors=self.authors.filter(col("fold") == NO_FOLD),
        )
        staged.commit({"rank": self.regression.weights.shape[2]})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ContentMapping":
        """Load the latest mapping saved at ``path``."""
        version = store.require_current_version(spark, path)
        weights_table = version.table("weights").toArrow().sort_by("slot")
        weights = to_matrix(weights_table["weights"]).reshape(
            -1, 1, version.settings["rank"]
        )
        return cls(
            Ridge(np.asarray(weights_table["slot"]), [NO_FOLD], weights),
            version.table("authors"),
        )
