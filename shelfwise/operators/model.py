"""Matrix factorisation model: the predicted rating is the dot product of a user vector and a book vector."""

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from shelfwise.defaults import RANK
from shelfwise.functions.vectors import dot
from shelfwise.operators.skew import lookup_join_each
from shelfwise.sources import store


def infer_rank(vectors: DataFrame) -> int:
    """Return the vector dimension of an (id, features) table, or the default rank if it is empty."""
    first_row = vectors.select(size("features")).first()
    return first_row[0] if first_row else RANK


@dataclass(frozen=True)
class FactorModel:
    """User and book factors as (id, features) tables, with their training settings."""

    users: DataFrame
    books: DataFrame
    settings: store.Settings = field(default_factory=dict)

    @cached_property
    def rank(self) -> int:
        """The number of latent factors."""
        return self.settings.get("rank") or infer_rank(self.books)

    def score(
        self,
        pairs: DataFrame,
        output_col: str = "score",
        keep_cold: bool = False,
        hot: DataFrame | None = None,
    ) -> DataFrame:
        """Add the unclipped score of each (user_id, book_id) row.

        Cold-start rows, whose user or book has no vector, are dropped, or kept with a null score if ``keep_cold``.
        See ``skew.lookup_join`` for ``hot``.
        """
        vectors = {
            "book_id": self.books.selectExpr(
                "id AS book_id", "features AS book_features"
            ),
            "user_id": self.users.selectExpr(
                "id AS user_id", "features AS user_features"
            ),
        }
        joined = lookup_join_each(pairs, vectors, "left" if keep_cold else "inner", hot)
        return joined.select(
            *pairs.columns,
            dot("user_features", "book_features", self.rank).alias(output_col)
        )

    def users_among(self, df: DataFrame) -> DataFrame:
        """Return the vectors of the users present in ``df``."""
        return self.users.join(
            df.select(col("user_id").alias("id")).distinct(), "id", "left_semi"
        )

    def vectors(self) -> DataFrame:
        """Return the union of the user and book factors as (side, id, features)."""
        users = self.users.select(lit("user").alias("side"), "id", "features")
        return users.unionByName(
            self.books.select(lit("book").alias("side"), "id", "features")
        )

    def save(self, path: str, **provenance: object) -> "FactorModel":
        """Replace the model at ``path`` and return the reloaded model."""
        staged = store.StagedVersion(self.users.sparkSession, path)
        staged.write_all(users=self.users, books=self.books)
        staged.commit({**self.settings, **provenance})
        return FactorModel.load(self.users.sparkSession, path)

    @classmethod
    def from_mllib(cls, als_model: ALSModel) -> "FactorModel":
        """Convert an MLlib ALS model that was fitted on the original user and book ids."""
        factors = (als_model.userFactors, als_model.itemFactors)
        return cls(
            *(df.selectExpr("bigint(id) AS id", "features") for df in factors),
            {"rank": als_model.rank}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Load the latest model saved at ``path``."""
        version = store.require_current_version(spark, path)
        return cls(version.table("users"), version.table("books"), version.settings)
