"""Jobs that estimate vectors for cold-start books, which the collaborative filtering model cannot learn."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from shelfwise.defaults import RANK, REG, SEED
from shelfwise.functions.draws import assign_fold, uniform
from shelfwise.operators.cold_start import (
    ContentMapping,
    book_profiles,
    genre_centre_vectors,
)
from shelfwise.operators.evaluation import rmse
from shelfwise.operators.identity import rekey_by_numeric_id
from shelfwise.operators.model import FactorModel, infer_rank
from shelfwise.operators.ridge import NO_FOLD
from shelfwise.operators.training import FitSettings, TrainingSet
from shelfwise.plans.inputs import Inputs
from shelfwise.plans.reports import compute_and_log_summary
from shelfwise.session import run_concurrently
from shelfwise.sources import store
from shelfwise.sources.scratch import materialize
from shelfwise.sources.workspace import resolve_workspace

__all__ = [
    "cold_start_genre_factors",
    "cold_start_learned_factors",
    "cold_start_simulation",
]

_FOLDS = 4

# A vector learned from this many ratings gets half the sample weight of a heavily rated book's vector.
_SHRINKAGE_RATINGS = 20


def cold_start_genre_factors(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Estimate vectors for books missing from the model using the centroids of their genres."""
    inputs = Inputs(spark, data_dir, model_path)
    return genre_centre_vectors(inputs.books, inputs.genre_votes)


def cold_start_learned_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = SEED,
    model_path: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Fit and save a mapping from catalogue metadata to book vectors, and predict every catalogued book's vector.

    Books with a stored vector get out-of-fold predictions, so the difference estimates the out-of-sample error.
    """
    inputs = Inputs(spark, data_dir, model_path)
    catalogue = _load_book_details(inputs).join(inputs.genre_votes, "book_id", "left")
    has_target = col("target").isNotNull()
    profiles = (
        book_profiles(catalogue)
        .join(inputs.books.toDF("book_id", "target"), "book_id", "left")
        .withColumn(
            "fold",
            when(has_target, assign_fold("book", seed, _FOLDS, "book_id")).otherwise(
                NO_FOLD
            ),
        )
    )
    profiles = materialize(profiles, "profiles")
    examples = profiles.filter(has_target).withColumn("weight", lit(1.0))
    mapping = ContentMapping.fit(examples, infer_rank(inputs.books), _FOLDS)
    mapping.save(f"{resolve_workspace(spark, workspace)}/content_mapping")
    return mapping.predict(profiles).select(
        "book_id", (col("fold") == NO_FOLD).alias("is_cold"), "features"
    )


def cold_start_simulation(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = 0.1,
    rank: int = RANK,
    reg: float = REG,
    seed: int = SEED,
    workspace: str | None = None,
) -> DataFrame:
    """Simulate cold start by withholding a fraction of the books from training, then score the held-out ratings.

    ``full_score`` comes from a model trained on all ratings. ``cold_score`` comes from a model trained without the
    withheld books, whose vectors are predicted from metadata. The RMSE of both models on those books is logged.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = f"{resolve_workspace(spark, workspace)}/cold_start_simulation"
    is_withheld = uniform("withhold", seed, "book_id") < share
    training_data = {
        "full_model": inputs.ratings,
        "warm_model": inputs.ratings.filter(~is_withheld),
    }

    def fit_and_save(name: str) -> FactorModel:
        return (
            TrainingSet(training_data[name])
            .fit(FitSettings(rank, reg, seed))
            .save(f"{output_dir}/{name}")
        )

    full_model, warm_model = run_concurrently(spark, fit_and_save, training_data)
    cold_model = FactorModel(
        warm_model.users, _with_content_vectors(inputs, warm_model), warm_model.settings
    )

    pairs = inputs.heldout.select(
        "user_id", "book_id", "rating", is_withheld.alias("withheld")
    )
    scores = cold_model.score(
        full_model.score(pairs, "full_score"), "cold_score", keep_cold=True
    )
    scores = store.publish(scores, f"{output_dir}/scores")
    rmse_cols = (
        rmse(f"{name}_score").alias(f"{name}_rmse") for name in ("full", "cold")
    )
    compute_and_log_summary(
        "Error on withheld books",
        lambda: scores.filter("withheld").agg(count("*").alias("n_rows"), *rmse_cols),
    )
    return scores


def _with_content_vectors(inputs: Inputs, model: FactorModel) -> DataFrame:
    """Return the model's book vectors, plus content-based predictions for rated books missing from the model."""
    sample_weight = count("*") / (count("*") + _SHRINKAGE_RATINGS)
    rated_books = inputs.ratings.groupBy("book_id").agg(sample_weight.alias("weight"))
    catalogue = rated_books.join(_load_book_details(inputs), "book_id", "left").join(
        inputs.genre_votes, "book_id", "left"
    )
    profiles = book_profiles(catalogue, "weight").join(
        model.books.toDF("book_id", "target"), "book_id", "left"
    )
    profiles = materialize(profiles, "profiles")

    has_target = col("target").isNotNull()
    mapping = ContentMapping.fit(
        profiles.filter(has_target).withColumn("fold", lit(1)), model.rank
    )
    predicted = mapping.predict(profiles.filter(~has_target))
    predicted = predicted.select(
        col("book_id").alias("id"), col("features").cast("array<float>")
    )
    return materialize(model.books.unionByName(predicted), "cold-books")


def _load_book_details(inputs: Inputs) -> DataFrame:
    return rekey_by_numeric_id(inputs.table("book_details"), inputs.book_map)
