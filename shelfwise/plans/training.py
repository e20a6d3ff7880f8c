"""Jobs that fit, refresh and export factor models."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.defaults import ITERATIONS, RANK, REG, SEED
from shelfwise.operators.feedback import compute_implicit_strengths
from shelfwise.operators.review_text import with_predicted_rating
from shelfwise.operators.reviews import latest_versions
from shelfwise.operators.training import (
    FitSettings,
    TrainingSet,
    continue_training,
    fold_in_users,
)
from shelfwise.plans import stages
from shelfwise.plans.inputs import Inputs
from shelfwise.sources.catalog import table_path
from shelfwise.sources.workspace import Dataset, resolve_workspace

__all__ = [
    "continue_model_training",
    "export_model_factors",
    "fold_in_new_users",
    "infer_ratings_from_reviews",
    "train_implicit_model",
    "train_rating_model",
]


def train_rating_model(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = RANK,
    reg: float = REG,
    seed: int = SEED,
    workspace: str | None = None,
) -> DataFrame:
    """Train a model on all explicit ratings, save it, and return the reloaded user and book vectors."""
    dataset = Dataset.of_percent(resolve_workspace(spark, workspace))
    log_path = table_path(data_dir, "interactions")
    return stages.train(
        spark, dataset.folder, rank=rank, reg=reg, seed=seed, source=log_path
    )


def train_implicit_model(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = RANK,
    reg: float = REG,
    alpha: float = 1.0,
    seed: int = SEED,
    workspace: str | None = None,
) -> DataFrame:
    """Train and save a model on implicit feedback (shelved, read, reviewed), ignoring explicit ratings."""
    dataset = Dataset.of_percent(resolve_workspace(spark, workspace))
    training_set = TrainingSet.of_strengths(
        compute_implicit_strengths(Inputs(spark, data_dir).log), alpha
    )
    return (
        training_set.fit(FitSettings(rank, reg, seed))
        .save(dataset.model(rank, reg, "implicit_model"))
        .vectors()
    )


def continue_model_training(
    spark: SparkSession,
    data_dir: str,
    *,
    reg: float = REG,
    iterations: int = ITERATIONS,
    model_path: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Train and save a new model on the current ratings, warm-starting from the stored model's user vectors."""
    inputs = Inputs(spark, data_dir, model_path)
    dataset = Dataset.of_percent(resolve_workspace(spark, workspace))
    model = continue_training(inputs.ratings, inputs.users, reg, iterations)
    return model.save(dataset.model(model.rank, reg, "refreshed_model")).vectors()


def fold_in_new_users(
    spark: SparkSession,
    data_dir: str,
    *,
    reg: float = REG,
    model_path: str | None = None,
) -> DataFrame:
    """Compute vectors from the ratings of users missing from the stored model, without retraining."""
    inputs = Inputs(spark, data_dir, model_path)
    return fold_in_users(inputs.model, inputs.ratings, reg)


def export_model_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    reg: float = REG,
    workspace: str | None = None,
) -> DataFrame:
    """Save the stored vectors as a model, export user and book tables for other tools, and return their statistics."""
    model = Inputs(spark, data_dir).model
    dataset = Dataset.of_percent(resolve_workspace(spark, workspace))
    model.save(dataset.model(model.rank, reg, "stored_model"), rank=model.rank, reg=reg)
    return stages.export(
        spark, dataset.folder, rank=model.rank, reg=reg, kind="stored_model"
    )


def infer_ratings_from_reviews(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Predict a rating from each review's latest text, so that unrated reviews can be used as training data."""
    reviews = latest_versions(Inputs(spark, data_dir).table("book_reviews"))
    return with_predicted_rating(
        reviews.select("review_id", "rating", "review_text"), seed
    )
