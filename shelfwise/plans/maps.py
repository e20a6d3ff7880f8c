"""Build a joint 2D projection of books and users from raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfwise.defaults import MAP_SEED
from shelfwise.operators.genres import (
    genre_names,
    labelled_vectors,
    dynamic_genre_labels,
)
from shelfwise.operators.identity import mapped_ids
from shelfwise.operators.model import FactorModel
from shelfwise.operators.neighbours import project_by_neighbours
from shelfwise.operators.projection import project
from shelfwise.operators.sheet import Sheet
from shelfwise.plans.inputs import Inputs
from shelfwise.plans.reports import logger
from shelfwise.sources import store
from shelfwise.sources.genre_json import read_genre_json
from shelfwise.sources.id_map_csv import read_id_map_csv
from shelfwise.sources.scratch import materialize
from shelfwise.sources.workspace import resolve_workspace

__all__ = ["map_readers_among_books"]


def draw_map(
    spark: SparkSession,
    genres: str,
    id_map: str,
    model: str,
    target: str,
    *,
    seed: int = MAP_SEED,
) -> DataFrame:
    """Write (side, id, genre, x, y) for a saved model, from JSON-lines ``genres`` and a CSV book ``id_map``.

    Books with a genre document are projected nonlinearly to 2D. Each user's coordinates are then derived from the
    books nearest to their vector, so users never affect book coordinates. Genre names are inferred from the
    documents and written to ``<target>_genres``.
    """
    factors = FactorModel.load(spark, model)
    documents = materialize(
        read_genre_json(spark, genres, genres=None), "genre-documents"
    )
    names = store.publish(genre_names(documents), f"{target.rstrip('/')}_genres")
    logger.info(
        "The documents name %d genres, listed in %s_genres", names.count(), target
    )
    book_map = mapped_ids(
        read_id_map_csv(spark, id_map, "book", multi_line=True), "book"
    )
    books = materialize(
        labelled_vectors(
            factors.books, dynamic_genre_labels(documents, names, book_map)
        ),
        "books",
    )

    book_points = materialize(project(books, Sheet.fit(books)), "book-points")
    user_points = project_by_neighbours(factors.users, books, book_points, seed)
    points = book_points.select(
        lit("book").alias("side"), "id", "genre", "x", "y"
    ).unionByName(user_points.withColumn("side", lit("user")), allowMissingColumns=True)
    return store.publish(points, target, {"seed": seed})


def map_readers_among_books(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = MAP_SEED,
    model_path: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Project users and books into the same 2D space, labelling books with genres from the raw documents."""
    inputs = Inputs(spark, data_dir, model_path)
    workspace = resolve_workspace(spark, workspace)
    sources = (
        inputs.genre_files(),
        inputs.id_map_files("book"),
        inputs.saved_model(workspace),
    )
    return draw_map(spark, *sources, f"{workspace}/reader_map", seed=seed)
