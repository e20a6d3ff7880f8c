"""Input tables in a data directory, and derived views shared across jobs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwise.operators.feedback import extract_ratings
from shelfwise.operators.genres import genre_labels
from shelfwise.operators.identity import rekey_by_numeric_id, mapped_ids
from shelfwise.operators.model import FactorModel
from shelfwise.sources import store
from shelfwise.sources.catalog import read_table, table_path
from shelfwise.sources.genre_json import write_genre_lines
from shelfwise.sources.id_map_csv import write_id_map_csv
from shelfwise.sources.interaction_csv import write_interaction_lines
from shelfwise.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class Inputs:
    """Lazy access to a data directory. A model saved at ``model_path`` overrides the directory's stored model."""

    spark: SparkSession
    data_dir: str
    model_path: str | None = None

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    def panel(self, name: str) -> DataFrame:
        """Return the held-out ratings for one panel (evaluation split)."""
        return self.heldout.filter(col("panel") == name)

    def interaction_files(self, workspace: str) -> str:
        """Write the raw interaction CSV files to the workspace if missing or stale, and return their directory."""
        target = f"{workspace}/delivery"
        settings = {
            "input": store.get_change_token(
                self.spark, table_path(self.data_dir, "interaction_lines")
            )
        }
        if not store.is_up_to_date(self.spark, target, settings):
            staged = store.StagedVersion(self.spark, target)
            write_interaction_lines(
                self.table("interaction_lines"), f"{staged.folder}/csv"
            )
            staged.commit(settings)
        return f"{store.require_current_version(self.spark, target).folder}/csv"

    def genre_files(self) -> str:
        """Write the genre documents to scratch space as JSON-lines files, and return their directory."""
        output_dir = new_scratch_path(self.spark, "genre-json")
        write_genre_lines(self.table("genre_lines"), output_dir)
        return output_dir

    def id_map_files(self, side: str) -> str:
        """Write the user or book id map to scratch space as CSV files, and return their directory."""
        output_dir = new_scratch_path(self.spark, f"{side}-id-csv")
        write_id_map_csv(self.table(f"{side}_id_map"), output_dir)
        return output_dir

    def saved_model(self, workspace: str) -> str:
        """Return ``model_path`` if set, else the stored model's workspace path, saving it there if missing or stale."""
        if self.model_path:
            return self.model_path
        target = f"{workspace}/stored_model"
        tables = ("user_factors", "book_factors")
        settings = {
            "input": [
                store.get_change_token(self.spark, table_path(self.data_dir, name))
                for name in tables
            ]
        }
        if not store.is_up_to_date(self.spark, target, settings):
            self.model.save(target, **settings)
        return target

    @cached_property
    def log(self) -> DataFrame:
        """The full interaction log."""
        return self.table("interactions")

    @cached_property
    def ratings(self) -> DataFrame:
        """The interactions used to train a rating model."""
        return extract_ratings(self.log)

    @cached_property
    def heldout(self) -> DataFrame:
        """The held-out ratings for all panels."""
        return self.table("heldout_ratings")

    @cached_property
    def users(self) -> DataFrame:
        """The stored model's user vectors."""
        return self.model.users if self.model_path else self.table("user_factors")

    @cached_property
    def books(self) -> DataFrame:
        """The stored model's book vectors."""
        return self.model.books if self.model_path else self.table("book_factors")

    @cached_property
    def model(self) -> FactorModel:
        """The stored model."""
        if self.model_path:
            return FactorModel.load(self.spark, self.model_path)
        return FactorModel(self.users, self.books)

    @cached_property
    def user_map(self) -> DataFrame:
        """The (external_id, id) mapping for users."""
        return mapped_ids(self.table("user_id_map"), "user")

    @cached_property
    def book_map(self) -> DataFrame:
        """The (external_id, id) mapping for books with a valid numeric id."""
        return mapped_ids(self.table("book_id_map"), "book")

    @cached_property
    def genre_votes(self) -> DataFrame:
        """Genre vote counts as (book_id, genres), keyed by numeric id."""
        return rekey_by_numeric_id(self.table("book_genres"), self.book_map)

    @cached_property
    def genre_labels(self) -> DataFrame:
        """Genre labels as (book_id, genre), keyed by numeric id."""
        return genre_labels(self.table("book_genres"), self.book_map)
