"""Jobs that ingest raw files into typed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from shelfwise.functions.genres import GENRES
from shelfwise.operators import deliveries
from shelfwise.operators.feedback import SIDES
from shelfwise.operators.genres import get_latest_documents
from shelfwise.operators.identity import validate_one_to_one, typed_id_map
from shelfwise.operators.reviews import linked_reviews
from shelfwise.plans import stages
from shelfwise.plans.inputs import Inputs
from shelfwise.plans.reports import logger
from shelfwise.session import run_concurrently
from shelfwise.sources import store
from shelfwise.sources.genre_json import read_genre_json
from shelfwise.sources.id_map_csv import read_id_map_csv
from shelfwise.sources.workspace import resolve_workspace

__all__ = [
    "convert_id_maps",
    "ingest_genre_documents",
    "ingest_interactions_csv",
    "link_latest_reviews",
    "merge_interaction_delivery",
    "validate_interaction_lines",
]


def ingest_interactions_csv(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Convert the raw CSV files into a typed Parquet table, setting unparseable fields to null."""
    workspace = resolve_workspace(spark, workspace)
    source = Inputs(spark, data_dir).interaction_files(workspace)
    return stages.ingest(spark, source, f"{workspace}/interactions")


def validate_interaction_lines(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Quarantine malformed or out-of-range CSV lines with a reason, so that they do not silently become nulls.

    Writes the ``accepted``, ``quarantine`` and ``counts_per_file`` tables, and returns the quarantine table.
    """
    validated = deliveries.validate_lines(
        Inputs(spark, data_dir).table("interaction_lines")
    )
    staged = store.StagedVersion(
        spark, f"{resolve_workspace(spark, workspace)}/validated_delivery"
    )
    accepted, quarantine = staged.write_all(
        accepted=deliveries.accepted_rows(validated),
        quarantine=deliveries.rejected_lines(validated),
    )
    staged.write(deliveries.counts_per_file(accepted, quarantine), "counts_per_file")
    committed = staged.commit()
    logger.info(
        "Accepted and rejected lines are counted per file in %s/counts_per_file",
        committed.folder,
    )
    return committed.table("quarantine")


def merge_interaction_delivery(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Upsert the batch's valid lines into the workspace copy of the interaction log, and return the merged log.

    The first merge starts from the log in ``data_dir``, which is never modified. Each merge atomically replaces the
    copy's ``rows`` table and its ``quarantine`` table of invalid lines, so readers see either the old or new version.
    """
    inputs = Inputs(spark, data_dir)
    target = f"{resolve_workspace(spark, workspace)}/merged_interactions"
    current = store.get_current_version(spark, target)
    validated = deliveries.validate_lines(inputs.table("interaction_lines"))
    merged = deliveries.upsert_into_log(
        current.table() if current else inputs.log, deliveries.accepted_rows(validated)
    )
    staged = store.StagedVersion(spark, target)
    staged.write_all(rows=merged, quarantine=deliveries.rejected_lines(validated))
    return staged.commit().table()


def ingest_genre_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    genres: Sequence[str] = GENRES,
    workspace: str | None = None,
) -> DataFrame:
    """Ingest the JSON-lines genre documents into a table of each book's latest vote counts, one column per genre.

    The number of invalid lines skipped is logged and recorded in the output's settings.
    """
    observation = Observation()
    documents = read_genre_json(
        spark, Inputs(spark, data_dir).genre_files(), genres
    ).observe(
        observation,
        count("*").alias("n_lines"),
        count_if(col("book_id").isNull()).alias("n_skipped"),
    )
    staged = store.StagedVersion(
        spark, f"{resolve_workspace(spark, workspace)}/genre_votes"
    )
    staged.write(get_latest_documents(documents).select("book_id", "genres.*"))
    logger.info("Skipped %(n_skipped)d of %(n_lines)d genre lines", observation.get)
    return staged.commit(observation.get).table()


def convert_id_maps(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Convert the CSV id maps into the typed tables ``user_ids`` and ``book_ids``, and return their union.

    Ids that do not parse as 64-bit integers become null. A duplicate id fails the job, leaving existing maps intact.
    """
    inputs = Inputs(spark, data_dir)
    staged = store.StagedVersion(
        spark, f"{resolve_workspace(spark, workspace)}/id_maps"
    )

    def convert(side: str) -> None:
        raw_map = read_id_map_csv(
            spark, inputs.id_map_files(side), side, multi_line=True
        )
        validate_one_to_one(
            staged.write(typed_id_map(raw_map, side), f"{side}_ids"), side
        )

    run_concurrently(spark, convert, SIDES)
    committed = staged.commit()
    users, books = (
        committed.table(f"{side}_ids").select(lit(side).alias("side"), "*")
        for side in SIDES
    )
    return users.unionByName(books)


def link_latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each review, mapped to the numeric ids used in the interaction log."""
    inputs = Inputs(spark, data_dir)
    return linked_reviews(
        inputs.table("book_reviews"), inputs.user_map, inputs.book_map
    )
