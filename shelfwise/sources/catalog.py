"""Input tables of a data directory, each stored as a Parquet file or directory named ``<name>.parquet``.

Users and books have a *numeric id*, used by the interaction log and the model, and a string *external id*, used by
the catalogue and the review feed. The two id maps link them.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.genres import votes_type

INTERACTION_TYPES = {
    "user_id": "bigint",
    "book_id": "bigint",
    "is_read": "int",
    "rating": "int",
    "is_reviewed": "int",
}
INTERACTION_COLUMNS = tuple(INTERACTION_TYPES)

SCHEMAS = {
    # The interaction log, with numeric ids. All columns are nullable, and rows may be duplicated.
    "interactions": ", ".join(
        f"{name} {dtype}" for name, dtype in INTERACTION_TYPES.items()
    ),
    # A later delivery of interactions, as raw lines of CSV files with headers.
    "interaction_lines": "file_name string, line_no bigint, raw_line string",
    # Evaluation labels; panel is 'val' or 'test'.
    "heldout_ratings": "user_id bigint, book_id bigint, rating int, panel string",
    # The stored model.
    "user_factors": "id bigint, features array<float>",
    "book_factors": "id bigint, features array<float>",
    # Mappings from numeric id to external id.
    "user_id_map": "user_id_csv bigint, user_id string",
    "book_id_map": "book_id_csv string, book_id string",
    # Readers' genre votes by external id, as a typed table and as raw JSON Lines.
    "book_genres": f"book_id string, genres {votes_type()}",
    "genre_lines": "line_no bigint, raw_line string",
    # Book metadata by external id.
    "book_details": (
        "book_id string, title string, author_id bigint, language_code string, "
        "publication_year int, num_pages int, description string"
    ),
    # One row each time a review version is delivered, with external ids.
    "book_reviews": (
        "review_id bigint, user_id string, book_id string, rating int, review_text string, "
        "updated_at timestamp_ntz, received_at timestamp_ntz"
    ),
}

_MAX_BYTES_PER_TRIGGER = 16 << 30

# By default Spark silently skips files a week older than the newest, which can drop moved or backfilled files.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference from the Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's files in place as a stream, picking up files added to its directory later."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **stream_options(files_per_batch)
    )
    # A streaming source path must be a directory or a glob. The braces form a glob that also matches a single file.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def stream_options(files_per_batch: int | None) -> dict[str, object]:
    """Return source options that accept files of any age and cap micro-batches by file count, or by bytes if unset."""
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _MAX_BYTES_PER_TRIGGER}
    )
    return {**limit, "maxFileAge": _MAX_FILE_AGE}
