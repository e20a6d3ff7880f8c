"""Read and write genre votes as JSON Lines files, where a later line for a book supersedes earlier ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from shelfwise.functions.genres import GENRES, votes_type

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_genre_json(
    spark: SparkSession, source: str, genres: Sequence[str] | None = GENRES
) -> DataFrame:
    """Return one row (book_id, genres, position) per line; book_id is null if the line is invalid.

    Votes are parsed as a struct of the given ``genres``, or as a map of all genres in the line if ``genres`` is None.
    ``position`` orders lines by file path, then by position in the file, regardless of how Spark splits the files.
    """
    position = struct(
        col("_metadata.file_path"),
        col("_metadata.file_block_start"),
        monotonically_increasing_id().alias("serial"),
    )
    lines = spark.read.text(source, recursiveFileLookup=True)
    parsed = lines.select(
        _parse_json_line(col("value"), genres).alias("document"),
        position.alias("position"),
    )
    return parsed.select("document.book_id", "document.genres", "position")


def write_genre_lines(lines: DataFrame, output_dir: str) -> None:
    """Write (line_no, raw_line) rows as JSON Lines files whose names sort in line order."""
    lines.orderBy("line_no").select("raw_line").write.text(output_dir)


def _parse_json_line(line: Column, genres: Sequence[str] | None) -> Column:
    """Parse a line, returning null unless it is exactly one complete JSON object.

    On its own, ``from_json`` ignores trailing content and may return fields from a truncated object. Wrapping the
    line in an envelope makes both cases fail before the parser reaches the ``complete`` sentinel. Both an array and
    an object envelope are used, because a malformed line could close one kind of bracket itself, but not both.
    """

    def parse_wrapped(prefix: str, suffix: str, content_type: str) -> Column:
        wrapped = concat(
            lit(f'{{"content": {prefix}'), line, lit(f'{suffix}, "complete": true}}')
        )
        return from_json(
            wrapped, f"content {content_type}, complete boolean", _STRICT_JSON_OPTIONS
        )

    votes_ddl = "map<string, bigint>" if genres is None else votes_type(genres)
    as_array = parse_wrapped(
        "[", "]", f"array<struct<book_id: string, genres: {votes_ddl}>>"
    )
    as_object = parse_wrapped("", "", "struct<book_id: string>")
    is_single_object = (
        as_array["complete"] & (size(as_array["content"]) == 1) & as_object["complete"]
    )
    return when(is_single_object, get(as_array["content"], 0))
