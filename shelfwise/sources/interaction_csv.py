"""Batch and streaming I/O for the interaction log as CSV files with headers.

Parsing is permissive: every line after the header yields one row unless it contains only spaces, fields are mapped
by position, and a field that is not a plain integer becomes null. See ``operators.deliveries`` for strict validation.
The files are read as text, because Spark's CSV reader drops lines of control characters and fails on very wide ones.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring_index,
    trim,
    url_decode,
    when,
    xxhash64,
)

from shelfwise.functions.text import strict_integer
from shelfwise.sources.catalog import (
    INTERACTION_COLUMNS,
    INTERACTION_TYPES,
    stream_options,
)

LINES_PER_PART_FILE = 1_000_000

# Matches a double-quoted field. Group 1 captures its content if it is an integer; other content is discarded.
_QUOTED_FIELD = '(?<![^,])"(?:([+-]?[0-9]+)|(?:[^"]++|"")*+)"(?![^,])'


def read_interaction_csv(spark: SparkSession, source: str) -> DataFrame:
    """Read typed rows from a CSV file, or from all files under a directory."""
    return _parse_lines(spark.read.text(source, recursiveFileLookup=True))


def stream_interaction_csv(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream typed rows from files arriving under a directory, adding each row's source file name."""
    lines = spark.readStream.options(**stream_options(files_per_batch)).text(
        input_dir, recursiveFileLookup=True
    )
    return _parse_lines(
        lines, _extract_file_name(col("_metadata.file_path")).alias("file_name")
    )


def write_interaction_lines(
    lines: DataFrame, output_dir: str, lines_per_piece: int = LINES_PER_PART_FILE
) -> None:
    """Reconstruct CSV files from (file_name, line_no, raw_line) rows.

    A file may be too large for one task, so it is written as a ``file_name=<name>`` directory of part files, each
    with its own header.
    """
    data_lines = lines.filter(col("line_no") > 1).withColumn(
        "piece", expr(f"line_no div {lines_per_piece}")
    )
    headers = (
        data_lines.select("file_name", "piece")
        .distinct()
        .withColumns(
            {"line_no": lit(1), "raw_line": lit(",".join(INTERACTION_COLUMNS))}
        )
    )
    (
        data_lines.unionByName(headers)
        .repartition("file_name", "piece")
        .sortWithinPartitions("file_name", "piece", "line_no")
        .drop("line_no")
        .write.partitionBy("file_name", "piece")
        .text(output_dir)
    )


def _parse_lines(lines: DataFrame, *extra_cols: Column) -> DataFrame:
    """Drop headers and blank lines, and map the first five fields of each remaining line to the interaction schema."""
    line = col("value")
    unquoted = when(
        line.contains('"'), regexp_replace(line, _QUOTED_FIELD, "$1")
    ).otherwise(line)
    file_hash = xxhash64("_metadata.file_path").bitwiseOR(1)
    tokenized = lines.select(
        *extra_cols,
        split(unquoted, ",", len(INTERACTION_TYPES) + 1).alias("fields"),
        (trim(line) == "").alias("is_blank"),
        when(col("_metadata.file_block_start") == 0, file_hash)
        .otherwise(0)
        .alias("opening"),
    )
    cols = {
        name: strict_integer(get("fields", i), dtype)
        for i, (name, dtype) in enumerate(INTERACTION_TYPES.items())
    }
    parsed = tokenized.withColumns(cols).drop("fields")
    return parsed.mapInArrow(_drop_headers, parsed.drop("is_blank", "opening").schema)


def _drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop header rows and blank lines from a partition.

    A task reads its input splits sequentially. ``opening`` is a nonzero path hash in a file's first split and 0
    in all others, so a change to a nonzero value marks a header.
    """
    prev_hash = 0
    for batch in batches:
        file_hashes = np.asarray(batch["opening"])
        is_blank = np.asarray(batch["is_blank"])
        is_header = (file_hashes != 0) & (
            file_hashes != np.append(prev_hash, file_hashes[:-1])
        )
        prev_hash = file_hashes[-1]
        yield batch.drop_columns(["is_blank", "opening"]).filter(
            ~(is_header | is_blank)
        )


def _extract_file_name(uri: Column) -> Column:
    """Return the file name from a URI, or the original file's name if the URI points to one of its part files."""
    original = regexp_extract(
        substring_index(uri, "/", -3), "^file_name=([^/]+)/piece=[0-9]+/", 1
    )
    return _percent_decode(
        when(original != "", _percent_decode(original)).otherwise(
            substring_index(uri, "/", -1)
        )
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
