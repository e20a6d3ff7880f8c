"""Line-level validation of CSV deliveries, and upserts into the stored interaction log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    lit,
    replace,
    size,
    split,
    trim,
    when,
)

from shelfwise.functions.text import matches
from shelfwise.operators.feedback import PAIR_KEYS
from shelfwise.operators.grouping import get_latest_per_key
from shelfwise.operators.skew import lookup_join, materialize_unless_small
from shelfwise.sources.catalog import INTERACTION_COLUMNS, INTERACTION_TYPES
from shelfwise.sources.scratch import materialize

# Regex patterns for valid field values, which may be enclosed in one pair of double quotes.
_ID, _FLAG = "[0-9]{1,18}", "[01]"
_FIELDS = {
    "user_id": _ID,
    "book_id": _ID,
    "is_read": _FLAG,
    "rating": "[0-5]",
    "is_reviewed": _FLAG,
}


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return (file_name, line_no, raw_line, reason) for each line after the header; ``reason`` is null if valid."""
    headers = lines.filter(col("line_no") == 1).select(
        "file_name", col("raw_line").alias("header")
    )
    data_lines = lookup_join(
        lines.filter(col("line_no") > 1),
        materialize_unless_small(headers, "headers"),
        "file_name",
        "left",
    )
    line = col("raw_line")
    is_valid_line = matches(
        line, ",".join(_field_pattern(name) for name in INTERACTION_COLUMNS)
    )
    reason = (
        when(trim(line) == "", "blank")
        .when(line == col("header"), "header")
        .when(is_valid_line, None)
        .when(size(split(line, ",")) != len(INTERACTION_COLUMNS), "field_count")
        .when(_is_invalid("user_id"), "bad_user_id")
        .when(_is_invalid("book_id"), "bad_book_id")
        .when(_is_invalid("is_read") | _is_invalid("is_reviewed"), "bad_flag")
        .otherwise("bad_rating")
    )
    return data_lines.select("file_name", "line_no", "raw_line", reason.alias("reason"))


def accepted_rows(validated: DataFrame) -> DataFrame:
    """Parse the valid lines into typed log rows, keeping the file name and line number."""
    values = split(replace("raw_line", lit('"')), ",")
    typed_columns = [
        get(values, i).try_cast(INTERACTION_TYPES[name]).alias(name)
        for i, name in enumerate(INTERACTION_COLUMNS)
    ]
    return validated.filter(col("reason").isNull()).select(
        "file_name", "line_no", *typed_columns
    )


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the invalid lines unchanged, with their rejection reasons."""
    return validated.filter(col("reason").isNotNull())


def counts_per_file(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the line counts per file as (file_name, n_accepted, n_rejected)."""
    all_lines = accepted.select("file_name").unionByName(
        rejected, allowMissingColumns=True
    )
    return all_lines.groupBy("file_name").agg(
        count_if(col("reason").isNull()).alias("n_accepted"),
        count("reason").alias("n_rejected"),
    )


def upsert_into_log(log: DataFrame, accepted: DataFrame) -> DataFrame:
    """Upsert the latest delivered line for each (user_id, book_id) pair, replacing all existing rows of that pair.

    The ``outcome`` column marks each row as 'kept', 'updated' or 'inserted'.
    """
    latest_rows = get_latest_per_key(
        accepted, PAIR_KEYS, ["file_name", "line_no"]
    ).select(*INTERACTION_COLUMNS)
    changes = materialize(latest_rows, "delivery")
    log = log.select(*INTERACTION_COLUMNS)
    changed_pairs = changes.select(*PAIR_KEYS)

    unchanged = lookup_join(log, changed_pairs, PAIR_KEYS, "left_anti").withColumn(
        "outcome", lit("kept")
    )
    matched_pairs = lookup_join(
        log.select(*PAIR_KEYS), changed_pairs, PAIR_KEYS, "left_semi"
    ).distinct()
    upserts = changes.join(
        matched_pairs.withColumn("outcome", lit("updated")), list(PAIR_KEYS), "left"
    )
    return unchanged.unionByName(upserts.fillna("inserted", ["outcome"]))


def _field_pattern(field_name: str) -> str:
    pattern = _FIELDS[field_name]
    return f'(?:{pattern}|"{pattern}")'


def _is_invalid(field_name: str) -> Column:
    return ~matches(
        get(split("raw_line", ","), INTERACTION_COLUMNS.index(field_name)),
        _field_pattern(field_name),
    )
