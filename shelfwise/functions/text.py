"""Strict number parsing and word tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all, trim, upper, when


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strict_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed decimal integer; null if invalid or out of range. Unlike a cast, it does not trim."""
    return when(matches(text, "[+-]?[0-9]+"), text.try_cast(data_type))


def has_content(text: Column) -> Column:
    """Check whether the text contains anything other than spaces, tabs and line breaks."""
    return text.rlike(r"[^ \t\r\n]")


def words(text: Column) -> Column:
    """Tokenize text in any Unicode script into case-folded words."""
    # Applying lower then upper equates sharp s (U+00DF, U+1E9E) and 'SS'. The trim stops the optimizer removing lower.
    folded = upper(trim(lower(text)))
    return regexp_extract_all(folded, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
