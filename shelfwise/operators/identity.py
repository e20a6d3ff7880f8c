"""Mapping between numeric and external ids. External ids are matched exactly, including case and whitespace."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim

from shelfwise.functions.text import strict_integer
from shelfwise.operators.skew import lookup_join, lookup_join_each


def typed_id_map(raw_map: DataFrame, side: str) -> DataFrame:
    """Parse a raw id map into (external_id, id). ``id`` is null unless the trimmed text is a 64-bit integer."""
    numeric_id = col(f"{side}_id_csv")
    if dict(raw_map.dtypes)[f"{side}_id_csv"] == "string":
        numeric_id = strict_integer(trim(numeric_id))
    return raw_map.select(
        col(f"{side}_id").alias("external_id"), numeric_id.cast("bigint").alias("id")
    )


def mapped_ids(raw_map: DataFrame, side: str) -> DataFrame:
    """Return the rows of ``typed_id_map`` that have a numeric id."""
    return typed_id_map(raw_map, side).filter(col("id").isNotNull())


def validate_one_to_one(id_map: DataFrame, side: str) -> None:
    """Raise ``ValueError`` on duplicate numeric or external ids, which would cause fan-out in downstream joins."""
    ids = id_map.select("external_id", col("id").cast("string")).unpivot(
        [], None, "column", "value"
    )
    duplicates = (
        ids.dropna().groupBy("column", "value").count().filter(col("count") > 1).take(3)
    )
    if duplicates:
        examples = ", ".join(f"{row.column} {row.value!r}" for row in duplicates)
        raise ValueError(f"the {side} id map is not one-to-one; it repeats {examples}")


def rekey_by_numeric_id(records: DataFrame, book_map: DataFrame) -> DataFrame:
    """Rekey catalogue records (one per book) from external to numeric ``book_id``, dropping unmapped books."""
    joined = records.join(_numeric_id_lookup(book_map, "book"), "book_id")
    return joined.withColumn("book_id", col("book_number")).select(*records.columns)


def with_numeric_ids(
    df: DataFrame,
    user_map: DataFrame,
    book_map: DataFrame,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Replace the external ``user_id`` and ``book_id`` with numeric ids, or null if unmapped.

    See ``skew.lookup_join`` for ``hot``.
    """
    id_lookups = {
        "user_id": _numeric_id_lookup(user_map, "user"),
        "book_id": _numeric_id_lookup(book_map, "book"),
    }
    joined = lookup_join_each(df, id_lookups, "left", hot)
    return joined.withColumns(
        {"user_id": col("user_number"), "book_id": col("book_number")}
    ).select(*df.columns)


def with_external_id(df: DataFrame, id_map: DataFrame, side: str) -> DataFrame:
    """Replace the numeric ``<side>_id`` with the external id, adding any extra columns from the map."""
    join_key = f"{side}_id"
    joined = lookup_join(df, id_map.withColumnRenamed("id", join_key), join_key)
    extra_columns = [
        name for name in id_map.columns if name not in ("id", "external_id")
    ]
    return joined.withColumn(join_key, col("external_id")).select(
        *df.columns, *extra_columns
    )


def _numeric_id_lookup(id_map: DataFrame, side: str) -> DataFrame:
    return id_map.selectExpr(f"external_id AS {side}_id", f"id AS {side}_number")
