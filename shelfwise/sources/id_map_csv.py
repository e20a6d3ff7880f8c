"""Read and write the user and book id maps as (numeric id, external id) CSV files with headers."""

from pyspark.sql import DataFrame, SparkSession

# External ids are matched exactly, so whitespace, quotes and line breaks must round-trip through CSV.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_ROWS_PER_FILE = 2_000_000


def write_id_map_csv(id_map: DataFrame, output_dir: str) -> None:
    """Write a two-column id map as CSV files, each small enough for one task to read."""
    id_map.write.options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(output_dir)


def read_id_map_csv(
    spark: SparkSession, source: str, side: str, multi_line: bool = False
) -> DataFrame:
    """Read the user or book id map as the string columns ``<side>_id_csv`` and ``<side>_id``.

    ``multi_line`` allows line breaks inside quoted ids, but makes the files non-splittable.
    """
    options = {**_CSV_OPTIONS, "multiLine": multi_line}
    if not multi_line:
        del options["lineSep"]
    id_map = (
        spark.read.schema(f"{side}_id_csv string, {side}_id string")
        .options(**options)
        .csv(source)
    )
    return id_map.fillna("", [f"{side}_id"])
