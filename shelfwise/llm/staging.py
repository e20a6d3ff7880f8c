"""Helpers for staging intermediate corpus tables and joining per-text results back to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from shelfwise.operators.skew import lookup_join
from shelfwise.sources.scratch import releasing_shuffles, new_scratch_path

# Sentinel that sorts null ids last.
MAX_ID = (1 << 63) - 1


def stage_to_checkpoint(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory, where it survives executor loss, and read it back.

    Upstream shuffle files are released immediately, so a job only needs enough disk for its largest step.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with releasing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary")


def content_digest(content: Column) -> Column:
    """Return the SHA-256 digest used to identify duplicate content."""
    return unhex(sha2(content, 256))


def doc_id_sort_key() -> Column:
    """Return a sort key for ``doc_id`` that orders nulls last."""
    return coalesce(col("doc_id").cast("bigint"), lit(MAX_ID))


def stage_distinct_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Stage the distinct texts and return them with their total size in bytes. Duplicates are combined map-side.

    Columns: ``key`` (a compact surrogate key), ``digest``, ``first_id`` (the minimum ``doc_id_sort_key`` among the
    text's duplicates), ``n_bytes`` and ``content``.
    """
    texts = docs.groupBy(text_bytes().alias("content")).agg(
        F.min(doc_id_sort_key()).alias("first_id")
    )
    derived_cols = {
        "key": monotonically_increasing_id(),
        "digest": content_digest(col("content")),
        "n_bytes": length("content"),
    }
    texts = stage_to_checkpoint(texts.withColumns(derived_cols), "texts")
    return texts, texts.agg(F.sum("n_bytes")).first()[0] or 0


def unnest_doc(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Flatten the ``doc`` struct, which protects input columns from name collisions, and append ``extra_cols``."""
    doc_fields = [
        name
        for name in df.schema["doc"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(col("doc")[name].alias(name) for name in doc_fields),
        *(value.alias(name) for name, value in extra_cols.items())
    )


def join_text_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Wrap each document in a ``doc`` struct and left join ``results`` on the text's ``digest``."""
    wrapped = docs.select(
        struct("*").alias("doc"), content_digest(text_bytes()).alias("digest")
    )
    return lookup_join(wrapped, results, "digest", "left")
