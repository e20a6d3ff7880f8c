"""Helpers for timing long-running computations and logging their summaries."""

import logging
import time
from collections.abc import Callable, Iterable, Mapping
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

logger = logging.getLogger("shelfwise")

Result = TypeVar("Result")


def run_timed(func: Callable[[], Result]) -> tuple[Result, float]:
    """Call ``func`` and return its result and the elapsed time in seconds."""
    start = time.perf_counter()
    return func(), time.perf_counter() - start


def compute_and_log_summary(
    title: str, build_summary: Callable[[], DataFrame]
) -> DataFrame:
    """Collect a small summary once, log it with the elapsed time, and return it as a DataFrame."""
    start = time.perf_counter()
    summary = build_summary()
    arrow_table = summary.toArrow()
    logger.info(
        "%s took %.1f s: %s",
        title,
        time.perf_counter() - start,
        arrow_table.to_pylist(),
    )
    return summary.sparkSession.createDataFrame(arrow_table, summary.schema)


def create_summary_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from row mappings and a DDL schema."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
