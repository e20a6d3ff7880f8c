"""Skew-resistant per-key aggregations that avoid collecting all rows of a key in one task."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number, spark_partition_id

from shelfwise.functions.arrays import from_matrix, run_starts, to_matrix
from shelfwise.operators.skew import estimate_task_count, find_hot_keys

# Element-wise sums over ``n_rows`` rows with the same id.
SUMS_SCHEMA = "id bigint, n_rows bigint, sums array<double>"

TableFunction = Callable[[pa.Table], pa.Table]

# Approximate input size per merge call, limited because merging uses several times as much memory.
MERGE_BYTES = 4_000_000


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, ranking nulls lowest."""
    return top_k(
        df, keys, [desc_nulls_last(name) for name in order_by], 1, "_place"
    ).drop("_place")


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows per key, with a 1-based row number in ``rank_column``.

    Each input partition is first limited to ``k`` rows per key, so hot keys do not skew the final shuffle. Up to the
    window group limit threshold, Spark does this itself before the shuffle; a larger ``k`` needs an extra shuffle.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        local_rank = row_number().over(
            Window.partitionBy(*keys, "_origin").orderBy(*order_by)
        )
        df = df.withColumn("_origin", spark_partition_id()).withColumn(
            rank_column, local_rank
        )
        df = df.filter(col(rank_column) <= k).drop("_origin", rank_column)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_column, row_number().over(window)).filter(
        col(rank_column) <= k
    )


def aggregate_in_bounded_tasks(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)`` for nearly unique keys, where map-side aggregation has no benefit.

    Rows are first repartitioned into tasks of bounded size. Only hot keys are aggregated map-side.
    """
    if not (n_tasks := estimate_task_count(df)):
        return df.groupBy(*keys).agg(*aggregates)
    hot_keys = find_hot_keys(df, keys)
    non_skewed = (
        df.filter(~hot_keys.condition)
        .repartition(n_tasks, *keys)
        .groupBy(*keys)
        .agg(*aggregates)
    )
    return (
        non_skewed.union(df.filter(hot_keys.condition).groupBy(*keys).agg(*aggregates))
        if hot_keys
        else non_skewed
    )


def merge_partials(
    partials: DataFrame,
    key: str,
    merge: TableFunction,
    schema: str,
    finish: TableFunction | None = None,
) -> DataFrame:
    """Combine array-valued partial results per key with a vectorised function.

    ``merge`` takes rows sorted by key and returns one row per key, with the same schema and order. It must be
    associative: a key that spans Arrow batches is merged incrementally, which limits memory use to one batch.
    ``finish`` converts the merged rows to ``schema``.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        pending_row = None
        for batch in _slice_batches(batches):
            table = pa.Table.from_batches([batch])
            if pending_row is not None:
                table = pa.concat_tables([pending_row.cast(table.schema), table])
            merged = merge(table)
            yield merged.slice(0, merged.num_rows - 1)
            pending_row = merged.slice(merged.num_rows - 1)
        if pending_row is not None:
            yield pending_row

    def merge_and_finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for merged in merge_partition(batches):
            if merged.num_rows:
                yield from (finish(merged) if finish else merged).to_batches()

    return (
        partials.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(merge_and_finish, schema)
    )


def merge_partial_sums(
    partials: DataFrame, schema: str = SUMS_SCHEMA, finish: TableFunction | None = None
) -> DataFrame:
    """Sum ``SUMS_SCHEMA`` rows element-wise per id, using ``merge_partials``."""
    return merge_partials(partials, "id", _sum_by_id, schema, finish)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_per_slice = 1 + MERGE_BYTES * batch.num_rows // max(batch.nbytes, 1)
        yield from (
            batch.slice(start, rows_per_slice)
            for start in range(0, batch.num_rows, rows_per_slice)
        )


def _sum_by_id(partials: pa.Table) -> pa.Table:
    ids = np.asarray(partials["id"])
    starts = run_starts(ids)
    n_rows = np.add.reduceat(np.asarray(partials["n_rows"]), starts)
    sums = np.add.reduceat(to_matrix(partials["sums"]), starts)
    return pa.table({"id": ids[starts], "n_rows": n_rows, "sums": from_matrix(sums)})
