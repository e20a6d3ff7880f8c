"""Row numbers, dense ids and ranks for groups too large to process in a single window partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from shelfwise.operators.skew import find_hot_keys
from shelfwise.sources.scratch import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION_ID = 1 << 33


def number_globally(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a consecutive 1-based row number over all rows in the given order.

    Rows are range-partitioned, numbered within each partition, and offset by the sizes of the preceding partitions.
    Tied rows may span partitions. The partitions are materialized because Spark resamples the range boundaries on
    every evaluation. Only one row count per shuffle partition is collected to the driver.
    """
    local_index = monotonically_increasing_id() % _ROWS_PER_PARTITION_ID
    partitioned = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(
            *df.columns,
            spark_partition_id().alias("_range"),
            local_index.alias("_place"),
        ),
        "ranges",
    )
    sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=1,
    )
    partition_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return partitioned.select(
        *df.columns, (partition_offset + col("_place")).alias(output_col)
    )


def number_within(df: DataFrame, group_col: str, order_by: Sequence[str]) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``.

    Regular groups need one shuffle and a window function. Hot keys use a distributed sort.
    """
    hot_keys = find_hot_keys(df, [group_col])
    window = Window.partitionBy(group_col).orderBy(*order_by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "position": row_number().over(window).cast("bigint"),
        "group_size": count("*").over(full_window),
    }
    if not hot_keys:
        return df.withColumns(window_cols)

    hot_rows = number_globally(
        df.filter(hot_keys.condition), [group_col, *order_by], "_serial"
    )
    # Safe to broadcast: there is one row per hot key, and the number of hot keys is bounded.
    group_offsets = hot_rows.groupBy(col(group_col).alias("_group")).agg(
        (F.min("_serial") - 1).alias("_before"), count("*").alias("group_size")
    )
    hot_rows = hot_rows.join(
        broadcast(group_offsets), col(group_col).eqNullSafe(col("_group"))
    ).select(
        *df.columns, (col("_serial") - col("_before")).alias("position"), "group_size"
    )
    return df.filter(~hot_keys.condition).withColumns(window_cols).unionByName(hot_rows)


def rank_by_count(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Add the rank as ``output_col``: 1 plus the number of rows with a greater ``count_col``.

    Only the histogram of the counts is sorted and broadcast. Counts that sum to n have fewer than
    sqrt(2n) + 1 distinct values, which is 1.4 million for a trillion.
    """
    histogram = df.groupBy(count_col).agg(count("*").alias("tied"))
    running_total = F.sum("tied").over(Window.orderBy(desc(count_col)))
    ranks = histogram.select(
        count_col, (running_total - col("tied") + 1).alias(output_col)
    )
    return df.join(broadcast(ranks), count_col).select(*df.columns, output_col)
