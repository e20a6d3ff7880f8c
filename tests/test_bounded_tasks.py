"""Tests that joins and aggregations over a long, narrow log keep the number of rows per task bounded."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from shelfwise.operators import skew
from shelfwise.operators.grouping import aggregate_in_bounded_tasks
from tests.support import assert_same_rows


def long_log(spark):
    """Build a single-partition log of 6,000 rows, with 10% on one hot (user, book) key and some null ids."""
    return spark.range(0, 6000, numPartitions=1).selectExpr(
        "if(id % 10 = 0, 7, nullif(id % 611, 3)) AS user_id",
        "if(id % 10 = 0, NULL, id % 997) AS book_id",
        "int(id % 3) AS is_read",
        "int(id % 7) AS rating",
        "int(id % 2) AS is_reviewed",
    )


def max_partition_size(df) -> int:
    return (
        df.withColumn("task", spark_partition_id()).toPandas().task.value_counts().max()
    )


@pytest.mark.parametrize("hot_key_rows", [40, 25_000])
def test_bounded_aggregation_matches_group_by(spark, monkeypatch, hot_key_rows):
    monkeypatch.setattr(skew, "TASK_ROWS", 500)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_key_rows)
    interactions = long_log(spark)
    keys = ["user_id", "book_id"]
    total = F.sum("rating").alias("total")
    aggregated = aggregate_in_bounded_tasks(interactions, keys, total)
    assert max_partition_size(aggregated) < 600
    assert_same_rows(aggregated, interactions.groupBy(*keys).agg(total))
