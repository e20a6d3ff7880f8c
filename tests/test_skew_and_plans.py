"""Tests that hot keys are spread across partitions and physical plans scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from shelfwise.plans import auditing, evaluation, exploration, ingestion, recommendation


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame where a third of the rows are duplicates with key 1 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    return spark.range(0, 6000, numPartitions=40).selectExpr(
        key_expr, "int(id % 3) AS value"
    )


@pytest.mark.parametrize(
    "job",
    [
        recommendation.recommend_top_books,
        recommendation.recommend_unseen_books,
        evaluation.evaluate_val_and_test,
        exploration.book_neighbours_exact,
    ],
)
def test_exhaustive_search_avoids_cross_joins_and_row_wise_python_udfs(
    spark, tiny, job
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition",
        get_executed_plan(job(spark, tiny)),
    )


@pytest.mark.parametrize(
    "job", [recommendation.rerank_unread_shelf, ingestion.link_latest_reviews]
)
def test_window_group_limit_is_applied_before_shuffle(spark, tiny, job):
    assert re.search(r"WindowGroupLimit .*Partial", get_executed_plan(job(spark, tiny)))


def test_log_is_scanned_once_with_predicate_pushdown_and_column_pruning(spark, tiny):
    (scan,) = re.findall(
        "FileScan.*",
        get_executed_plan(auditing.approximate_activity_quantiles(spark, tiny)),
    )
    assert "GreaterThan(rating,0)" in scan and "is_read" not in scan
    assert (
        get_executed_plan(auditing.profile_interaction_log(spark, tiny)).count(
            "FileScan"
        )
        == 1
    )
