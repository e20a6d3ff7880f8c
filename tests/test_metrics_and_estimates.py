"""Tests that ranking metrics match MLlib, sketches stay within their error bounds, and jobs accept empty tables."""

import random

import pytest
from pyspark.mllib.evaluation import RankingMetrics
from shelfwise.operators.evaluation import (
    find_hits,
    ranking_metrics_at_k,
    ranking_metric_aggregates,
)
from shelfwise.plans import auditing, auditing_sql
from tests import hostile_tables
from tests.support import (
    assert_same_rows,
    run_sql,
    sorted_rows,
    load_training_ratings,
    write_tables,
)


def test_ranking_metrics_match_mllib(spark):
    rng = random.Random(3)
    books = range(30)
    cases = [
        (rng.sample(books, rng.randint(0, 12)), rng.sample(books, rng.randint(1, 15)))
        for _ in range(60)
    ]
    top_k_df = spark.createDataFrame(
        [(user, case[0]) for user, case in enumerate(cases)],
        "user_id int, books array<int>",
    )
    relevant_pairs = [
        (user, book) for user, case in enumerate(cases) for book in case[1]
    ]
    hits_df = find_hits(
        spark.createDataFrame(relevant_pairs, "user_id int, book_id int"), top_k_df
    )

    mllib = RankingMetrics(
        spark.sparkContext.parallelize(sorted(cases, reverse=True), 1)
    )
    assert hits_df.agg(*ranking_metric_aggregates(12)).first().mean_ap == pytest.approx(
        mllib.meanAveragePrecision
    )
    for k, n_users, *means in ranking_metrics_at_k(hits_df, [1, 5, 20]).collect():
        expected = [
            mllib.precisionAt(k),
            mllib.recallAt(k),
            mllib.meanAveragePrecisionAt(k),
            mllib.ndcgAt(k),
        ]
        assert n_users == len(cases) and means == pytest.approx(expected)


@pytest.mark.parametrize("data_dir", ["small", "hostile"], indirect=True)
def test_audience_estimates_are_close_to_exact_counts(spark, data_dir):
    estimates = sorted_rows(auditing.approximate_genre_audience(spark, data_dir))
    for estimate, exact in zip(
        estimates,
        sorted_rows(run_sql(data_dir, auditing_sql.GENRE_AUDIENCE)),
        strict=True,
    ):
        assert estimate[0] == exact[0] and estimate[1:] == pytest.approx(
            exact[1:], rel=0.03, abs=1
        )


def test_audience_estimates_ignore_duplicate_rows(spark, tmp_path):
    tables = hostile_tables.build_tables()
    rows = [
        (user, book, 1, 4, 0) for user in range(9000) for book in range(user % 5, 40, 8)
    ]
    unique_dir = write_tables(tmp_path / "once", **{**tables, "interactions": rows})
    duplicated_dir = write_tables(
        tmp_path / "repeated", **{**tables, "interactions": rows[::-1] + rows[:7001]}
    )
    assert_same_rows(
        *(
            auditing.approximate_genre_audience(spark, path)
            for path in (unique_dir, duplicated_dir)
        )
    )


@pytest.mark.parametrize("data_dir", ["small", "hostile"], indirect=True)
def test_activity_quantiles_are_observed_counts_within_rank_error(spark, data_dir):
    ratings = load_training_ratings(data_dir)
    quantiles = auditing.approximate_activity_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 12
    for side, percentile, estimate in quantiles:
        counts = ratings.groupby(f"{side}_id").size().to_numpy()
        assert estimate in counts
        assert (counts < estimate).sum() <= (percentile / 100 + 0.001) * len(counts) + 1
        assert (counts <= estimate).sum() >= (percentile / 100 - 0.001) * len(
            counts
        ) - 1
