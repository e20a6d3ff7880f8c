"""Tests for user sampling, train/validation/test splits and k-core filtering."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from shelfwise.operators.dense_core import filter_k_core
from shelfwise.operators.sampling import sample_exact_size
from shelfwise.plans import preparation
from shelfwise.sources import store
from tests.support import (
    assert_same_rows,
    write_shuffled_copy,
    run_sql,
    sorted_rows,
    to_pandas,
    load_training_ratings,
)

RATINGS_SCHEMA = "user_id bigint, book_id bigint, rating int"

parametrize_data_dirs = pytest.mark.parametrize(
    "data_dir", ["small", "hostile", "empty"], indirect=True
)


def to_sorted_tuples(pdf: pd.DataFrame) -> list[tuple]:
    return sorted(pdf.itertuples(index=False, name=None))


def brute_force_k_core(ratings: pd.DataFrame, min_ratings: int = 11) -> pd.DataFrame:
    while True:
        user_counts, book_counts = (
            ratings.groupby(key).rating.transform("size")
            for key in ("user_id", "book_id")
        )
        filtered = ratings[(user_counts >= min_ratings) & (book_counts >= min_ratings)]
        if len(filtered) == len(ratings):
            return filtered
        ratings = filtered


@parametrize_data_dirs
def test_downsample_keeps_all_rows_for_expected_fraction_of_users(spark, data_dir):
    sample = sorted_rows(preparation.downsample_users(spark, data_dir))
    interactions = sorted_rows(
        run_sql(data_dir, "FROM interactions WHERE user_id NOTNULL")
    )
    sampled_users = {row[0] for row in sample}
    n_users = len({row[0] for row in interactions})
    assert sample == [row for row in interactions if row[0] in sampled_users]
    assert abs(len(sampled_users) - n_users / 4) <= 4 * math.sqrt(3 / 16 * n_users) + 1


def test_rerun_overwrites_only_sample_with_same_percent(spark, tiny, tmp_path):
    other = sorted_rows(
        preparation.downsample_users(spark, tiny, percent=50, workspace=tmp_path)
    )
    first = sorted_rows(
        preparation.downsample_users(spark, tiny, seed=1, workspace=tmp_path)
    )
    second = sorted_rows(
        preparation.downsample_users(spark, tiny, seed=2, workspace=tmp_path)
    )
    assert (
        first
        != second
        == sorted_rows(store.read(spark, f"{tmp_path}/25_percent/sample"))
    )
    assert other == sorted_rows(store.read(spark, f"{tmp_path}/50_percent/sample"))


@parametrize_data_dirs
def test_sample_ladder_writes_nested_samples(spark, data_dir, tmp_path):
    users = to_pandas(preparation.sample_ladder(spark, data_dir, workspace=tmp_path))
    interactions = sorted_rows(
        run_sql(data_dir, "FROM interactions WHERE user_id NOTNULL")
    )
    assert users.n_rows.sum() == len(interactions)
    for percent in (1, 5, 25):
        sampled_users, fraction = (
            set(users.user_id[users.smallest_percent <= percent]),
            percent / 100,
        )
        stored_rows = sorted_rows(
            store.read(spark, f"{tmp_path}/{percent}_percent/sample")
        )
        assert stored_rows == [row for row in interactions if row[0] in sampled_users]
        assert (
            abs(len(sampled_users) - fraction * len(users))
            <= 4 * math.sqrt(fraction * (1 - fraction) * len(users)) + 1
        )


def assert_valid_split(splits: pd.DataFrame, data_dir: str) -> None:
    ratings = load_training_ratings(data_dir)
    active_user_ratings = ratings[
        ratings.groupby("user_id").rating.transform("size") > 10
    ]
    assert to_sorted_tuples(splits.drop(columns="split")) == to_sorted_tuples(
        active_user_ratings
    )

    cohort_sizes = {"train": 0, "val": 0, "test": 0}
    for _, user_rows in splits.groupby("user_id"):
        history = to_sorted_tuples(user_rows[["book_id", "rating"]])
        held_out = user_rows[user_rows.split != "train"]
        (cohort,) = set(held_out.split) or {"train"}
        expected = {"train": [], "val": history[0::2], "test": history[1::2]}[cohort]
        assert to_sorted_tuples(held_out[["book_id", "rating"]]) == expected
        cohort_sizes[cohort] += 1
    n_users = sum(cohort_sizes.values())
    for cohort, fraction in (("train", 0.6), ("val", 0.2), ("test", 0.2)):
        assert (
            abs(cohort_sizes[cohort] - fraction * n_users) <= 2 * math.sqrt(n_users) + 1
        )


@parametrize_data_dirs
def test_split_holds_out_alternate_rows_for_val_and_test_cohorts(spark, data_dir):
    assert_valid_split(
        to_pandas(preparation.split_train_val_test(spark, data_dir)), data_dir
    )


def test_each_split_is_written_to_a_separate_parquet_partition(spark, tiny, tmp_path):
    splits_df = preparation.split_train_val_test(spark, tiny, workspace=tmp_path)
    splits_dir = tmp_path / "100_percent" / "splits"
    for name in ("train", "val", "test"):
        partition_df = spark.read.parquet(str(splits_dir / f"split={name}"))
        assert_same_rows(
            partition_df, splits_df.where(col("split") == name).drop("split")
        )


def test_samples_and_splits_do_not_depend_on_row_order(spark, tiny, tmp_path):
    shuffled_dir = write_shuffled_copy(tiny, tmp_path)
    for job in (
        preparation.downsample_users,
        preparation.sample_ladder,
        preparation.split_train_val_test,
    ):
        assert_same_rows(job(spark, shuffled_dir), job(spark, tiny))


@pytest.mark.parametrize("size", [0, 1, 700, 5000, 9000])
def test_exact_sample_has_requested_size_regardless_of_partitioning(spark, size):
    sample = sorted_rows(sample_exact_size(spark.range(5000), "id", size, seed=66))
    assert len(set(sample)) == len(sample) == min(size, 5000)
    assert sample == sorted_rows(
        sample_exact_size(spark.range(5000).repartition(3), "id", size, seed=66)
    )


@parametrize_data_dirs
def test_k_core_matches_brute_force(spark, data_dir):
    core = to_pandas(preparation.dense_rating_core(spark, data_dir))
    assert to_sorted_tuples(core) == to_sorted_tuples(
        brute_force_k_core(load_training_ratings(data_dir))
    )


def test_k_core_handles_cascading_removals_with_one_input_scan(spark):
    core_rows = [(user, book, 5) for user in (-1, -2) for book in (0, -1)]
    chain_rows = [(user, user + offset, 4) for user in range(12) for offset in (0, 1)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    ratings_df = spark.createDataFrame(
        core_rows + chain_rows, RATINGS_SCHEMA
    ).mapInArrow(count_rows, RATINGS_SCHEMA)
    core_df = filter_k_core(ratings_df, min_ratings=2)
    assert rows_read.value == len(core_rows + chain_rows)
    assert sorted(sorted_rows(core_df)) == sorted(core_rows)


def test_user_cohorts_match_split_assignments(spark, hostile):
    held_out = when(col("split") != "train", col("split"))
    by_user = preparation.split_train_val_test(spark, hostile).groupBy("user_id")
    expected_df = by_user.agg(
        coalesce(F.max(held_out), lit("train")), count("*"), count(held_out)
    )
    assert_same_rows(preparation.assign_user_cohorts(spark, hostile), expected_df)
