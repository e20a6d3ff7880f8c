"""Streaming results match batch results regardless of arrival order, failures and restarts."""

import json
import os
import time
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfwise.plans import streams
from shelfwise.plans.inputs_sql import MAPPED_REVIEWS
from shelfwise.sources.catalog import table_path
from shelfwise.streaming import interactions, sinks
from shelfwise.streaming.reviews import get_unmapped_reviews
from tests import brute_force, hostile_tables
from tests.sql_cases import SQL_BY_JOB
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    to_feature_matrix,
    run_sql,
    sorted_rows,
    load_factors,
    to_pandas,
    load_training_ratings,
    write_tables,
)

UNMAPPED_REVIEWS = f"""
WITH {MAPPED_REVIEWS}
SELECT user_id, book_id, rating, review_id, updated_at, received_at
FROM linked_reviews WHERE user_number IS NULL OR book_number IS NULL"""


def backdate_file(path: str | Path) -> None:
    """Set a file's access and modification times to 30 days ago to simulate a move from an archive."""
    os.utime(path, (time.time() - 30 * 86_400,) * 2)


@pytest.fixture
def troubled_run(spark, tmp_path, monkeypatch):
    """Return a job runner that injects one pre-write and one post-write failure, then delivers the oldest rows late."""

    def run_with_failures(job, source_table: str):
        tables = hostile_tables.build_tables()
        late_rows, tables[source_table] = (
            tables[source_table][:200],
            tables[source_table][200:],
        )
        data_dir = write_tables(tmp_path / "data", **tables)
        original_apply = sinks.BatchedTable.apply
        pending_failures = {1: "after", 2: "before"}

        def failing_apply(table, rows, batch_id):
            failure_point = pending_failures.pop(batch_id, None)
            if failure_point != "before":
                original_apply(table, rows, batch_id)
            if failure_point:
                raise OSError("made-up failure")

        monkeypatch.setattr(sinks.BatchedTable, "apply", failing_apply)
        while pending_failures:
            with pytest.raises(StreamingQueryException, match="made-up failure"):
                job(spark, data_dir, files_per_batch=1, workspace=tmp_path / "work")
        pq.write_table(
            to_arrow_table(source_table, late_rows),
            f"{table_path(data_dir, source_table)}/late.parquet",
        )
        backdate_file(f"{table_path(data_dir, source_table)}/late.parquet")
        return job(spark, data_dir, files_per_batch=1, workspace=tmp_path / "work")

    return run_with_failures


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (streams.stream_user_eligibility, "interactions"),
        (streams.stream_daily_model_error, "book_reviews"),
        (streams.stream_weekly_top_books, "book_reviews"),
    ],
)
def test_stream_matches_batch_after_failures_and_late_rows(
    troubled_run, hostile, job, feed
):
    assert_matches_sql(troubled_run(job, feed), hostile, SQL_BY_JOB[job])


def test_ratings_and_unmapped_rows_are_stored_exactly_once(
    spark, troubled_run, hostile, tmp_path
):
    job = streams.stream_upsert_review_ratings
    assert_matches_sql(troubled_run(job, "book_reviews"), hostile, SQL_BY_JOB[job])
    unmapped_df = get_unmapped_reviews(spark, f"{tmp_path}/work/review_ratings").read()
    assert_same_rows(unmapped_df, run_sql(hostile, UNMAPPED_REVIEWS))


def test_refreshed_vectors_fit_all_ingested_ratings(troubled_run, hostile):
    refreshed = to_pandas(
        troubled_run(streams.stream_refresh_user_vectors, "interactions")
    )
    ratings = load_training_ratings(hostile)
    book_factors = load_factors(hostile, "book")
    rating_counts = (
        ratings[ratings.book_id.isin(book_factors.index)].groupby("user_id").size()
    )
    assert dict(zip(refreshed.user_id, refreshed.n_ratings)) == rating_counts.to_dict()
    expected = brute_force.solve_explicit_factors(ratings, book_factors, "user")
    pd.testing.assert_frame_equal(
        to_feature_matrix(refreshed, "user_id"), expected, rtol=0, atol=1e-10
    )


def test_eligible_users_are_stored_in_one_file_per_bucket(spark, tmp_path):
    rows = [
        (user, 1, 1, rating, 0) for user in range(200) for rating in [2] * 10 + [13]
    ]
    rows += [
        (None, 1, 1, 5, 0),
        (1, None, 1, 5, 0),
        (2, 1, 1, None, 0),
        (3, 1, 1, 0, 0),
    ] * 11 + [(200, 1, 1, 5, 0)] * 10
    users_df = streams.stream_user_eligibility(
        spark, write_tables(tmp_path, interactions=rows)
    )
    assert sorted(users_df.collect()) == [(user, 11, 1, 3.0) for user in range(200)]
    buckets = [Path(file).parent.name for file in users_df.inputFiles()]
    assert len(buckets) == len(set(buckets)) > 1


def test_table_without_key_hash_metadata_keeps_legacy_bucketing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "LAYERS_PER_TIER", 2)
    data_dir = write_tables(
        tmp_path / "data", interactions=[(user, 1, 1, 4, 0) for user in range(40)] * 11
    )
    with monkeypatch.context() as patch:
        patch.setattr(interactions, "SHUFFLE_HASH", "xxhash64")
        streams.stream_user_eligibility(spark, data_dir, workspace=tmp_path / "work")
    (commit_path,) = tmp_path.rglob("_commit.json")
    metadata = json.loads(commit_path.read_text())
    del metadata["definition"]["key_hash"]
    commit_path.write_text(json.dumps(metadata))
    commit_path.with_name("._commit.json.crc").unlink(missing_ok=True)

    late_rows = to_arrow_table("interactions", [(0, 2, 1, 4, 0), (1, 2, 1, 4, 0)])
    pq.write_table(late_rows, f"{table_path(data_dir, 'interactions')}/late.parquet")
    users_df = streams.stream_user_eligibility(
        spark, data_dir, workspace=tmp_path / "work"
    )
    assert sorted(users_df.select("user_id", "n_rated").collect()) == [
        (user, 11 + (user < 2)) for user in range(40)
    ]


def test_each_input_file_is_appended_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    target_path = str(tmp_path / "table")
    (input_dir / "monday").mkdir(parents=True)
    (input_dir / "monday" / "a 1+%.csv").write_text(
        f"{hostile_tables.HEADER}\r\n1,2,1,5,0\r\n\r\n1,2,1,5,0\r\n"
    )
    initial_rows = [("a 1+%.csv", 1, 2, 1, 5, 0)] * 2
    assert (
        sorted_rows(streams.watch(spark, str(input_dir), target_path)) == initial_rows
    )

    (input_dir / "b.csv").write_text(f"{hostile_tables.HEADER}\n3,4,x\n\t\n\x01")
    backdate_file(input_dir / "b.csv")
    late_rows = [("b.csv", 3, 4, None, None, None), *[("b.csv", *[None] * 5)] * 2]
    for _ in range(2):
        assert sorted_rows(streams.watch(spark, str(input_dir), target_path)) == [
            *initial_rows,
            *late_rows,
        ]


def test_batched_table_compacts_layers_and_ignores_replays(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "LAYERS_PER_TIER", 2)
    schema = "key int, age int, value string"
    table = sinks.BatchedTable(
        spark, str(tmp_path), schema, keys=["key"], order=["age"], n_buckets=1
    )
    assert table.read().isEmpty()
    batches = [
        [(1, 5, "a"), (2, None, "b")],
        [(1, 4, "stale"), (2, 0, "c")],
        [(3, 1, "d")],
        [],
        [(3, 1, "e")],
    ]
    for batch_id, rows in enumerate(batches):
        table.apply(spark.createDataFrame(rows, schema), batch_id)
    table.apply(spark.createDataFrame([(1, 9, "replayed")], schema), 4)
    assert sorted_rows(sinks.BatchedTable.open(spark, str(tmp_path)).read()) == [
        (1, 5, "a"),
        (2, 0, "c"),
        (3, 1, "e"),
    ]
    assert table.superseded() == sorted(map(str, tmp_path.iterdir()))[:4]


def test_small_batch_writes_only_affected_bucket_and_deletes_superseded_layers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "LAYERS_PER_TIER", 2)
    monkeypatch.setattr(sinks, "GRACE_BATCHES", 0)
    table = sinks.BatchedTable(
        spark, str(tmp_path), "id bigint, value int", keys=["id"], n_buckets=8
    )
    table.apply(spark.range(800).selectExpr("id", "0 AS value"), 0)
    for batch_id in range(1, 4):
        table.apply(spark.range(1).selectExpr("id", f"{batch_id} AS value"), batch_id)

    assert [
        len(list(layer.glob("rows/bucket=*"))) for layer in sorted(tmp_path.iterdir())
    ] == [8, 1]
    assert len(table.read(among=spark.range(1)).inputFiles()) == 1
    assert sorted_rows(table.read().groupBy("value").count()) == [(0, 799), (3, 1)]


def test_appended_rows_are_never_rewritten(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "LAYERS_PER_TIER", 2)
    table = sinks.BatchedTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(4):
        table.apply(spark.range(3), batch_id)
    assert [pq.read_table(layer / "rows").num_rows for layer in tmp_path.iterdir()] == [
        3
    ] * 4
    assert table.read().count() == 12 and table.superseded() == []
