"""Output overwrites, scratch storage, and auxiliary tables of the ingestion jobs."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from shelfwise.plans import ingestion, ingestion_sql, preparation
from shelfwise.sources import files, scratch, store
from shelfwise.sources.catalog import read_table
from shelfwise.sources.files import ManagedDirectory
from shelfwise.sources.interaction_csv import (
    read_interaction_csv,
    write_interaction_lines,
)
from tests.support import assert_same_rows, run_sql, write_tables


def test_failed_write_leaves_previous_output_readable(spark, tmp_path):
    path = str(tmp_path)
    store.publish(spark.range(3), path)
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        store.publish(
            spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('made-up failure')) AS id"
            ),
            path,
        )
    assert store.read(spark, path).count() == 3
    store.publish(store.read(spark, path).union(spark.range(2)), path)
    assert store.read(spark, path).count() == 5


@pytest.mark.parametrize("partition_by", [(), ("half",)])
def test_publish_exposes_only_latest_version_and_retains_previous(
    spark, tmp_path, partition_by
):
    path = str(tmp_path / "numbers")
    for n_rows in (5, 3):
        store.publish(
            spark.range(n_rows).selectExpr("id", "id % 2 AS half"),
            path,
            partition_by=partition_by,
        )
    assert spark.read.parquet(path).count() == pq.read_table(path).num_rows == 3
    assert [
        pq.read_table(version_dir).num_rows
        for version_dir in store.superseded(spark, path)
    ] == [5]


@pytest.mark.parametrize("n_moves", [0, 1, 2])
def test_commit_interrupted_at_any_rename_leaves_old_or_new_output(
    spark, tmp_path, monkeypatch, n_moves
):
    path = str(tmp_path / "numbers")
    original_move = files.move
    allowed_moves = iter(range(n_moves))
    store.publish(spark.range(3), path)

    def failing_move(*args):
        if next(allowed_moves, None) is None:
            raise OSError("made-up failure")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(files, "move", failing_move)
        store.publish(spark.range(5), path)
    assert store.read(spark, path).count() == (3 if n_moves < 2 else 5)
    assert store.publish(spark.range(7), path).count() == 7


def test_publish_rejects_directory_with_unmanaged_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        store.publish(spark.range(1), str(tmp_path))


def test_managed_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedDirectory(spark, str(tmp_path))


def test_rolling_checkpoint_keeps_only_latest_table_in_checkpoint_dir(spark):
    checkpoint = scratch.RollingCheckpoint("rolling")
    df = checkpoint.replace(spark.range(4))
    df = checkpoint.replace(df.filter("id > 0"))
    assert df.count() == 3
    assert (
        len(
            list(
                Path(spark.conf.get("spark.checkpoint.dir")).glob(
                    "shelfwise-*/rolling-*"
                )
            )
        )
        == 1
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_split_csv_files_yield_same_rows(spark, hostile, tmp_path):
    write_interaction_lines(
        read_table(spark, hostile, "interaction_lines"),
        f"{tmp_path}/csv",
        lines_per_piece=100,
    )
    df = read_interaction_csv(spark, f"{tmp_path}/csv")
    assert len(df.inputFiles()) > 20
    assert_same_rows(df, run_sql(hostile, ingestion_sql.INGESTED_INTERACTIONS))


def test_every_validated_line_is_accepted_or_quarantined(spark, hostile, tmp_path):
    quarantine_df = ingestion.validate_interaction_lines(
        spark, hostile, workspace=tmp_path
    )
    version = store.require_current_version(spark, f"{tmp_path}/validated_delivery")
    accepted_df = version.table("accepted")
    line_keys_df = quarantine_df.select("file_name", "line_no").union(
        accepted_df.select("file_name", "line_no")
    )
    assert_same_rows(
        line_keys_df,
        run_sql(
            hostile,
            "SELECT file_name, line_no FROM interaction_lines WHERE line_no > 1",
        ),
    )
    totals = (
        version.table("counts_per_file")
        .groupBy()
        .sum("n_accepted", "n_rejected")
        .first()
    )
    assert totals == (accepted_df.count(), quarantine_df.count())


def test_delivery_merge_is_idempotent(spark, hostile, tmp_path):
    first_result = (
        ingestion.merge_interaction_delivery(spark, hostile, workspace=tmp_path)
        .drop("outcome")
        .toArrow()
    )
    second_result = ingestion.merge_interaction_delivery(
        spark, hostile, workspace=tmp_path
    )
    assert_same_rows(second_result.drop("outcome"), first_result)
    assert second_result.filter("outcome = 'inserted'").isEmpty()
    quarantine_df = store.require_current_version(
        spark, f"{tmp_path}/merged_interactions"
    ).table("quarantine")
    assert_same_rows(quarantine_df, run_sql(hostile, ingestion_sql.QUARANTINED_LINES))


def test_skipped_genre_lines_are_counted(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        '{"book_id": "a"}',
        "",
        '{"book_id": "a"',
        '{"genres": {}}',
        '{"book_id": "a", "genres": {"poetry": 1}}',
    ]
    data_dir = write_tables(tmp_path / "data", genre_lines=list(enumerate(lines)))
    assert (
        ingestion.ingest_genre_documents(spark, data_dir, workspace=tmp_path)
        .first()
        .poetry
        == 1
    )
    assert store.require_current_version(spark, f"{tmp_path}/genre_votes").settings == {
        "n_lines": 5,
        "n_skipped": 3,
    }


@pytest.mark.parametrize(
    "rows", [[("7", "a"), (" 007", "b")], [("7", "a"), ("x", "a")]]
)
def test_id_map_with_duplicates_is_rejected(spark, tmp_path, rows):
    with pytest.raises(ValueError, match="book id map is not one-to-one"):
        ingestion.convert_id_maps(
            spark, write_tables(tmp_path / "data", book_id_map=rows), workspace=tmp_path
        )
    assert store.get_current_version(spark, f"{tmp_path}/id_maps") is None


def test_genre_partitions_cover_all_interactions(spark, hostile, tmp_path):
    genres = [
        row.genre
        for row in preparation.write_genre_subsets(
            spark, hostile, workspace=tmp_path
        ).collect()
    ]
    subsets_df = spark.read.parquet(
        *(f"{tmp_path}/genre_subsets/genre={genre}" for genre in genres)
    )
    assert_same_rows(subsets_df, run_sql(hostile, "FROM interactions"))


def test_skipped_genre_lines_are_counted_when_none_are_valid(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", genre_lines=[(1, ""), (2, "{}")])
    assert ingestion.ingest_genre_documents(
        spark, data_dir, workspace=tmp_path
    ).isEmpty()
    assert store.require_current_version(spark, f"{tmp_path}/genre_votes").settings == {
        "n_lines": 2,
        "n_skipped": 2,
    }


def test_line_with_stray_quotes_yields_one_row_without_corrupting_next(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = ["header", '1,"2,1,4,0', "7,8,1,5,0", '1,2"",1,"4"x,0', '"', "7,8,1,5,0"]
    (tmp_path / "log.csv").write_text("\n".join(lines))
    rows = read_interaction_csv(spark, str(tmp_path)).collect()
    assert len(rows) == 5 and rows.count((7, 8, 1, 5, 0)) == 2


def test_csv_reader_skips_only_headers_and_empty_or_space_only_lines(spark, tmp_path):
    # The malformed lines are synthetic test data.
    (tmp_path / "a.csv").write_text(
        "header\n\t\n\x01\x02\n \t \n\n   \n7,8,1,5,0\nheader\n"
    )
    (tmp_path / "b.csv").write_text("\n7,8,1,5,0")
    assert Counter(read_interaction_csv(spark, str(tmp_path)).collect()) == {
        (None,) * 5: 4,
        (7, 8, 1, 5, 0): 2,
    }


def test_json_lines_with_trailing_content_are_skipped(spark, tmp_path):
    # The malformed lines are synthetic test data.
    suffixes = [
        '], "x": [1',
        '], "complete": true}',
        ', "complete": true}',
        ', {"book_id": "c"}',
        " x",
    ]
    lines = [
        ' {"book_id": "a", "genres": {"noir": 2}} ',
        *('{"book_id": "b"}' + suffix for suffix in suffixes),
    ]
    data_dir = write_tables(tmp_path / "data", genre_lines=list(enumerate(lines)))
    assert ingestion.ingest_genre_documents(
        spark, data_dir, genres=["noir"], workspace=tmp_path
    ).collect() == [("a", 2)]
    assert store.require_current_version(spark, f"{tmp_path}/genre_votes").settings[
        "n_skipped"
    ] == len(suffixes)
