"""Tests that shuffle files are cleaned up as soon as a step's result is materialized."""

import time
from pathlib import Path

from shelfwise.sources.scratch import materialize, releasing_shuffles

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_materialize_removes_shuffle_files(spark):
    existing_files = list_shuffle_files(spark)
    materialized_df = materialize(spark.range(1000).repartition(3, "id"), "numbers")
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files(spark) - existing_files
    assert materialized_df.count() == 1000


def test_cleanup_config_is_restored_when_last_overlapping_context_exits(spark):
    first = releasing_shuffles(spark)
    second = releasing_shuffles(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
