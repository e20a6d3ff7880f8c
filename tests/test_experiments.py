"""Tests for the experiment pipeline, restarts, model comparisons and the CLI."""

from pathlib import Path

import pytest

from shelfwise import cli
from shelfwise.operators.model import FactorModel
from tests.hostile_tables import HEADER
from tests.support import (
    assert_same_rows,
    to_pandas,
)

MODEL_FOLDER = "model_rank10_reg0.01"
METRICS_FOLDER = "metrics_rank10_reg0.01"
METRICS = ("rmse", "precision_at_k", "mean_ap")


@pytest.fixture
def csv_source(tmp_path) -> Path:
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    lines = [
        f"{user},{(3 * user + n) % 40},1,{3 + (user + n) % 3},0"
        for user in range(40)
        for n in range(24)
    ]
    (source_dir / "log.csv").write_text("\n".join([HEADER, *lines]))
    return source_dir


def test_cli_runs_pipeline_end_to_end(spark, csv_source, tmp_path):
    work_dir = tmp_path / "work"
    dataset_dir = tmp_path / "work" / "80_percent"
    model_args = ["--rank", 3, "--reg", 0.1]
    for args in (
        ["ingest", csv_source, work_dir / "log"],
        ["downsample", work_dir / "log", work_dir, "--percent", 80],
        ["split", dataset_dir, "--seed", 3],
        ["train", dataset_dir, *model_args],
        [
            "evaluate",
            dataset_dir,
            *model_args,
            "--k",
            10,
            "--output",
            tmp_path / "exact",
        ],
        [
            "evaluate_with_index",
            dataset_dir,
            *model_args,
            "--k",
            10,
            "--effort",
            1,
            "--output",
            tmp_path / "indexed",
        ],
        ["export", dataset_dir, *model_args],
    ):
        cli.main([str(arg) for arg in args])
    exact_df, indexed_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("exact", "indexed")
    )
    assert exact_df.first().n_users > 0
    assert_same_rows(indexed_df, exact_df.select(*indexed_df.columns))
    exported_df = spark.read.parquet(
        f"{dataset_dir}/export_rank3_reg0.1/book_factors_rank3_reg0.1_80_percent"
    )
    assert_same_rows(
        exported_df,
        FactorModel.load(spark, f"{dataset_dir}/model_rank3_reg0.1").books,
        tolerance=0,
    )


def test_command_that_writes_output_requires_and_preserves_workspace(
    spark, tiny, tmp_path, capsys
):
    with pytest.raises(SystemExit):
        cli.main(["downsample_users", tiny])
    assert "--workspace" in capsys.readouterr().err
    cli.main(["downsample_users", tiny, "--workspace", str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/25_percent/sample").count() > 0
