"""Model tuning, comparison and promotion reports match results computed from the saved models."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from shelfwise.plans import ingestion_sql, promotion
from tests import brute_force
from tests.support import (
    to_feature_matrix,
    sql_to_pandas,
    get_outputs_written_by,
    load_factors,
    to_pandas,
)

METRICS = ("rmse", "precision_at_k", "mean_ap")


def load_saved_factors(path: str) -> list[pd.DataFrame]:
    return [
        to_feature_matrix(pq.read_table(f"{path}/{side}").to_pandas())
        for side in ("users", "books")
    ]


def filter_scorable_rows(
    ratings: pd.DataFrame, user_factors: pd.DataFrame, book_factors: pd.DataFrame
) -> pd.DataFrame:
    return ratings[
        ratings.user_id.isin(user_factors.index)
        & ratings.book_id.isin(book_factors.index)
    ]


def load_validation_ratings(data_dir: str) -> pd.DataFrame:
    return sql_to_pandas(
        data_dir, "FROM heldout_ratings WHERE panel = 'val' AND book_id NOTNULL"
    )


def test_refreshed_model_is_promoted_only_if_rmse_improves(spark, tiny, tmp_path):
    report = {
        row.model: row
        for row in promotion.refresh_and_promote_model(
            spark, tiny, workspace=tmp_path
        ).collect()
    }
    ratings_sql = f"FROM ({ingestion_sql.MERGED_INTERACTIONS}) WHERE rating > 0 AND user_id NOTNULL AND book_id NOTNULL"
    ratings = sql_to_pandas(tiny, ratings_sql)
    stored = [load_factors(tiny, side) for side in ("user", "book")]
    new_user_factors = brute_force.solve_explicit_factors(
        ratings[~ratings.user_id.isin(stored[0].index)], stored[1], "user"
    )
    warm_start = pd.concat([stored[0], new_user_factors])
    models = {
        "stored": stored,
        "refreshed": brute_force.run_als(
            ratings[ratings.user_id.isin(warm_start.index)], warm_start
        ),
    }

    validation = load_validation_ratings(tiny)
    common_ratings = filter_scorable_rows(
        filter_scorable_rows(validation, *models["stored"]), *models["refreshed"]
    )
    rmse_by_model = {
        name: brute_force.rating_rmse(common_ratings, *model)
        for name, model in models.items()
    }
    best_model = min(rmse_by_model, key=rmse_by_model.get)
    for name, (users, books) in models.items():
        counts = (
            len(users),
            len(books),
            len(filter_scorable_rows(validation, users, books)),
            len(common_ratings),
        )
        assert report[name][1:] == (
            *counts,
            pytest.approx(rmse_by_model[name]),
            name == best_model,
        )
    for published, expected in zip(
        load_saved_factors(f"{tmp_path}/refresh/current_model"), models[best_model]
    ):
        pd.testing.assert_frame_equal(published, expected, atol=1e-7)

    rerun_outputs = get_outputs_written_by(
        lambda: promotion.refresh_and_promote_model(spark, tiny, workspace=tmp_path),
        tmp_path,
    )
    assert rerun_outputs == {"comparison", "current_model"}


def test_stored_model_remains_current_without_validation_data(spark, empty):
    report = to_pandas(promotion.refresh_and_promote_model(spark, empty))
    assert (
        report[report.is_current].model.tolist() == ["stored"]
        and report.rmse.isna().all()
    )
