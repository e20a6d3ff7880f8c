"""Refresh the model from a new delivery and promote it only if it outperforms the stored model.

Writes ``merged_interactions``, ``refreshed_model``, ``comparison`` and ``current_model`` to the target directory.
Completed stages are preserved if a run is interrupted.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, struct, when

from shelfwise.defaults import REG
from shelfwise.operators import deliveries
from shelfwise.operators.evaluation import rmse
from shelfwise.operators.feedback import extract_ratings
from shelfwise.operators.model import FactorModel
from shelfwise.operators.training import continue_training, fold_in_users
from shelfwise.plans.inputs import Inputs
from shelfwise.plans.reports import create_summary_df
from shelfwise.sources import store
from shelfwise.sources.catalog import table_path
from shelfwise.sources.scratch import materialize
from shelfwise.sources.workspace import resolve_workspace

__all__ = ["refresh_and_promote_model"]

_COMPARISON_SCHEMA = (
    "model string, n_user_vectors bigint, n_book_vectors bigint, n_scored bigint, n_common bigint, rmse double, "
    "is_current boolean"
)


def refresh(
    spark: SparkSession,
    log: str,
    delivery: str,
    model: str,
    validation: str,
    target: str,
    *,
    reg: float = REG,
) -> DataFrame:
    """Upsert a delivery into a copy of the log, refresh the saved model, and publish the model with the lower RMSE.

    ``delivery`` is a table of CSV lines (file_name, line_no, raw_line). ``validation`` is a table of ratings; if it
    has a ``panel`` column, only 'val' rows are used. The models are evaluated on the rows that both can score, and
    a tie keeps the stored model. None of the four inputs is modified.
    """
    merged_path = f"{target}/merged_interactions"
    refreshed_path = f"{target}/refreshed_model"
    stored_model = FactorModel.load(spark, model)
    merged_version = _merge_interactions(spark, log, delivery, merged_path)

    settings = {
        "input": [merged_version.token, store.get_change_token(spark, model)],
        "reg": reg,
    }
    saved_version = store.get_current_version(spark, refreshed_path)
    if saved_version is None or not settings.items() <= saved_version.settings.items():
        ratings = extract_ratings(merged_version.table())
        new_user_factors = fold_in_users(stored_model, ratings, reg).select(
            "user_id", "features"
        )
        initial_factors = materialize(
            stored_model.users.select("id", "features").union(new_user_factors), "start"
        )
        continue_training(ratings, initial_factors, reg).save(
            refreshed_path, **settings
        )

    heldout = store.read(spark, validation)
    heldout = (
        heldout.filter(col("panel") == "val") if "panel" in heldout.columns else heldout
    )
    models = {
        "stored": stored_model,
        "refreshed": FactorModel.load(spark, refreshed_path),
    }
    rows = _compare_models(models, heldout.select("user_id", "book_id", "rating"))
    comparison = store.publish(
        create_summary_df(spark, rows, _COMPARISON_SCHEMA).coalesce(1),
        f"{target}/comparison",
    )
    best_name = next(row["model"] for row in rows if row["is_current"])
    models[best_name].save(f"{target}/current_model", promoted=best_name)
    return comparison


def refresh_and_promote_model(
    spark: SparkSession,
    data_dir: str,
    *,
    reg: float = REG,
    model_path: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Refresh the model with the delivered CSV lines and promote it if it outperforms the stored model."""
    workspace = resolve_workspace(spark, workspace)
    table_names = ("interactions", "interaction_lines", "heldout_ratings")
    log_path, delivery_path, heldout_path = (
        table_path(data_dir, name) for name in table_names
    )
    saved_model_path = Inputs(spark, data_dir, model_path).saved_model(workspace)
    return refresh(
        spark,
        log_path,
        delivery_path,
        saved_model_path,
        heldout_path,
        f"{workspace}/refresh",
        reg=reg,
    )


def _merge_interactions(
    spark: SparkSession, log: str, delivery: str, target: str
) -> store.Version:
    settings = {
        "input": [
            store.get_change_token(spark, log),
            store.get_change_token(spark, delivery),
        ]
    }
    if not store.is_up_to_date(spark, target, settings):
        validated = deliveries.validate_lines(store.read(spark, delivery))
        staged = store.StagedVersion(spark, target)
        merged = deliveries.upsert_into_log(
            store.read(spark, log), deliveries.accepted_rows(validated)
        )
        staged.write_all(rows=merged, quarantine=deliveries.rejected_lines(validated))
        staged.commit(settings)
    return store.require_current_version(spark, target)


def _compare_models(
    models: Mapping[str, FactorModel], heldout: DataFrame
) -> list[dict]:
    scored = heldout
    for name, model in models.items():
        scored = model.score(scored, name, keep_cold=True, hot=heldout)
    scored_by_both = col("stored").isNotNull() & col("refreshed").isNotNull()

    def build_metrics_struct(name: str):
        count_exprs = count(name).alias("n_scored"), count_if(scored_by_both).alias(
            "n_common"
        )
        return struct(
            *count_exprs, rmse(when(scored_by_both, col(name))).alias("rmse")
        ).alias(name)

    metrics = scored.agg(*map(build_metrics_struct, models)).first()
    best_name = (
        "refreshed"
        if metrics.stored.n_common and metrics.refreshed.rmse < metrics.stored.rmse
        else "stored"
    )
    return [
        {
            "model": name,
            "n_user_vectors": model.users.count(),
            "n_book_vectors": model.books.count(),
            **metrics[name].asDict(),
            "is_current": name == best_name,
        }
        for name, model in models.items()
    ]
