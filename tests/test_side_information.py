"""Tests for held-out accuracy and data leakage in models trained on catalogue data and review text."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from shelfwise.operators.cold_start import ContentMapping, book_profiles
from shelfwise.operators.identity import rekey_by_numeric_id
from shelfwise.plans import cold_start, ingestion_sql, training
from shelfwise.plans.inputs import Inputs
from shelfwise.plans.inputs_sql import BOOK_MAP, RATINGS
from tests import hostile_tables
from tests.support import (
    assert_same_rows,
    to_feature_matrix,
    run_sql,
    load_factors,
    to_pandas,
    write_tables,
)

CATALOGUED_BOOKS = f"""
WITH {BOOK_MAP}
SELECT id AS book_id, id NOT IN (SELECT id FROM book_factors) AS is_cold
FROM book_details JOIN book_map ON external_id = book_id"""

SCORABLE_HELDOUT = f"""
WITH {RATINGS}
SELECT user_id, book_id, rating FROM heldout_ratings
WHERE user_id IN (SELECT user_id FROM ratings) AND book_id IN (SELECT book_id FROM ratings)"""

REVIEWS_WITH_TEXT = rf"""
SELECT review_id, CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS given_rating
FROM ({ingestion_sql.LATEST_REVIEWS}) WHERE regexp_matches(review_text, '[^ \t\r\n]')"""


def root_mean_square(errors: pd.Series) -> float:
    return float(np.sqrt(np.square(errors).mean()))


def write_reviews_table(output_dir, reviews: list[tuple[int | None, str]]) -> str:
    # The review texts are synthetic test data.
    now = datetime(2025, 1, 6)
    rows = [
        (review_id, "u", "b", rating, text, now, now)
        for review_id, (rating, text) in enumerate(reviews)
    ]
    return write_tables(output_dir, book_reviews=rows)


def test_predicted_book_factors_outperform_mean_baseline(spark, small):
    predictions = to_pandas(cold_start.cold_start_learned_factors(spark, small))
    predicted = to_feature_matrix(predictions[~predictions.is_cold], "book_id")
    stored = load_factors(small, "book").loc[predicted.index]
    assert (
        np.square(predicted - stored).to_numpy().sum()
        <= 0.5 * np.square(stored - stored.mean()).to_numpy().sum()
    )


def test_book_factors_do_not_leak_into_own_prediction(spark, hostile, tmp_path):
    before = to_feature_matrix(
        to_pandas(cold_start.cold_start_learned_factors(spark, hostile)), "book_id"
    )
    tables = hostile_tables.build_tables()
    book_id = next(key for key, _ in tables["book_factors"] if key in before.index)
    tables["book_factors"] = [
        (key, [99.0] * 10 if key == book_id else vector)
        for key, vector in tables["book_factors"]
    ]
    after_df = cold_start.cold_start_learned_factors(
        spark, write_tables(tmp_path, **tables)
    )
    max_abs_diff = (
        (to_feature_matrix(to_pandas(after_df), "book_id") - before).abs().max(axis=1)
    )
    assert max_abs_diff.loc[book_id] < 1e-9 < max_abs_diff.median()


def test_saved_content_mapping_reproduces_cold_start_predictions(spark, tiny, tmp_path):
    cold_df = cold_start.cold_start_learned_factors(
        spark, tiny, workspace=tmp_path
    ).where("is_cold")
    inputs = Inputs(spark, tiny)
    details_df = rekey_by_numeric_id(inputs.table("book_details"), inputs.book_map)
    new_books_df = details_df.join(inputs.genre_votes, "book_id", "left").join(
        cold_df.select("book_id"), "book_id"
    )
    predicted_df = ContentMapping.load(spark, f"{tmp_path}/content_mapping").predict(
        book_profiles(new_books_df)
    )
    assert_same_rows(
        predicted_df.select("book_id", "features"),
        cold_df.select("book_id", "features"),
    )


def test_withheld_book_scores_outperform_mean_baseline(spark, small):
    scores = to_pandas(cold_start.cold_start_simulation(spark, small))
    withheld = scores[scores.withheld]
    assert scores.groupby("book_id").withheld.nunique().max() == 1
    assert withheld.book_id.nunique() / scores.book_id.nunique() == pytest.approx(
        0.1, abs=0.03
    )
    for score_col in ("full_score", "cold_score"):
        assert (
            root_mean_square(withheld[score_col] - withheld.rating)
            < withheld.rating.std()
        )


def test_withheld_book_ratings_do_not_leak_into_cold_start_model(
    spark, hostile, tmp_path
):
    before_df = cold_start.cold_start_simulation(spark, hostile)
    assert_same_rows(
        before_df.select("user_id", "book_id", "rating"),
        run_sql(hostile, SCORABLE_HELDOUT),
    )

    withheld_books = {row.book_id for row in before_df.where("withheld").collect()}
    tables = hostile_tables.build_tables()
    tables["interactions"] += [
        (hostile_tables.HOT_USER, book, 1, 1, 0) for book in withheld_books
    ] * 20
    after_df = cold_start.cold_start_simulation(spark, write_tables(tmp_path, **tables))
    assert withheld_books
    assert_same_rows(
        after_df.drop("full_score"), before_df.drop("full_score"), tolerance=1e-3
    )


def test_ratings_inferred_from_reviews_outperform_mean_baseline(spark, small):
    rated = to_pandas(training.infer_ratings_from_reviews(spark, small)).dropna()
    assert (
        root_mean_square(rated.predicted_rating - rated.given_rating)
        <= 0.7 * rated.given_rating.std()
    )


def test_every_review_with_text_gets_a_rating_in_range(spark, hostile):
    predicted_df = training.infer_ratings_from_reviews(spark, hostile)
    assert_same_rows(
        predicted_df.drop("predicted_rating"), run_sql(hostile, REVIEWS_WITH_TEXT)
    )
    assert to_pandas(predicted_df).predicted_rating.between(1, 5).all()


def test_review_prediction_ignores_own_rating_and_is_case_insensitive(spark, tmp_path):
    training_reviews = [
        (5 if n % 2 else 1, f"{'große' if n % 2 else 'velo'} word{n}")
        for n in range(60)
    ]
    predictions = []
    for name, review in (
        ("first", (5, "große tarsi")),
        ("second", (1, "GROSSE Tarsi")),
    ):
        result_df = training.infer_ratings_from_reviews(
            spark, write_reviews_table(tmp_path / name, [review, *training_reviews])
        )
        predictions.append(result_df.where("review_id = 0").first().predicted_rating)
    assert predictions[0] == pytest.approx(predictions[1], abs=1e-6)
    assert predictions[0] > 4


def test_long_reviews_are_not_truncated(spark, tmp_path):
    training_reviews = [
        (5 if n % 2 else 1, f"{'tarsi' if n % 2 else 'velo'} word{n}")
        for n in range(60)
    ]
    long_reviews = [(None, "... " * 20_000 + word) for word in ("tarsi", "velo")]
    result_df = training.infer_ratings_from_reviews(
        spark, write_reviews_table(tmp_path, long_reviews + training_reviews)
    )
    positive, negative = result_df.orderBy("review_id").take(2)
    assert positive.predicted_rating > 4 and negative.predicted_rating < 2


@pytest.mark.parametrize(
    "reviews", [[(0, "velo"), (None, "tarsi"), (9, "nüma")], [(5, "velo")]]
)
def test_predicts_neutral_rating_without_training_data(spark, tmp_path, reviews):
    result_df = training.infer_ratings_from_reviews(
        spark, write_reviews_table(tmp_path, reviews)
    )
    assert [row.predicted_rating for row in result_df.collect()] == [3.0] * len(reviews)


def test_learns_from_large_vocabulary_of_rare_words(spark, tmp_path):
    rng = np.random.default_rng(0)
    reviews = [
        (
            1 + 4 * sentiment,
            " ".join(
                f"word{2 * word + sentiment}" for word in rng.integers(3000, size=4)
            ),
        )
        for sentiment in [0, 1] * 6000
    ]
    rated = to_pandas(
        training.infer_ratings_from_reviews(
            spark, write_reviews_table(tmp_path, reviews)
        )
    )
    assert (
        root_mean_square(rated.predicted_rating - rated.given_rating)
        < 0.4 * rated.given_rating.std()
    )
