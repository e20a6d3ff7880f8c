"""Reference queries for the jobs whose results can be expressed in SQL."""

from shelfwise.plans import (
    auditing,
    auditing_sql,
    cold_start,
    cold_start_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    ingestion,
    ingestion_sql,
    preparation,
    preparation_sql,
    recommendation,
    recommendation_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)

SQL_BY_JOB = {
    ingestion.convert_id_maps: ingestion_sql.TYPED_ID_MAPS,
    ingestion.ingest_genre_documents: ingestion_sql.LATEST_GENRE_VOTES,
    ingestion.ingest_interactions_csv: ingestion_sql.INGESTED_INTERACTIONS,
    ingestion.link_latest_reviews: ingestion_sql.LATEST_REVIEWS,
    ingestion.merge_interaction_delivery: ingestion_sql.MERGED_INTERACTIONS,
    ingestion.validate_interaction_lines: ingestion_sql.QUARANTINED_LINES,
    auditing.audit_heldout_leakage: auditing_sql.HELDOUT_LEAKAGE,
    auditing.audit_id_coverage: auditing_sql.UNCOVERED_IDS,
    auditing.book_rating_stats: auditing_sql.BOOK_RATING_STATS,
    auditing.profile_interaction_log: auditing_sql.INTERACTIONS_PROFILE,
    auditing.user_activity: auditing_sql.USER_ACTIVITY,
    preparation.alternate_history_halves: preparation_sql.HISTORY_HOLDOUT_SPLIT,
    preparation.drop_unseen_books: preparation_sql.HELDOUT_OF_SEEN_BOOKS,
    preparation.encode_dense_ids: preparation_sql.ENCODED_RATINGS,
    preparation.implicit_strength: preparation_sql.IMPLICIT_STRENGTHS,
    preparation.write_genre_subsets: preparation_sql.GENRE_SUBSET_SIZES,
    training.export_model_factors: training_sql.EXPORTED_FACTORS,
    recommendation.publish_recommendations: recommendation_sql.PUBLISHED_RECOMMENDATIONS,
    recommendation.recommend_readers_for_books: recommendation_sql.TOP_READERS,
    recommendation.recommend_top_books: recommendation_sql.TOP_BOOKS,
    recommendation.recommend_unseen_books: recommendation_sql.TOP_UNSEEN_BOOKS,
    recommendation.rerank_unread_shelf: recommendation_sql.TOP_UNREAD_BOOKS,
    recommendation.score_heldout_pairs: recommendation_sql.HELDOUT_SCORES,
    evaluation.bias_baseline: evaluation_sql.BIAS_BASELINE_ERRORS,
    evaluation.evaluate_model_exact: evaluation_sql.VALIDATION_METRICS,
    evaluation.evaluate_unseen_lists: evaluation_sql.UNSEEN_RANKING_METRICS,
    evaluation.evaluate_val_and_test: evaluation_sql.METRICS_PER_PANEL,
    evaluation.per_user_ranking_metrics: evaluation_sql.METRICS_PER_USER,
    evaluation.popularity_baseline: evaluation_sql.POPULARITY_BASELINE_METRICS,
    evaluation.ranking_report: evaluation_sql.METRICS_PER_K,
    evaluation.rating_error_by_genre: evaluation_sql.ERROR_PER_GENRE,
    evaluation.rating_error_by_history_size: evaluation_sql.ERROR_PER_HISTORY_BUCKET,
    evaluation.recommendation_and_truth_lists: evaluation_sql.PREDICTED_AND_RELEVANT,
    evaluation.recommendation_exposure: evaluation_sql.BOOK_EXPOSURE,
    cold_start.cold_start_genre_factors: cold_start_sql.GENRE_CENTROID_VECTORS,
    exploration.book_neighbours_exact: exploration_sql.NEAREST_BOOKS,
    exploration.dominant_genre: exploration_sql.DOMINANT_GENRES,
    exploration.label_book_factors: exploration_sql.LABELLED_FACTORS,
    exploration.neighbour_genre_mix: exploration_sql.NEIGHBOUR_GENRES,
    exploration.user_favourite_genre: exploration_sql.FAVOURITE_GENRES,
    streams.stream_daily_model_error: streams_sql.DAILY_MODEL_ERROR,
    streams.stream_ingest_interactions: streams_sql.STREAMED_INTERACTIONS,
    streams.stream_upsert_review_ratings: streams_sql.CURRENT_REVIEW_RATINGS,
    streams.stream_user_eligibility: streams_sql.ELIGIBLE_USERS,
    streams.stream_weekly_top_books: streams_sql.WEEKLY_TOP_BOOKS,
}
