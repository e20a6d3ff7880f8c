"""DuckDB reference queries for the output of the ``streams`` jobs once all input has been processed."""

from shelfwise.plans.ingestion_sql import PARSED_LINES
from shelfwise.plans.inputs_sql import MAPPED_REVIEWS, RATINGS, SCORE

STREAMED_INTERACTIONS = PARSED_LINES

ELIGIBLE_USERS = f"""
WITH {RATINGS}
SELECT user_id, count(*) AS n_rated, count(*) FILTER (rating >= 3) AS n_liked, avg(rating) AS mean_rating
FROM ratings GROUP BY user_id HAVING n_rated > 10"""

CURRENT_REVIEW_RATINGS = f"""
WITH {MAPPED_REVIEWS}
SELECT user_number AS user_id, book_number AS book_id,
       CASE WHEN rating BETWEEN 1 AND 5 THEN rating ELSE 0 END AS rating, review_id, updated_at
FROM linked_reviews WHERE user_number IS NOT NULL AND book_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_number, book_number ORDER BY updated_at DESC NULLS LAST, received_at DESC, review_id DESC
) = 1"""

DAILY_MODEL_ERROR = f"""
WITH {MAPPED_REVIEWS},
versions AS (
    SELECT DISTINCT review_id, user_id, book_id, rating, updated_at, user_number, book_number
    FROM linked_reviews WHERE rating BETWEEN 1 AND 5 AND updated_at IS NOT NULL
),
scored AS (
    SELECT updated_at::DATE AS review_date, {SCORE} - rating AS error
    FROM versions LEFT JOIN user_factors u ON u.id = user_number LEFT JOIN book_factors b ON b.id = book_number
)
SELECT review_date, count(*) AS n_ratings, count(error) AS n_scored, sqrt(avg(error * error)) AS rmse
FROM scored GROUP BY review_date"""

WEEKLY_TOP_BOOKS = """
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY n_users DESC, book_id)::INT AS rank,
       book_id, n_users
FROM (
    SELECT date_trunc('week', updated_at)::DATE AS week_start, book_id, count(DISTINCT user_id) AS n_users
    FROM book_reviews
    WHERE rating BETWEEN 3 AND 5 AND user_id IS NOT NULL AND book_id IS NOT NULL AND updated_at IS NOT NULL
    GROUP BY week_start, book_id
)
QUALIFY rank <= 10"""
