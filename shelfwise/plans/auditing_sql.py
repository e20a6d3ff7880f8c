"""DuckDB SQL reference queries for the ``auditing`` jobs."""

from shelfwise.plans.inputs_sql import GENRE_LABELS, RATINGS

INTERACTIONS_PROFILE = """
WITH pairs AS (
    SELECT count(*) AS copies FROM interactions
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL GROUP BY user_id, book_id
)
SELECT *, n_pairs / nullif(n_users::DOUBLE * n_books, 0) AS density
FROM (
    SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT book_id) AS n_books,
           (SELECT count(*) FROM pairs) AS n_pairs,
           (SELECT count(*) FROM pairs WHERE copies > 1) AS n_repeated_pairs,
           count(*) FILTER (user_id IS NULL OR book_id IS NULL) AS n_null_ids,
           count(*) FILTER (rating > 0) AS n_rated,
           count(*) FILTER (rating IS NULL OR rating NOT BETWEEN 0 AND 5) AS n_bad_ratings,
           count(*) FILTER ((is_read IN (0, 1) AND is_reviewed IN (0, 1)) IS NOT TRUE) AS n_bad_flags
    FROM interactions
)"""

USER_ACTIVITY = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT book_id) AS n_books,
       count(book_id) FILTER (is_read = 1) AS n_read,
       count(book_id) FILTER (is_reviewed = 1) AS n_reviewed,
       count(book_id) FILTER (rating > 0) AS n_rated,
       avg(rating) FILTER (rating > 0 AND book_id IS NOT NULL) AS mean_rating,
       n_rated > 10 AS eligible
FROM interactions WHERE user_id IS NOT NULL GROUP BY user_id"""

BOOK_RATING_STATS = """
SELECT *, rank() OVER (ORDER BY n_raters DESC) AS popularity_rank
FROM (
    SELECT book_id, count(DISTINCT user_id) AS n_users,
           count(DISTINCT user_id) FILTER (is_read = 1) AS n_readers,
           count(DISTINCT user_id) FILTER (rating > 0) AS n_raters,
           count(*) FILTER (rating > 0) AS n_ratings,
           avg(rating) FILTER (rating > 0) AS mean_rating
    FROM interactions WHERE user_id IS NOT NULL AND book_id IS NOT NULL GROUP BY book_id
)"""

UNCOVERED_IDS = f"""
WITH {GENRE_LABELS}
SELECT * FROM (
    SELECT 'user' AS side, user_id AS id, count(*) AS n_rows,
           user_id IN (SELECT user_id_csv FROM user_id_map) AS has_external_id,
           user_id IN (SELECT f.id FROM user_factors f) AS has_vector,
           NULL::BOOLEAN AS has_genre_record
    FROM interactions WHERE user_id IS NOT NULL GROUP BY user_id
    UNION ALL
    SELECT 'book', book_id, count(*), book_id IN (SELECT id FROM book_map),
           book_id IN (SELECT id FROM book_factors), book_id IN (SELECT book_id FROM genre_labels)
    FROM interactions WHERE book_id IS NOT NULL GROUP BY book_id
)
WHERE NOT has_external_id OR NOT has_vector OR NOT has_genre_record"""

HELDOUT_LEAKAGE = f"""
WITH {RATINGS},
heldout AS (SELECT * FROM heldout_ratings WHERE book_id IS NOT NULL),
marked AS (
    SELECT *, EXISTS (FROM ratings r WHERE r.user_id = h.user_id AND r.book_id = h.book_id) AS leaked,
           user_id NOT IN (SELECT user_id FROM ratings) AS cold_user,
           book_id NOT IN (SELECT book_id FROM ratings) AS cold_book,
           EXISTS (FROM heldout other WHERE other.user_id = h.user_id AND other.panel <> h.panel) AS shared
    FROM heldout h
)
SELECT panel, count(*) AS n_rows, count(*) FILTER (leaked) AS n_leaked,
       count(*) FILTER (cold_user) AS n_cold_user, count(*) FILTER (cold_book) AS n_cold_book,
       count(DISTINCT user_id) AS n_users, count(DISTINCT user_id) FILTER (shared) AS n_shared_users
FROM marked GROUP BY panel"""

# The exact counts that the sketches estimate.
GENRE_AUDIENCE = f"""
WITH {GENRE_LABELS},
pairs AS (SELECT DISTINCT user_id, book_id FROM interactions WHERE user_id IS NOT NULL AND book_id IS NOT NULL)
SELECT genre, count(DISTINCT user_id) AS n_users, count(*) AS n_pairs
FROM (SELECT user_id, genre FROM pairs JOIN voted_genres USING (book_id) UNION ALL SELECT user_id, 'all' FROM pairs)
GROUP BY genre"""
