"""DuckDB reference queries for the ``preparation`` jobs."""

from shelfwise.plans.inputs_sql import GENRE_LABELS, RATINGS

HISTORY_HOLDOUT_SPLIT = f"""
WITH {RATINGS}
SELECT *, history_no % 2 = 1 AS held_out
FROM (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY book_id, rating) AS history_no,
           book_id, rating
    FROM ratings QUALIFY count(*) OVER (PARTITION BY user_id) > 10
)"""

HELDOUT_OF_SEEN_BOOKS = f"""
WITH {RATINGS}
SELECT * FROM heldout_ratings WHERE book_id IN (SELECT book_id FROM ratings)"""

ENCODED_RATINGS = f"""
WITH {RATINGS}
SELECT user_id, book_id, dense_rank() OVER (ORDER BY user_id) AS user_index,
       dense_rank() OVER (ORDER BY book_id) AS book_index, rating
FROM ratings"""

IMPLICIT_STRENGTHS = """
SELECT user_id, book_id, count(*) FILTER (is_read = 1) > 0 AS was_read,
       count(*) FILTER (is_reviewed = 1) > 0 AS was_reviewed,
       (1 + was_read::INT + was_reviewed::INT)::DOUBLE AS strength
FROM interactions WHERE user_id IS NOT NULL AND book_id IS NOT NULL GROUP BY user_id, book_id"""

GENRE_SUBSET_SIZES = f"""
WITH {GENRE_LABELS}
SELECT coalesce(genre, 'unknown') AS genre, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT book_id) AS n_books, count(*) FILTER (rating > 0) AS n_rated
FROM interactions LEFT JOIN genre_labels USING (book_id) GROUP BY 1"""
