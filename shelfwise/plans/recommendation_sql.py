"""Brute-force DuckDB reference queries for the ``recommendation`` jobs."""

from shelfwise.plans.inputs_sql import BOOK_MAP, SCORE, SCORED_HELDOUT, TOP_500

HELDOUT_SCORES = f"WITH {SCORED_HELDOUT} SELECT * FROM scored WHERE score IS NOT NULL"

TOP_BOOKS = f"""
WITH {TOP_500}
SELECT user_id, rank, book_id, score FROM top_500
WHERE user_id IN (SELECT user_id FROM heldout_ratings WHERE panel = 'val')"""

TOP_UNSEEN_BOOKS = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id)::INT AS rank,
       book_id, score
FROM (SELECT u.id AS user_id, b.id AS book_id, {SCORE} AS score FROM user_factors u, book_factors b)
ANTI JOIN interactions USING (user_id, book_id)
QUALIFY rank <= 10"""

TOP_UNREAD_BOOKS = f"""
WITH unread AS (
    SELECT user_id, book_id FROM interactions WHERE is_read = 0
    EXCEPT SELECT user_id, book_id FROM interactions WHERE is_read = 1
),
scored AS (
    SELECT user_id, book_id, {SCORE} AS score
    FROM unread JOIN user_factors u ON u.id = user_id JOIN book_factors b ON b.id = book_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id)::INT AS rank,
       book_id, score
FROM scored WHERE score >= 3 QUALIFY rank <= 10"""

TOP_READERS = f"""
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY score DESC, user_id)::INT AS rank,
       user_id, score
FROM (SELECT u.id AS user_id, b.id AS book_id, {SCORE} AS score FROM user_factors u, book_factors b)
QUALIFY rank <= 10"""

PUBLISHED_RECOMMENDATIONS = f"""
WITH {BOOK_MAP},
best AS (
    SELECT um.user_id, bm.external_id AS book_id, {SCORE} AS score,
           row_number() OVER (PARTITION BY u.id ORDER BY score DESC, b.id)::INT AS rank
    FROM user_factors u JOIN user_id_map um ON um.user_id_csv = u.id,
         book_factors b JOIN book_map bm ON bm.id = b.id
    QUALIFY rank <= 10
)
SELECT user_id, rank, book_id, title, score FROM best LEFT JOIN book_details USING (book_id)"""
