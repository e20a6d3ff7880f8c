"""DuckDB SQL common table expressions for the shared views in ``inputs``."""

from shelfwise.functions.genres import GENRES

RATINGS = """
ratings AS (
    SELECT user_id, book_id, rating FROM interactions
    WHERE rating > 0 AND user_id IS NOT NULL AND book_id IS NOT NULL
)"""

BOOK_MAP = """
typed_book_map AS (
    SELECT book_id AS external_id,
           CASE WHEN regexp_full_match(book_id_csv, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(book_id_csv AS BIGINT) END AS id
    FROM book_id_map
),
book_map AS (SELECT * FROM typed_book_map WHERE id IS NOT NULL)"""

_ONE_ROW_PER_GENRE = " UNION ALL ".join(
    f"SELECT book_id AS external_id, '{genre}' AS genre, genres.{genre} AS votes FROM book_genres"
    for genre in GENRES
)

GENRE_LABELS = f"""{BOOK_MAP},
genre_counts AS ({_ONE_ROW_PER_GENRE}),
top_genres AS (
    SELECT external_id,
           CASE WHEN count(votes) = 0 THEN 'none'
                ELSE first(genre ORDER BY coalesce(votes, 0) DESC, genre) END AS genre,
           CASE WHEN count(votes) > 0 THEN max(coalesce(votes, 0)) END AS votes
    FROM genre_counts GROUP BY external_id
),
genre_labels AS (SELECT id AS book_id, genre FROM top_genres JOIN book_map USING (external_id)),
voted_genres AS (
    SELECT id AS book_id, genre, votes FROM genre_counts JOIN book_map USING (external_id) WHERE votes > 0
)"""

# Predicted score: the dot product of user vector u and book vector b.
SCORE = "list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[])"

SCORED_HELDOUT = f"""
scored AS (
    SELECT h.*, {SCORE} AS score
    FROM heldout_ratings h
    LEFT JOIN user_factors u ON u.id = h.user_id
    LEFT JOIN book_factors b ON b.id = h.book_id
    WHERE h.book_id IS NOT NULL
)"""

TOP_500 = f"""
top_500 AS (
    SELECT u.id AS user_id, b.id AS book_id, {SCORE} AS score,
           row_number() OVER (PARTITION BY u.id ORDER BY score DESC, b.id)::INT AS rank
    FROM user_factors u, book_factors b
    WHERE u.id IN (SELECT user_id FROM heldout_ratings)
    QUALIFY rank <= 500
)"""

MAPPED_REVIEWS = f"""{BOOK_MAP},
linked_reviews AS (
    SELECT r.*, um.user_id_csv AS user_number, bm.id AS book_number
    FROM book_reviews r
    LEFT JOIN user_id_map um ON um.user_id = r.user_id
    LEFT JOIN book_map bm ON bm.external_id = r.book_id
)"""
