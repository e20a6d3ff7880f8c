"""Brute-force DuckDB SQL reference queries for the ``exploration`` jobs."""

from shelfwise.plans.inputs_sql import GENRE_LABELS

DOMINANT_GENRES = (
    f"WITH {GENRE_LABELS} SELECT external_id AS book_id, genre, votes FROM top_genres"
)

_FEATURE_COLUMNS = ", ".join(f"features[{i + 1}] AS f{i}" for i in range(10))

LABELLED_FACTORS = f"""
WITH {GENRE_LABELS}
SELECT book_id, genre, {_FEATURE_COLUMNS} FROM book_factors JOIN genre_labels ON book_id = id"""

FAVOURITE_GENRES = f"""
WITH {GENRE_LABELS},
likes AS (
    SELECT user_id, genre, count(DISTINCT book_id) AS n
    FROM interactions JOIN genre_labels USING (book_id)
    WHERE user_id IS NOT NULL AND rating >= 3 AND genre <> 'none' GROUP BY user_id, genre
)
SELECT user_id, first(genre ORDER BY n DESC, genre) AS genre, sum(n)::BIGINT AS n_liked, max(n) / sum(n) AS share
FROM likes GROUP BY user_id"""

# Requires a ``books`` CTE with columns (id, features).
_KNN_GRAPH = """
graph AS (
    SELECT a.id AS book_id, b.id AS neighbour_id,
           list_distance(a.features::DOUBLE[], b.features::DOUBLE[]) AS distance,
           row_number() OVER (PARTITION BY a.id ORDER BY distance, b.id)::INT AS rank
    FROM books a JOIN books b ON a.id <> b.id QUALIFY rank <= 15
)"""

NEAREST_BOOKS = f"""
WITH books AS (FROM book_factors), {_KNN_GRAPH}
SELECT book_id, rank, neighbour_id, distance FROM graph"""

NEIGHBOUR_GENRES = f"""
WITH {GENRE_LABELS},
books AS (SELECT id, features, genre FROM book_factors JOIN genre_labels ON book_id = id), {_KNN_GRAPH}
SELECT a.genre, b.genre AS neighbour_genre, count(*) AS n_pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY a.genre) AS share
FROM graph JOIN books a ON a.id = book_id JOIN books b ON b.id = neighbour_id GROUP BY a.genre, b.genre"""
