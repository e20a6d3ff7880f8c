"""DuckDB SQL reference queries for the ``cold_start`` jobs that do not fit a model."""

from shelfwise.plans.inputs_sql import GENRE_LABELS

GENRE_CENTROID_VECTORS = f"""
WITH {GENRE_LABELS},
elements AS (
    SELECT id AS book_id, generate_subscripts(features, 1) AS i, unnest(features)::DOUBLE AS value
    FROM book_factors
),
centres AS (SELECT genre, i, avg(value) AS value FROM voted_genres JOIN elements USING (book_id) GROUP BY ALL),
estimates AS (
    SELECT book_id, i, count(*)::INT AS n_genres, sum(votes * value) / sum(votes) AS value
    FROM voted_genres JOIN centres USING (genre)
    WHERE book_id NOT IN (SELECT id FROM book_factors) GROUP BY book_id, i
)
SELECT book_id, n_genres, list(value ORDER BY i) AS features FROM estimates GROUP BY book_id, n_genres"""
