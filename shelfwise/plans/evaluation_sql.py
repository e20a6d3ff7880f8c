"""Brute-force DuckDB SQL reference queries for the ``evaluation`` jobs."""

from shelfwise.plans.inputs_sql import (
    GENRE_LABELS,
    RATINGS,
    SCORE,
    SCORED_HELDOUT,
    TOP_500,
)

_RECOMMENDATIONS = f"{TOP_500}, lists AS (SELECT * FROM top_500 WHERE score >= 3)"

# Requires a ``lists`` CTE with columns (user_id, book_id, rank).
_HITS = """
relevant AS (
    SELECT DISTINCT panel, user_id, book_id FROM heldout_ratings WHERE rating >= 3 AND book_id IS NOT NULL
),
placed AS (
    SELECT panel, user_id, rank,
           row_number() OVER (PARTITION BY panel, user_id ORDER BY rank NULLS LAST) AS hits_so_far
    FROM relevant LEFT JOIN lists USING (user_id, book_id)
),
all_users AS (
    SELECT panel, user_id, count(*) AS n_relevant, count(rank)::INT AS n_hits, min(rank)::INT AS first_hit,
           count(rank) / 500 AS precision_at_k,
           coalesce(sum(hits_so_far / rank), 0) / count(*) AS average_precision
    FROM placed GROUP BY panel, user_id
),
known_users AS (SELECT * FROM all_users WHERE user_id IN (SELECT id FROM user_factors))"""

_MEAN_METRICS = "count(*) AS n_users, avg(precision_at_k) AS precision_at_k, avg(average_precision) AS mean_ap"
_RMSE = "sqrt(avg(pow(score - rating, 2)))"

VALIDATION_METRICS = f"""
WITH {SCORED_HELDOUT}, {_RECOMMENDATIONS}, {_HITS}
SELECT *
FROM (SELECT count(score) AS n_scored, {_RMSE} AS rmse FROM scored WHERE panel = 'val')
POSITIONAL JOIN (SELECT {_MEAN_METRICS} FROM known_users WHERE panel = 'val')"""

METRICS_PER_PANEL = f"""
WITH {SCORED_HELDOUT}, {_RECOMMENDATIONS}, {_HITS}
SELECT panel, n_scored, rmse, coalesce(n_users, 0) AS n_users, precision_at_k, mean_ap
FROM (SELECT panel, count(score) AS n_scored, {_RMSE} AS rmse FROM scored GROUP BY panel)
LEFT JOIN (SELECT panel, {_MEAN_METRICS} FROM known_users GROUP BY panel) USING (panel)"""

UNSEEN_RANKING_METRICS = f"""
WITH {RATINGS},
lists AS (
    SELECT user_id, book_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id) AS rank
    FROM (
        SELECT u.id AS user_id, b.id AS book_id, {SCORE} AS score FROM user_factors u, book_factors b
        WHERE u.id IN (SELECT user_id FROM heldout_ratings WHERE panel = 'val')
    )
    ANTI JOIN ratings USING (user_id, book_id)
    WHERE score >= 3 QUALIFY rank <= 500
), {_HITS}
SELECT {_MEAN_METRICS} FROM known_users WHERE panel = 'val'"""

METRICS_PER_K = f"""
WITH {_RECOMMENDATIONS}, {_HITS},
lengths (k) AS (VALUES (10), (100), (500)),
per_user AS (
    SELECT k, user_id, count(*) AS m, count(*) FILTER (rank <= k) AS n_hits,
           coalesce(sum(hits_so_far / rank) FILTER (rank <= k), 0) AS precisions,
           coalesce(sum(1 / log2(rank + 1)) FILTER (rank <= k), 0) AS gain
    FROM placed, lengths
    WHERE panel = 'val' AND user_id IN (SELECT id FROM user_factors) GROUP BY k, user_id
)
SELECT k, count(user_id) AS n_users, avg(n_hits / k) AS precision_at_k, avg(n_hits / m) AS recall_at_k,
       avg(precisions / least(k, m)) AS map_at_k,
       avg(gain / list_sum(list_transform(range(least(k, m)), lambda i: 1 / log2(i + 2)))) AS ndcg_at_k
FROM lengths LEFT JOIN per_user USING (k) GROUP BY k"""

METRICS_PER_USER = f"""
WITH {_RECOMMENDATIONS}, {_HITS}
SELECT user_id, n_relevant, (SELECT count(*) FROM lists WHERE lists.user_id = known_users.user_id)::INT AS n_listed,
       n_hits, first_hit, precision_at_k, average_precision
FROM known_users WHERE panel = 'val'"""

PREDICTED_AND_RELEVANT = f"""
WITH {_RECOMMENDATIONS},
predictions AS (
    SELECT user_id, list(book_id ORDER BY rank) AS predicted, list(score ORDER BY rank) AS scores
    FROM lists GROUP BY user_id
),
truth AS (
    SELECT user_id, list_sort(list(book_id)) AS relevant, list_sort(list(DISTINCT book_id)) AS relevant_distinct
    FROM heldout_ratings
    WHERE panel = 'val' AND rating >= 3 AND book_id IS NOT NULL AND user_id IN (SELECT id FROM user_factors)
    GROUP BY user_id
)
SELECT user_id, coalesce(predicted, []) AS predicted, coalesce(scores, []) AS scores, relevant, relevant_distinct
FROM truth LEFT JOIN predictions USING (user_id)"""

BOOK_EXPOSURE = f"""
WITH {RATINGS}, {_RECOMMENDATIONS},
shown AS (SELECT * FROM lists WHERE user_id IN (SELECT user_id FROM heldout_ratings WHERE panel = 'val'))
SELECT id AS book_id, count(rank) AS n_lists, min(rank) AS best_rank,
       (SELECT count(*) FROM ratings WHERE ratings.book_id = id) AS n_ratings
FROM book_factors LEFT JOIN shown ON shown.book_id = id GROUP BY id"""

ERROR_PER_HISTORY_BUCKET = f"""
WITH {RATINGS}, {SCORED_HELDOUT},
histories AS (SELECT user_id, count(*) AS size FROM ratings GROUP BY user_id)
SELECT CASE WHEN size > 200 THEN '201+' WHEN size > 50 THEN '51-200' WHEN size > 10 THEN '11-50'
            ELSE '0-10' END AS band,
       count(DISTINCT user_id) AS n_users, count(*) AS n_rows, count(score) AS n_scored,
       {_RMSE} AS rmse, avg(abs(score - rating)) AS mae
FROM scored LEFT JOIN histories USING (user_id) WHERE panel = 'val' GROUP BY band"""

ERROR_PER_GENRE = f"""
WITH {GENRE_LABELS}, {SCORED_HELDOUT}
SELECT coalesce(genre, 'unknown') AS genre, count(*) AS n_scored, avg(rating) AS mean_rating,
       avg(score) AS mean_score, {_RMSE} AS rmse
FROM scored LEFT JOIN genre_labels USING (book_id) WHERE panel = 'val' AND score IS NOT NULL GROUP BY 1"""

POPULARITY_BASELINE_METRICS = f"""
WITH {RATINGS},
chart AS (
    SELECT book_id, row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, book_id) AS rank
    FROM ratings WHERE rating >= 3 GROUP BY book_id QUALIFY rank <= 500
),
lists AS (SELECT * FROM (SELECT DISTINCT user_id FROM heldout_ratings), chart), {_HITS}
SELECT panel, {_MEAN_METRICS} FROM all_users GROUP BY panel"""

BIAS_BASELINE_ERRORS = f"""
WITH {RATINGS},
overall AS (SELECT avg(rating) AS mean FROM ratings),
book_offsets AS (
    SELECT book_id, sum(rating - mean) / (count(*) + 10) AS book_offset FROM ratings, overall GROUP BY book_id
),
user_offsets AS (
    SELECT user_id, sum(rating - mean - book_offset) / (count(*) + 10) AS user_offset
    FROM ratings JOIN book_offsets USING (book_id), overall GROUP BY user_id
)
SELECT panel, count(*) AS n_rows, sqrt(avg(pow(mean - rating, 2))) AS rmse_global,
       sqrt(avg(pow(mean + coalesce(book_offset, 0) + coalesce(user_offset, 0) - rating, 2))) AS rmse_offsets
FROM heldout_ratings LEFT JOIN book_offsets USING (book_id) LEFT JOIN user_offsets USING (user_id), overall
WHERE book_id IS NOT NULL GROUP BY panel"""
