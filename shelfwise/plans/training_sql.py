"""DuckDB reference queries for the ``training`` jobs that do not fit a model."""

EXPORTED_FACTORS = " UNION ALL ".join(f"""
    SELECT '{side}' AS side, count(*) AS n_vectors, min(id) AS min_id, max(id) AS max_id,
           sum(list_dot_product(features::DOUBLE[], features::DOUBLE[])) AS sum_of_squares
    FROM {side}_factors""" for side in ("user", "book"))
