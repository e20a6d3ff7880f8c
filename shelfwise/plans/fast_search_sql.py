"""DuckDB SQL reference queries for the ``fast_search`` jobs that have exact results."""

INDEX_ID_MAP = (
    "SELECT id, row_number() OVER (ORDER BY id) AS dense_id FROM book_factors"
)
