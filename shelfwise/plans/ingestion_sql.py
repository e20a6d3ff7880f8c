"""DuckDB SQL reference queries for the ``ingestion`` jobs."""

from shelfwise.functions.genres import GENRES
from shelfwise.plans.inputs_sql import BOOK_MAP, MAPPED_REVIEWS

_INTERACTION_TYPES = {
    "user_id": "BIGINT",
    "book_id": "BIGINT",
    "is_read": "INT",
    "rating": "INT",
    "is_reviewed": "INT",
}

_TYPED_FIELDS = ", ".join(
    f"CASE WHEN regexp_full_match(fields[{i}], '[+-]?[0-9]+') THEN TRY_CAST(fields[{i}] AS {sql_type}) END AS {name}"
    for i, (name, sql_type) in enumerate(_INTERACTION_TYPES.items(), start=1)
)

_UNQUOTE = r"""lambda field: regexp_replace(field, '^"(.*)"$', '\1')"""

PARSED_LINES = f"""
SELECT file_name, {_TYPED_FIELDS}
FROM (
    SELECT file_name,
           list_transform(regexp_extract_all(raw_line || ',', '("[^"]*"|[^,]*),', 1), {_UNQUOTE}) AS fields
    FROM interaction_lines
    WHERE line_no > 1 AND trim(raw_line, ' ') <> ''
)"""

INGESTED_INTERACTIONS = f"SELECT * EXCLUDE (file_name) FROM ({PARSED_LINES})"

_VALIDATED_LINES = f"""
split_lines AS (
    SELECT *, list_transform(string_split(raw_line, ','), {_UNQUOTE}) AS fields,
           max(raw_line) FILTER (line_no = 1) OVER (PARTITION BY file_name) AS header
    FROM interaction_lines
),
checked AS (
    SELECT file_name, line_no, raw_line, {_TYPED_FIELDS},
           CASE WHEN trim(raw_line, ' ') = '' THEN 'blank'
                WHEN raw_line = header THEN 'header'
                WHEN len(fields) <> 5 THEN 'field_count'
                WHEN NOT regexp_full_match(fields[1], '[0-9]{{1,18}}') THEN 'bad_user_id'
                WHEN NOT regexp_full_match(fields[2], '[0-9]{{1,18}}') THEN 'bad_book_id'
                WHEN fields[3] NOT IN ('0', '1') OR fields[5] NOT IN ('0', '1') THEN 'bad_flag'
                WHEN NOT regexp_full_match(fields[4], '[0-5]') THEN 'bad_rating' END AS reason
    FROM split_lines WHERE line_no > 1
)"""

QUARANTINED_LINES = f"""
WITH {_VALIDATED_LINES}
SELECT file_name, line_no, raw_line, reason FROM checked WHERE reason IS NOT NULL"""

MERGED_INTERACTIONS = f"""
WITH {_VALIDATED_LINES},
delivered AS (
    SELECT user_id, book_id, is_read, rating, is_reviewed FROM checked WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, book_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, 'kept' AS outcome FROM interactions ANTI JOIN delivered USING (user_id, book_id)
UNION ALL SELECT *, 'updated' FROM delivered SEMI JOIN interactions USING (user_id, book_id)
UNION ALL SELECT *, 'inserted' FROM delivered ANTI JOIN interactions USING (user_id, book_id)"""

_GENRE_COLUMNS = ", ".join(
    f"(document ->> '$.genres.{genre}')::BIGINT AS {genre}" for genre in GENRES
)

LATEST_GENRE_VOTES = f"""
SELECT document ->> '$.book_id' AS book_id, {_GENRE_COLUMNS}
FROM (SELECT line_no, CASE WHEN json_valid(raw_line) THEN raw_line END AS document FROM genre_lines)
WHERE book_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY line_no DESC) = 1"""

TYPED_ID_MAPS = f"""
WITH {BOOK_MAP}
SELECT 'user' AS side, user_id AS external_id, user_id_csv AS id FROM user_id_map
UNION ALL SELECT 'book', external_id, id FROM typed_book_map"""

LATEST_REVIEWS = f"""
WITH {MAPPED_REVIEWS}
SELECT review_id, user_number AS user_id, book_number AS book_id, rating, review_text,
       count(DISTINCT updated_at) OVER (PARTITION BY review_id) AS n_versions
FROM linked_reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC NULLS LAST, received_at DESC) = 1"""
