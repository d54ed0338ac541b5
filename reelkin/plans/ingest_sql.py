"""DuckDB reference queries for the expected output of the ``ingest`` jobs."""

from reelkin.plans.common_sql import (
    ANSWERS_CTE,
    ENTRIES_CTE,
    HAS_VALID_NUMBERS,
    HAS_VALID_SHAPE,
    INTEGER_PATTERN,
    PARSED_CSV_CTE,
    PARSED_TEXT_CTE,
    RATED_CTE,
    deduplicated_ratings_cte,
    build_query,
)

TYPED_TEXT_RATINGS = build_query(PARSED_TEXT_CTE, select="SELECT * FROM parsed")

TYPED_CSV_RATINGS = build_query(PARSED_CSV_CTE, select="SELECT * FROM parsed")

FIRST_CSV_RATINGS = build_query(
    PARSED_CSV_CTE, select="SELECT * FROM parsed ORDER BY line_id LIMIT 100"
)

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'
_LINE_PATTERN = f"'^{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}$'"

MOVIE_CATALOG = f"""
    WITH contents AS (
        SELECT line_id, [
            nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN [
                regexp_extract(line, {_LINE_PATTERN}, 1),
                regexp_extract(line, {_LINE_PATTERN}, 2),
                regexp_extract(line, {_LINE_PATTERN}, 3)
            ]
        ] AS c
        FROM movie_csv_lines WHERE regexp_full_match(line, {_LINE_PATTERN})
    )
    SELECT TRY_CAST(c[1] AS BIGINT) AS item_id, c[2] AS title, c[3] AS genres
    FROM contents WHERE regexp_full_match(c[1], {INTEGER_PATTERN})
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_id) = 1
"""

RATING_FILE_REPORT = f"""
    WITH lines AS (
        SELECT 'text' AS source, *, string_split(line, '::') AS f FROM rating_text_lines
        UNION ALL SELECT 'csv', *, string_split(line, ',') FROM rating_csv_lines
    ), judged AS (
        SELECT *, CASE
            WHEN source = 'csv' AND line = 'userId,movieId,rating,timestamp' THEN NULL
            WHEN NOT {HAS_VALID_SHAPE} THEN 'shape'
            WHEN NOT {HAS_VALID_NUMBERS} THEN 'number'
        END AS defect
        FROM lines
    )
    SELECT
        source,
        file_name,
        count(*) AS n_lines,
        count(*) FILTER (defect = 'shape') AS n_bad_shape,
        count(*) FILTER (defect = 'number') AS n_bad_number,
        min(line_id) FILTER (defect IS NOT NULL) AS first_bad_line_id,
        count(defect) = 0 AS accepted
    FROM judged GROUP BY source, file_name
"""

RATING_TABLE = """
    WITH usable AS (
        SELECT *, max(rating) OVER (PARTITION BY user_id, item_id) AS best
        FROM ratings WHERE rating BETWEEN 0.5 AND 5
    )
    SELECT
        user_id, item_id, best AS rating, max(ts) FILTER (rating = best) AS ts, count(*) AS n_rows
    FROM usable GROUP BY user_id, item_id, best
"""

MERGED_RATINGS = build_query(
    RATED_CTE,
    PARSED_CSV_CTE,
    deduplicated_ratings_cte("parsed", "delivered"),
    select="""
        SELECT
            user_id,
            item_id,
            greatest(s.rating, d.rating) AS rating,
            s.rating AS old_rating,
            CASE
                WHEN s.rating IS NULL THEN 'inserted'
                WHEN d.rating > s.rating THEN 'updated'
                ELSE 'kept'
            END AS action
        FROM rated s FULL JOIN delivered d USING (user_id, item_id)""",
)

TITLED_RATINGS = build_query(
    RATED_CTE, select="SELECT * FROM rated JOIN movies USING (item_id)"
)

GUEST_ANSWERS = build_query(
    ANSWERS_CTE,
    ENTRIES_CTE,
    select="""
        SELECT 'titles' AS source, *, rating > 0 AS seen FROM answers
        UNION ALL SELECT 'sheet', *, rating > 0 FROM entries""",
)
