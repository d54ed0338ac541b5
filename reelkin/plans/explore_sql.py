"""DuckDB reference queries for the expected output of the ``explore`` jobs."""

from reelkin.plans.common_sql import ANSWERS_CTE, RATED_CTE, build_query

_ITEMS_CTE = """
    items AS (
        SELECT
            item_id,
            CAST(row_number() OVER (ORDER BY item_id) - 1 AS INTEGER) AS item_idx,
            count(*) AS n_raters,
            avg(rating) AS mean_rating
        FROM rated GROUP BY item_id
    )"""

RATING_SUMMARY = build_query(
    RATED_CTE,
    "users AS (SELECT count(*) AS n FROM rated GROUP BY user_id)",
    select="""
        SELECT
            (SELECT count(*) FROM ratings) AS n_rows,
            count(*) AS n_ratings,
            count(DISTINCT user_id) AS n_users,
            count(DISTINCT item_id) AS n_items,
            avg(rating) AS mean_rating,
            n_ratings / nullif(n_users * n_items, 0) AS density,
            (SELECT CAST(coalesce(sum(n * (n - 1) // 2), 0) AS BIGINT) FROM users) AS n_pair_terms
        FROM rated""",
)

ITEM_INDEX = build_query(RATED_CTE, _ITEMS_CTE, select="SELECT * FROM items")

USER_PROFILES = build_query(
    RATED_CTE,
    select="""
        SELECT
            user_id,
            count(*) AS n_items,
            avg(rating) AS mean_rating,
            list(item_id ORDER BY item_id) AS item_ids,
            list(rating ORDER BY item_id) AS stars
        FROM rated GROUP BY user_id""",
)

TOP_ITEM_RATINGS = build_query(
    RATED_CTE,
    _ITEMS_CTE,
    select="""
        SELECT * FROM rated
        WHERE item_id = (SELECT item_id FROM items ORDER BY n_raters DESC, item_id LIMIT 1)""",
)

REQUESTED_USER_HISTORIES = build_query(
    RATED_CTE,
    select="""
        SELECT * FROM rated JOIN movies USING (item_id)
        WHERE user_id IN (SELECT user_id FROM lookup_pairs)""",
)

RATING_LOOKUP = build_query(
    RATED_CTE,
    select="""
        SELECT user_id, item_id, coalesce(rating, 0) AS rating
        FROM lookup_pairs LEFT JOIN rated USING (user_id, item_id)""",
)

CATALOG_COVERAGE = build_query(
    RATED_CTE,
    _ITEMS_CTE,
    select="""
        SELECT item_id, 'not_in_catalog' AS problem, n_raters, NULL AS title
        FROM items ANTI JOIN movies USING (item_id)
        UNION ALL
        SELECT item_id, 'unrated', 0, title FROM movies ANTI JOIN items USING (item_id)""",
)

UNSEEN_TITLES = build_query(
    RATED_CTE,
    ANSWERS_CTE,
    select="""
        SELECT guest_id, item_id, title
        FROM (SELECT DISTINCT guest_id FROM guest_ratings)
        CROSS JOIN (SELECT * FROM movies SEMI JOIN rated USING (item_id))
        ANTI JOIN seen USING (guest_id, item_id)""",
)

USER_VECTORS = build_query(
    RATED_CTE,
    _ITEMS_CTE,
    select="""
        SELECT
            user_id,
            (SELECT CAST(count(*) AS INTEGER) FROM items) AS n_dims,
            list(item_idx ORDER BY item_idx) AS indices,
            list(rating ORDER BY item_idx) AS stars
        FROM rated JOIN items USING (item_id) GROUP BY user_id""",
)

GUEST_VECTORS = build_query(
    RATED_CTE,
    ANSWERS_CTE,
    _ITEMS_CTE,
    "guests AS (SELECT DISTINCT guest_id FROM guest_ratings)",
    """filled AS (
        SELECT guest_id, list(coalesce(rating, 0) ORDER BY item_id) AS features
        FROM guests CROSS JOIN items LEFT JOIN answers USING (guest_id, item_id) GROUP BY guest_id
    )""",
    """outside AS (
        SELECT guest_id, count(*) AS n FROM answers ANTI JOIN items USING (item_id) GROUP BY ALL
    )""",
    select="""
        SELECT guest_id, coalesce(features, []) AS features, coalesce(n, 0) AS n_unknown
        FROM guests LEFT JOIN filled USING (guest_id) LEFT JOIN outside USING (guest_id)""",
)
