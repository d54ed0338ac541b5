"""DuckDB reference queries for the streaming jobs' output after all input has been processed."""

from reelkin.plans.common_sql import (
    CLUSTER_NEIGHBORS_CTE,
    MEMBERS_CTE,
    PAIRS_CTE,
    PARSED_TEXT_CTE,
    RATED_CTE,
    SCORES_CTE,
    build_query,
)

INGESTED_RATINGS = build_query(
    PARSED_TEXT_CTE,
    select="""
        SELECT user_id, item_id, max(rating) AS rating, count(*) AS n_lines
        FROM parsed WHERE rating BETWEEN 0.5 AND 5 GROUP BY ALL""",
)

DAILY_ITEM_ACTIVITY = """
    SELECT
        item_id,
        ts - (ts % 86400 + 86400) % 86400 AS day_start,
        count(*) AS n_ratings,
        avg(rating) AS mean_rating
    FROM (SELECT DISTINCT * FROM ratings WHERE rating BETWEEN 0.5 AND 5 AND ts IS NOT NULL)
    GROUP BY ALL
"""

USER_CLUSTERS = build_query(
    RATED_CTE,
    MEMBERS_CTE,
    select="SELECT user_id, n_items, cluster_id, sqrt(squared) AS distance FROM members",
)

ITEM_DISTANCES = build_query(PAIRS_CTE, select="SELECT * FROM pairs")

GUEST_RECOMMENDATIONS = build_query(
    CLUSTER_NEIGHBORS_CTE,
    select="""
        SELECT guest_id, item_id, user_id, similarity, title
        FROM cluster_offers JOIN movies USING (item_id)""",
)

SHEET_BANDS = build_query(
    SCORES_CTE, select="SELECT sheet_id, band_id, score FROM scores WHERE is_best"
)
