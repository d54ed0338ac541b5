"""DuckDB SQL reference queries for the expected output of the ``recommenders`` jobs."""

from reelkin.plans.common_sql import (
    ANSWERS_CTE,
    CLUSTER_NEIGHBORS_CTE,
    EDGES_CTE,
    MEMBERS_CTE,
    NEIGHBOR_RANK_EXPR,
    RATED_CTE,
    SCORES_CTE,
    similarities,
    build_query,
)

PRESET_CENTER_RECOMMENDATIONS = build_query(
    CLUSTER_NEIGHBORS_CTE,
    select="SELECT * FROM cluster_offers JOIN movies USING (item_id)",
)

ALL_UNSEEN_RECOMMENDATIONS = build_query(
    CLUSTER_NEIGHBORS_CTE,
    select="""
        SELECT guest_id, item_id, user_id, rating, title
        FROM cluster_neighbors JOIN rated USING (user_id) JOIN movies USING (item_id)
        ANTI JOIN seen USING (guest_id, item_id)
        WHERE rank <= 20
        QUALIFY rank = min(rank) OVER (PARTITION BY guest_id, item_id)""",
)

PRESET_BAND_RECOMMENDATIONS = build_query(
    SCORES_CTE,
    select="""
        SELECT sheet_id, item_id, band_id, score
        FROM scores JOIN band_sources USING (band_id) WHERE is_best""",
)

BAND_SHORTLISTS = build_query(
    SCORES_CTE,
    """offered AS (
        SELECT sheet_id, item_id, band_id, distance
        FROM scores JOIN band_sources USING (band_id)
        ANTI JOIN (SELECT * FROM entries WHERE rating > 0) USING (sheet_id, item_id)
        WHERE is_best
    )""",
    select="""
        SELECT
            sheet_id,
            row_number() OVER (PARTITION BY sheet_id ORDER BY distance, item_id)::INT AS rank,
            item_id, band_id, distance
        FROM offered QUALIFY rank <= 10""",
)

NEIGHBOR_RECOMMENDATIONS = build_query(
    RATED_CTE,
    ANSWERS_CTE,
    similarities(),
    select=f"""
        SELECT guest_id, item_id, user_id, similarity, overlap, rating, title, genres
        FROM (SELECT * FROM similarities QUALIFY {NEIGHBOR_RANK_EXPR} = 1)
        JOIN rated USING (user_id)
        JOIN movies USING (item_id)
        ANTI JOIN seen USING (guest_id, item_id)""",
)

WEIGHTED_NEIGHBOR_RECOMMENDATIONS = build_query(
    RATED_CTE,
    ANSWERS_CTE,
    similarities(),
    f"""scored AS (
        SELECT
            guest_id,
            item_id,
            round(sum(similarity * rating) / sum(similarity), 9) AS score,
            count(*) AS n_neighbors
        FROM (SELECT * FROM similarities WHERE similarity > 0 QUALIFY {NEIGHBOR_RANK_EXPR} <= 20)
        JOIN rated USING (user_id)
        ANTI JOIN seen USING (guest_id, item_id)
        GROUP BY ALL
    )""",
    select="""
        SELECT
            guest_id,
            row_number() OVER (
                PARTITION BY guest_id ORDER BY score DESC, n_neighbors DESC, item_id
            )::INT AS rank,
            item_id, score, n_neighbors
        FROM scored QUALIFY rank <= 10""",
)

CLUSTER_FAVORITE_RECOMMENDATIONS = build_query(
    RATED_CTE,
    MEMBERS_CTE,
    """favorites AS (
        SELECT cluster_id, item_id, sum(rating) AS score
        FROM rated JOIN members USING (user_id) GROUP BY ALL
    )""",
    select="""
        SELECT
            user_id,
            row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank,
            item_id, cluster_id, score
        FROM members JOIN favorites USING (cluster_id) ANTI JOIN rated USING (user_id, item_id)
        QUALIFY rank <= 10""",
)

SIMILAR_ITEM_RECOMMENDATIONS = build_query(
    EDGES_CTE,
    """alike AS (
        SELECT src, dst FROM edges WHERE support >= 5
        QUALIFY row_number() OVER (
            PARTITION BY src ORDER BY distance / support, support DESC, dst
        ) <= 10
    )""",
    """scored AS (
        SELECT user_id, dst AS item_id, sum(rating) AS score
        FROM rated JOIN alike ON src = rated.item_id GROUP BY user_id, dst
    )""",
    select="""
        SELECT
            user_id,
            row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank,
            item_id, score
        FROM scored ANTI JOIN rated USING (user_id, item_id) QUALIFY rank <= 10""",
)

ITEM_BASED_PREDICTIONS = build_query(
    EDGES_CTE,
    """weighted AS (
        SELECT q.user_id, q.item_id, r.rating, support / (support + distance) AS weight
        FROM (SELECT DISTINCT user_id, item_id FROM lookup_pairs) q
        LEFT JOIN rated r ON r.user_id = q.user_id
        LEFT JOIN edges ON src = r.item_id AND dst = q.item_id
        WHERE q.user_id IS NOT NULL AND q.item_id IS NOT NULL
    )""",
    select="""
        SELECT
            user_id, item_id,
            count(weight) AS n_used, sum(weight * rating) / sum(weight) AS prediction
        FROM weighted GROUP BY ALL""",
)

RECOMMENDATION_EXPOSURE = build_query(
    CLUSTER_NEIGHBORS_CTE,
    select="""
        SELECT
            item_id,
            (SELECT count(*) FROM cluster_offers o WHERE o.item_id = m.item_id) AS n_guests,
            (SELECT count(*) FROM rated r WHERE r.item_id = m.item_id) AS n_raters
        FROM movies m""",
)
