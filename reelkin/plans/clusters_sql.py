"""DuckDB reference queries for the jobs in ``clusters``."""

from reelkin.plans.common_sql import (
    ANSWERS_CTE,
    MEMBERS_CTE,
    PARSED_CSV_CTE,
    RATED_CTE,
    RATINGS_WITH_INCOMING,
    cluster_assignment_ctes,
    deduplicated_ratings_cte,
    build_query,
)

CENTER_DISTANCES = build_query(
    RATED_CTE,
    MEMBERS_CTE,
    select="SELECT user_id, cluster_id, sqrt(squared) AS distance FROM members_distances",
)

USER_ASSIGNMENTS = build_query(
    RATED_CTE,
    MEMBERS_CTE,
    select="SELECT user_id, cluster_id, sqrt(squared) AS distance FROM members",
)

LARGEST_CLUSTER_MEMBERS = build_query(
    RATED_CTE,
    MEMBERS_CTE,
    select="""
        SELECT
            user_id, n_items, cluster_id,
            sqrt(squared) AS distance, row_number() OVER (ORDER BY squared, user_id) AS rank
        FROM members
        WHERE cluster_id = (
            SELECT cluster_id FROM members GROUP BY cluster_id
            ORDER BY count(*) DESC, cluster_id LIMIT 1
        )""",
)

CLUSTERING_COST = build_query(
    RATED_CTE,
    MEMBERS_CTE,
    select="""
        SELECT
            cluster_id,
            count(user_id) AS n_users,
            coalesce(sum(squared), 0) AS cost,
            sum(coalesce(sum(squared), 0)) OVER () AS total_cost
        FROM (SELECT DISTINCT cluster_id FROM preset_centers) LEFT JOIN members USING (cluster_id)
        GROUP BY cluster_id""",
)

GUEST_CLUSTER_SIZES = build_query(
    RATED_CTE,
    ANSWERS_CTE,
    MEMBERS_CTE,
    """everyone AS (
        SELECT * FROM (SELECT DISTINCT guest_id FROM guest_ratings)
        LEFT JOIN answers USING (guest_id)
    )""",
    cluster_assignment_ctes("everyone", "guest_id", "guests"),
    select="""
        SELECT guest_id, cluster_id, count(user_id) AS n_users
        FROM guests LEFT JOIN members USING (cluster_id) GROUP BY ALL""",
)

CLUSTER_TOP_TITLES = build_query(
    RATED_CTE,
    MEMBERS_CTE,
    "sizes AS (SELECT cluster_id, count(*) AS n_users FROM members GROUP BY ALL)",
    """means AS (
        SELECT cluster_id, item_id, count(*) AS n_raters, sum(rating) / any_value(n_users) AS weight
        FROM rated JOIN members USING (user_id) JOIN sizes USING (cluster_id) GROUP BY ALL
    )""",
    select="""
        SELECT
            cluster_id,
            row_number() OVER (PARTITION BY cluster_id ORDER BY weight DESC, item_id)::INT AS rank,
            item_id, title, n_raters, weight
        FROM means JOIN movies USING (item_id) QUALIFY rank <= 10""",
)

CLUSTER_MIGRATION = build_query(
    RATED_CTE,
    MEMBERS_CTE,
    PARSED_CSV_CTE,
    deduplicated_ratings_cte(RATINGS_WITH_INCOMING, "rated_after"),
    cluster_assignment_ctes("rated_after", "user_id", "members_after"),
    select="""
        SELECT user_id, b.cluster_id AS old_cluster_id, a.cluster_id AS new_cluster_id
        FROM members_after a LEFT JOIN members b USING (user_id)
        WHERE a.cluster_id IS DISTINCT FROM b.cluster_id""",
)
