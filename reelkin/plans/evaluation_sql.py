"""DuckDB reference queries for the expected output of the ``evaluation`` jobs."""

from reelkin.plans.common_sql import (
    ANSWERS_CTE,
    NEIGHBOR_RANK_EXPR,
    RATED_CTE,
    cluster_assignment_ctes,
    similarities,
    build_query,
)

HOLDOUT_ERROR_BY_METHOD = build_query(
    RATED_CTE,
    "train AS (SELECT * FROM rated WHERE (user_id::HUGEINT - item_id) % 5 <> 0)",
    "test AS (SELECT * FROM rated WHERE (user_id::HUGEINT - item_id) % 5 = 0)",
    cluster_assignment_ctes("train", "user_id", "members"),
    "item_means AS (SELECT item_id, avg(rating) AS item_mean FROM train GROUP BY ALL)",
    """cluster_means AS (
        SELECT cluster_id, item_id, avg(rating) AS cluster_mean
        FROM train JOIN members USING (user_id) GROUP BY ALL
    )""",
    "methods AS (SELECT unnest(['overall', 'item', 'cluster']) AS method)",
    """errors AS (
        SELECT method, rating - coalesce(
            CASE WHEN method = 'cluster' THEN cluster_mean END,
            CASE WHEN method <> 'overall' THEN item_mean END,
            (SELECT avg(rating) FROM train)
        ) AS miss
        FROM test
        LEFT JOIN members USING (user_id)
        LEFT JOIN cluster_means USING (cluster_id, item_id)
        LEFT JOIN item_means USING (item_id)
        CROSS JOIN methods
    )""",
    select="""
        SELECT
            method,
            (SELECT count(*) FROM test) AS n_test,
            sqrt(avg(miss * miss)) AS rmse,
            avg(abs(miss)) AS mae
        FROM methods LEFT JOIN errors USING (method) GROUP BY method""",
)

NEIGHBOR_HOLDOUT_HITS = build_query(
    RATED_CTE,
    ANSWERS_CTE,
    "visible AS (SELECT * FROM answers WHERE (guest_id::HUGEINT - item_id) % 5 <> 0)",
    "hidden AS (SELECT * FROM seen WHERE (guest_id::HUGEINT - item_id) % 5 = 0)",
    similarities("visible"),
    f"best AS (SELECT guest_id, user_id FROM similarities QUALIFY {NEIGHBOR_RANK_EXPR} = 1)",
    """offered AS (
        SELECT guest_id, item_id FROM best JOIN rated USING (user_id)
        EXCEPT SELECT guest_id, item_id FROM visible WHERE rating > 0
    )""",
    "hits AS (SELECT * FROM offered INTERSECT SELECT * FROM hidden)",
    select="""
        SELECT
            guest_id,
            user_id,
            n_hidden,
            (SELECT count(*) FROM offered o WHERE o.guest_id = g.guest_id) AS n_recommended,
            (SELECT count(*) FROM hits h WHERE h.guest_id = g.guest_id) AS n_hits
        FROM (SELECT guest_id, count(*) AS n_hidden FROM hidden GROUP BY ALL) g
        LEFT JOIN best USING (guest_id)""",
)
