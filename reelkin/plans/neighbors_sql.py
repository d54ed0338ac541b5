"""DuckDB SQL reference queries for the expected output of the ``neighbors`` jobs."""

from reelkin.plans.common_sql import (
    ANSWERS_CTE,
    CLUSTER_NEIGHBORS_CTE,
    GUEST_CLUSTERS_CTE,
    MEMBERS_CTE,
    NEIGHBOR_RANK_EXPR,
    RATED_CTE,
    similarities,
    build_query,
)

CO_RATED_MEANS = build_query(
    RATED_CTE,
    ANSWERS_CTE,
    MEMBERS_CTE,
    GUEST_CLUSTERS_CTE,
    select="""
        SELECT
            guest_id, user_id, cluster_id,
            count(*) AS overlap, avg(g.rating) AS guest_mean, avg(r.rating) AS user_mean
        FROM answers g
        JOIN guest_clusters USING (guest_id)
        JOIN rated r USING (item_id)
        JOIN members USING (user_id, cluster_id)
        GROUP BY ALL""",
)

PEARSON_SIMILARITY = build_query(
    RATED_CTE, ANSWERS_CTE, similarities(), select="SELECT * FROM similarities"
)

RANKED_CLUSTER_NEIGHBORS = build_query(
    CLUSTER_NEIGHBORS_CTE,
    select="SELECT guest_id, user_id, rank, similarity, overlap FROM cluster_neighbors",
)

BEST_CLUSTER_NEIGHBORS = build_query(
    CLUSTER_NEIGHBORS_CTE,
    select="SELECT * EXCLUDE (rank) FROM cluster_neighbors WHERE rank = 1",
)

CLUSTER_PRUNING_LOSS = build_query(
    CLUSTER_NEIGHBORS_CTE,
    f"""overall AS (
        SELECT *, count(*) OVER (PARTITION BY guest_id) AS n
        FROM similarities QUALIFY {NEIGHBOR_RANK_EXPR} = 1
    )""",
    """pruned AS (
        SELECT *, count(*) OVER (PARTITION BY guest_id) AS n FROM cluster_neighbors QUALIFY rank = 1
    )""",
    select="""
        SELECT
            guest_id,
            o.n AS n_candidates,
            o.user_id AS best_user_id,
            o.similarity AS best_similarity,
            coalesce(p.n, 0) AS n_cluster_candidates,
            p.user_id AS cluster_user_id,
            p.similarity AS cluster_similarity
        FROM overall o LEFT JOIN pruned p USING (guest_id)""",
)
