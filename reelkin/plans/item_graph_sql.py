"""DuckDB SQL reference queries for the expected output of the ``item_graph`` jobs."""

from reelkin.plans.common_sql import (
    CHAIN_CTE,
    EDGES_CTE,
    PAIRS_CTE,
    PARSED_TEXT_CTE,
    RATED_CTE,
    RATINGS_WITH_INCOMING,
    correlation_expr,
    deduplicated_ratings_cte,
    distances,
    build_query,
)

ITEM_DISTANCES = build_query(PAIRS_CTE, select="SELECT * FROM pairs")

CHANGED_ITEM_DISTANCES = build_query(
    PAIRS_CTE,
    PARSED_TEXT_CTE,
    deduplicated_ratings_cte(RATINGS_WITH_INCOMING, "rated_after"),
    distances("rated_after", "pairs_after"),
    select="""
        SELECT src, dst, b.distance AS old_distance, b.support AS old_support, a.distance, a.support
        FROM pairs_after a LEFT JOIN pairs b USING (src, dst)
        WHERE a.support IS DISTINCT FROM b.support OR abs(a.distance - b.distance) > 1e-9""",
)

ITEM_ADJACENCY = build_query(
    EDGES_CTE,
    select="""
        SELECT
            src,
            count(*) AS degree,
            list({'distance': distance, 'dst': dst} ORDER BY distance, dst) AS neighbors
        FROM edges GROUP BY src""",
)

NEAREST_ITEMS = build_query(
    EDGES_CTE,
    select="""
        SELECT * FROM edges
        QUALIFY row_number() OVER (PARTITION BY src ORDER BY distance, dst) = 1""",
)

SIMILAR_TITLES = build_query(
    EDGES_CTE,
    select="""
        SELECT
            src,
            row_number() OVER (
                PARTITION BY src ORDER BY distance / support, support DESC, dst
            )::INT AS rank,
            dst, title, distance / support AS mean_sq_diff, support
        FROM edges JOIN movies ON item_id = dst
        WHERE support >= 5 AND src IN (SELECT item_id FROM movies)
        QUALIFY rank <= 10""",
)

ITEM_CORRELATIONS = build_query(
    RATED_CTE,
    select=f"""
        SELECT
            a.item_id AS src,
            b.item_id AS dst,
            count(*) AS support,
            {correlation_expr("a.rating", "b.rating")} AS similarity
        FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.item_id > b.item_id
        GROUP BY src, dst HAVING similarity IS NOT NULL""",
)

ITEM_COMPONENTS = build_query(
    EDGES_CTE,
    """groups_found(item_id, component_id) USING KEY (item_id) AS (
        SELECT DISTINCT item_id, item_id FROM rated
        UNION ALL
        SELECT e.dst, min(l.component_id)
        FROM groups_found l
        JOIN edges e ON e.src = l.item_id
        JOIN recurring.groups_found known ON known.item_id = e.dst
        WHERE l.component_id < known.component_id
        GROUP BY e.dst
    )""",
    select="SELECT *, count(*) OVER (PARTITION BY component_id) AS n_items FROM groups_found",
)

FREQUENT_PAIR_DISTANCES = build_query(
    PAIRS_CTE,
    select="""
        SELECT src, dst, support, distance FROM pairs
        WHERE support * 200 >= (SELECT count(DISTINCT user_id) FROM rated)""",
)

ANCHOR_EDGES = build_query(
    EDGES_CTE,
    select="""
        SELECT src, dst, distance, src = max(src) OVER () AS is_seed
        FROM edges WHERE (SELECT min(src) FROM edges) IN (src, dst)
        QUALIFY row_number() OVER (PARTITION BY src ORDER BY distance, dst) = 1""",
)

ANCHOR_RATING_DIFFS = build_query(
    PAIRS_CTE,
    select="""
        SELECT user_id, a.item_id AS src, b.item_id AS dst, pow(a.rating - b.rating, 2) AS sq_diff
        FROM rated a JOIN rated b USING (user_id)
        WHERE a.item_id > b.item_id AND (SELECT min(dst) FROM pairs) IN (a.item_id, b.item_id)""",
)

LIKENESS_CHAIN = build_query(CHAIN_CTE, select="SELECT * FROM chain")

EDGES_OUTSIDE_CHAIN = build_query(
    CHAIN_CTE,
    select="SELECT src, dst, distance FROM edges ANTI JOIN chain USING (src, dst)",
)

CHAIN_COVERAGE = build_query(
    CHAIN_CTE,
    select="""
        SELECT src AS item_id, count(*) AS degree, count(is_seed) AS n_followed
        FROM edges LEFT JOIN (SELECT * FROM chain WHERE NOT is_seed) USING (src, dst)
        GROUP BY src""",
)

LIKENESS_WALKS = build_query(
    EDGES_CTE,
    """shortest AS (
        SELECT * FROM edges
        QUALIFY row_number() OVER (PARTITION BY src ORDER BY distance, dst) <= 10
    )""",
    """walks(start_id, step, src, dst, distance, used) AS (
        SELECT DISTINCT src, 0, src, src, 0::DOUBLE, []::BIGINT[][] FROM edges
        UNION ALL
        SELECT start_id, step + 1, e.src, e.dst, e.distance, list_append(used, [e.src, e.dst])
        FROM walks w JOIN shortest e ON e.src = w.dst
        WHERE step < 10 AND NOT list_contains(used, [e.src, e.dst])
        QUALIFY row_number() OVER (PARTITION BY start_id ORDER BY e.distance, e.dst) = 1
    )""",
    select="SELECT * EXCLUDE (used) FROM walks WHERE step > 0",
)

LIKENESS_PLAYLISTS = f"""
    SELECT
        start_id,
        item_id,
        min(w.step) AS step,
        row_number() OVER (PARTITION BY start_id ORDER BY min(w.step))::INT AS rank,
        title
    FROM ({LIKENESS_WALKS}) w JOIN movies ON item_id = dst
    WHERE dst != start_id GROUP BY start_id, item_id, title
"""
