"""Common table expressions (CTEs) for the DuckDB reference queries used to test the jobs.

They follow the definitions as literally as SQL allows and are not optimized for scale.
"""


def build_query(*ctes: str, select: str) -> str:
    """Build a query from the given CTEs and a final SELECT statement."""
    return f"WITH RECURSIVE {', '.join(ctes)} {select}"


def deduplicated_ratings_cte(source: str, name: str = "rated") -> str:
    """Return a CTE that keeps the highest valid rating per user and item in ``source``."""
    return f"""
        {name} AS (
            SELECT user_id, item_id, max(rating) AS rating
            FROM {source} WHERE rating BETWEEN 0.5 AND 5 GROUP BY ALL
        )"""


def parsed_lines_cte(source: str, separator: str) -> str:
    """Return the ``parsed`` CTE, which parses well-formed rating lines into typed columns."""
    return rf"""
        parsed AS (
            SELECT
                line_id,
                TRY_CAST(f[1] AS BIGINT) AS user_id,
                TRY_CAST(f[2] AS BIGINT) AS item_id,
                TRY_CAST(f[3] AS DOUBLE) AS rating,
                CASE WHEN regexp_full_match(f[4], {INTEGER_PATTERN}) THEN TRY_CAST(f[4] AS BIGINT) END AS ts
            FROM (SELECT line_id, string_split(line, '{separator}') AS f FROM {source})
            WHERE {HAS_VALID_SHAPE} AND {HAS_VALID_NUMBERS}
        )"""


def cluster_assignment_ctes(source: str, id_col: str, name: str) -> str:
    """Return CTEs that assign each ``id_col`` value to its nearest preset cluster center.

    ``<name>_distances`` holds the squared distance to every center, and ``<name>`` the nearest one.
    """
    return f"""
        {name}_distances AS (
            SELECT
                s.{id_col},
                k.cluster_id,
                count(s.rating) AS n_items,
                greatest(0, any_value(k.norm) + coalesce(sum(
                    pow(s.rating - coalesce(c.weight, 0), 2) - pow(coalesce(c.weight, 0), 2)
                ), 0)) AS squared
            FROM {source} s
            CROSS JOIN (
                SELECT cluster_id, sum(weight * weight) AS norm FROM preset_centers GROUP BY ALL
            ) k
            LEFT JOIN preset_centers c ON c.cluster_id = k.cluster_id AND c.item_id = s.item_id
            GROUP BY s.{id_col}, k.cluster_id
        ),
        {name} AS (
            SELECT * FROM {name}_distances
            QUALIFY row_number() OVER (
                PARTITION BY {id_col} ORDER BY round(squared, 10), cluster_id DESC
            ) = 1
        )"""


def correlation_expr(x: str, y: str) -> str:
    """Return a Pearson correlation aggregate (nine decimals; null if either input is constant)."""
    return f"""
        CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN round(corr({x}, {y}), 9) END"""


def similarities(source: str = "answers") -> str:
    """Return the ``similarities`` CTE of guest-user pairs whose correlation is defined."""
    return f"""
        similarities AS (
            SELECT
                guest_id,
                user_id,
                count(*) AS overlap,
                {correlation_expr("g.rating", "r.rating")} AS similarity
            FROM {source} g JOIN rated r USING (item_id)
            GROUP BY guest_id, user_id
            HAVING similarity IS NOT NULL
        )"""


def distances(source: str = "rated", name: str = "pairs") -> str:
    """Return a CTE with the distance and support of each item pair ``src > dst`` in ``source``."""
    return f"""
        {name} AS (
            SELECT
                a.item_id AS src,
                b.item_id AS dst,
                sum(pow(a.rating - b.rating, 2)) AS distance,
                count(*) AS support
            FROM {source} a JOIN {source} b ON a.user_id = b.user_id AND a.item_id > b.item_id
            GROUP BY ALL
        )"""


INTEGER_PATTERN = "'[+-]?[0-9]{1,18}'"
HAS_VALID_SHAPE = "(len(f) = 4 AND f[4] <> '')"
HAS_VALID_NUMBERS = rf"""(
    regexp_full_match(f[1], {INTEGER_PATTERN})
    AND regexp_full_match(f[2], {INTEGER_PATTERN})
    AND regexp_full_match(f[3], {INTEGER_PATTERN} || '(\.[0-9]+)?')
)"""

PARSED_TEXT_CTE = parsed_lines_cte("rating_text_lines", "::")
PARSED_CSV_CTE = parsed_lines_cte("rating_csv_lines", ",")
RATINGS_WITH_INCOMING = """(
    SELECT user_id, item_id, rating FROM ratings
    UNION ALL SELECT user_id, item_id, rating FROM parsed
)"""

RATED_CTE = deduplicated_ratings_cte("ratings")
ANSWERS_CTE = """
    answers AS (
        SELECT guest_id, item_id, max(rating) AS rating
        FROM guest_ratings WHERE rating BETWEEN 0 AND 5 GROUP BY ALL
    ),
    seen AS (SELECT guest_id, item_id FROM answers WHERE rating > 0)"""
ENTRIES_CTE = """
    entries AS (
        SELECT * FROM (
            SELECT sheet_id, generate_subscripts(stars, 1) - 1 AS item_id, unnest(stars) AS rating
            FROM guest_sheets
        )
        WHERE rating BETWEEN 0 AND 5
    )"""

MEMBERS_CTE = cluster_assignment_ctes("rated", "user_id", "members")
GUEST_CLUSTERS_CTE = cluster_assignment_ctes("answers", "guest_id", "guest_clusters")

NEIGHBOR_RANK_EXPR = """
    row_number() OVER (PARTITION BY guest_id ORDER BY similarity DESC, overlap DESC, user_id)"""
CLUSTER_NEIGHBORS_CTE = f"""{RATED_CTE}, {ANSWERS_CTE}, {MEMBERS_CTE}, {GUEST_CLUSTERS_CTE}, {similarities()},
    cluster_neighbors AS (
        SELECT guest_id, user_id, cluster_id, overlap, similarity, {NEIGHBOR_RANK_EXPR} AS rank
        FROM similarities
        JOIN guest_clusters USING (guest_id)
        JOIN members USING (user_id, cluster_id)
    ),
    cluster_offers AS (
        SELECT guest_id, item_id, cluster_id, user_id, similarity, overlap, rating
        FROM cluster_neighbors
        JOIN rated USING (user_id)
        ANTI JOIN seen USING (guest_id, item_id)
        WHERE rank = 1
    )"""

PAIRS_CTE = f"{RATED_CTE}, {distances()}"
EDGES_CTE = f"""{PAIRS_CTE},
    edges AS (SELECT * FROM pairs UNION ALL SELECT dst, src, distance, support FROM pairs)"""

# Traversing the chain one edge at a time is too slow in SQL, so follow all descending paths instead.
CHAIN_CTE = f"""{EDGES_CTE},
    ordered AS (
        SELECT
            *, dense_rank() OVER (ORDER BY distance, least(src, dst), greatest(src, dst)) AS place
        FROM edges
    ),
    reached(item_id, place) USING KEY (item_id) AS (
        SELECT min(src), max(place) FROM ordered
        UNION ALL
        SELECT e.dst, max(e.place)
        FROM reached r
        JOIN ordered e ON e.src = r.item_id AND e.place <= r.place
        LEFT JOIN recurring.reached known ON known.item_id = e.dst
        WHERE e.place > coalesce(known.place, 0)
        GROUP BY e.dst
    ),
    chain AS (
        SELECT src, dst, false AS is_seed, distance
        FROM ordered e JOIN reached r ON e.src = r.item_id AND e.place <= r.place
        UNION ALL (
            SELECT src, dst, true, distance FROM pairs
            WHERE dst = (SELECT min(dst) FROM pairs) ORDER BY src DESC LIMIT 1
        )
    )"""
BANDED_CTE = f"""{CHAIN_CTE},
    banded AS (
        SELECT * FROM chain JOIN (
            SELECT * FROM (SELECT DISTINCT distance FROM chain) CROSS JOIN preset_bands
            QUALIFY row_number() OVER (
                PARTITION BY distance ORDER BY abs(distance - center), center DESC
            ) = 1
        ) USING (distance)
    ),
    band_sources AS (
        SELECT
            band_id,
            src AS item_id,
            min(distance) AS distance,
            row_number() OVER (PARTITION BY band_id ORDER BY min(distance), src) AS rank
        FROM banded GROUP BY band_id, src
    )"""

SHEET_PAIRS_CTE = f"""{ENTRIES_CTE},
    sheet_pairs AS (
        SELECT
            a.sheet_id, a.item_id AS src, b.item_id AS dst, pow(a.rating - b.rating, 2) AS distance
        FROM entries a JOIN entries b ON a.sheet_id = b.sheet_id AND a.item_id > b.item_id
    )"""
SCORES_CTE = f"""{BANDED_CTE}, {SHEET_PAIRS_CTE},
    matches AS (
        SELECT
            sheet_id, src, dst, is_seed, e.distance, band_id,
            p.distance AS sheet_distance,
            pow(e.distance - p.distance, 2) AS squared_gap
        FROM sheet_pairs p JOIN banded e USING (src, dst)
    ),
    scores AS (
        SELECT *, row_number() OVER (PARTITION BY sheet_id ORDER BY score, center) = 1 AS is_best
        FROM (
            SELECT
                sheet_id, band_id, center,
                count(squared_gap) AS n_matched,
                pow(center - sqrt(coalesce(sum(squared_gap), 0)), 4) AS score
            FROM guest_sheets
            CROSS JOIN (SELECT DISTINCT band_id, center FROM banded)
            LEFT JOIN matches USING (sheet_id, band_id)
            GROUP BY sheet_id, band_id, center
        )
    )"""
