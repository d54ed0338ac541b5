"""DuckDB reference queries for the jobs in ``bands``."""

from reelkin.plans.common_sql import (
    BANDED_CTE,
    SCORES_CTE,
    SHEET_PAIRS_CTE,
    build_query,
)

BANDED_EDGES = build_query(BANDED_CTE, select="SELECT * FROM banded")

BAND_SUMMARY = build_query(
    BANDED_CTE,
    select="""
        SELECT
            band_id,
            center,
            (rank() OVER (ORDER BY center) - 1)::INT AS band_rank,
            count(src) AS n_edges,
            count(DISTINCT src) AS n_items,
            min(distance) AS min_distance,
            max(distance) AS max_distance,
            coalesce(sum(pow(distance - center, 2)), 0) AS cost
        FROM preset_bands LEFT JOIN banded USING (band_id, center) GROUP BY band_id, center""",
)

BAND_ITEMS = build_query(BANDED_CTE, select="SELECT * FROM band_sources")

SHEET_PAIR_DISTANCES = build_query(SHEET_PAIRS_CTE, select="SELECT * FROM sheet_pairs")

SHEET_BAND_MATCHES = build_query(SCORES_CTE, select="SELECT * FROM matches")

BAND_SCORES = build_query(SCORES_CTE, select="SELECT * EXCLUDE (center) FROM scores")
