"""Top-N unseen items per user, selected from a ranking shared by the user's group."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelkin import settings
from reelkin.operators.joins import spread
from reelkin.operators.ranking import top_k_per_group
from reelkin.operators.ratings import drop_zero_ratings
from reelkin.workspace import materialize


def get_top_unseen_items(
    ranked: DataFrame,
    users: DataFrame,
    ratings: DataFrame,
    id_col: str,
    group_col: str,
    top_n: int,
) -> DataFrame:
    """Return each user's ``top_n`` highest-ranked unseen items from their group's ranking.

    ``ranked`` holds each group's items with their ``rank``, which is recomputed per user in the
    output. ``users`` holds each user's group and ``n_seen``. A user's results fall within the first
    ``n_seen + top_n`` ranks, which avoids joining every user to the full ranking. Those ranks are
    searched in pages of bounded size; most users need only one page.
    """
    page_size = settings.JOIN_TILE_ROWS.get(users.sparkSession)
    ranked = materialize(ranked.withColumnRenamed("rank", "place"))
    users = materialize(users).selectExpr(
        id_col, group_col, f"n_seen + {top_n} AS last_place"
    )
    page_key = [*users.columns, "first_place"]
    seen = (
        drop_zero_ratings(ratings)
        .join(users, id_col)
        .join(ranked, [group_col, "item_id"])
        .where("place <= last_place")
        .selectExpr(
            *users.columns, f"place - (place - 1) % {page_size} AS first_place", "place"
        )
    )
    pages = users.selectExpr(
        "*", f"explode(sequence(1, last_place, {page_size})) AS first_place"
    )
    page_rows = spread(
        seen.unionByName(pages, allowMissingColumns=True), id_col, "first_place"
    )
    page_ranks = (
        f"sequence(first_place, least(first_place + {page_size - 1}, last_place))"
    )
    unseen_ranks = expr(
        f"slice(array_except({page_ranks}, collect_list(place)), 1, {top_n}) AS free"
    )
    unseen = (
        page_rows.groupBy(*page_key)
        .agg(unseen_ranks)
        .selectExpr(id_col, group_col, "explode(free) AS place")
    )
    return top_k_per_group(
        unseen.join(ranked, [group_col, "place"]), [id_col], ["place"], top_n
    ).drop("place")
