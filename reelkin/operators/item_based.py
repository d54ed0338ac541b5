"""Item-based recommendations and rating predictions from pairwise item distances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    greatest,
    least,
    posexplode,
)

from reelkin.operators.band_scoring import score_bands, select_best_band
from reelkin.operators.bands import BAND_COLUMNS, distinct_sources, rank_band_items
from reelkin.operators.guests import explode_sheet_ratings, filter_unseen_items
from reelkin.operators.item_graph import find_similar_items
from reelkin.operators.item_pairs import PAIR_KEY
from reelkin.operators.joins import (
    broadcast_if_small,
    many_to_many_join,
    spread,
    tiled_join,
)
from reelkin.operators.ranking import top_k_per_group
from reelkin.operators.ratings import RATING_KEY, counts, drop_zero_ratings
from reelkin.operators.shortlists import get_top_unseen_items
from reelkin.workspace import materialize, get_scan_row_count


def join_band_items(
    best_bands: DataFrame, sources: DataFrame, user_col: str = "sheet_id"
) -> DataFrame:
    """Join each ``best_bands`` row to its band's ``item_id`` and ``distance`` in ``sources``."""
    return many_to_many_join(
        spread(best_bands, "band_id", user_col),
        sources,
        BAND_COLUMNS,
        user_col,
        "item_id",
    )


def recommend_item_based(
    sheets: DataFrame,
    banded: DataFrame,
    require_match: bool = False,
    exclude_seen: bool = False,
) -> DataFrame:
    """Recommend all source items of each sheet's best-matching band.

    Items that the sheet rated above 0 are included unless ``exclude_seen`` is set.
    """
    sources = materialize(distinct_sources(banded))
    best_bands = select_best_band(score_bands(sheets, banded, sources), require_match)
    recommended = join_band_items(best_bands, sources).drop("distance")
    if exclude_seen:
        recommended = filter_unseen_items(
            recommended, explode_sheet_ratings(sheets), "sheet_id"
        )
    return recommended


def recommend_top_band_items(
    sheets: DataFrame, banded: DataFrame, top_n: int = 10
) -> DataFrame:
    """Recommend the top unseen items in each sheet's best band, ranked by distance."""
    sources = materialize(distinct_sources(banded))
    answers = explode_sheet_ratings(sheets)
    seen_counts = counts(drop_zero_ratings(answers), ["sheet_id"], "n_seen")
    best_bands = select_best_band(score_bands(sheets, banded, sources))
    best_bands = best_bands.join(seen_counts, "sheet_id", "left").fillna(0, ["n_seen"])
    top_items = get_top_unseen_items(
        rank_band_items(sources), best_bands, answers, "sheet_id", "band_id", top_n
    )
    return top_items.select("sheet_id", "rank", "item_id", "band_id", "distance")


def recommend_similar_items(
    ratings: DataFrame, pairs: DataFrame, n_similar: int = 10, top_n: int = 10
) -> DataFrame:
    """Recommend each user's top unrated items, scored by summing their ratings of similar items."""
    similar = find_similar_items(pairs, n_similar).groupBy(col("src").alias("item_id"))
    neighbor_lists = broadcast_if_small(
        similar.agg(collect_list("dst").alias("similar"))
    )
    ratings = materialize(ratings)
    # Put the rated item at position 0 so the same aggregation can flag it for exclusion.
    candidate_ids = concat(array("item_id"), coalesce("similar", array()))
    candidates = (
        spread(ratings, "user_id", n_rows=get_scan_row_count(ratings) * (n_similar + 1))
        .join(neighbor_lists, "item_id", "left")
        .select(
            "user_id", "rating", posexplode(candidate_ids).alias("position", "item_id")
        )
    )
    scored = candidates.groupBy(*RATING_KEY).agg(
        F.sum("rating").alias("score"), (F.min("position") > 0).alias("is_unrated")
    )
    top_items = top_k_per_group(
        scored.where("is_unrated"), ["user_id"], [desc("score"), "item_id"], top_n
    )
    return top_items.select("user_id", "rank", "item_id", "score")


def predict_from_items(
    requests: DataFrame, ratings: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Predict each requested rating as a weighted mean of the user's ratings of adjacent items.

    Each of the ``n_used`` ratings is weighted by ``support / (support + distance)``. If there are
    none, ``prediction`` is null.
    """
    requests = materialize(requests.select(*RATING_KEY).dropna().distinct())
    history = ratings.withColumnRenamed("item_id", "rated_id")
    endpoints = {
        "src": greatest("item_id", "rated_id"),
        "dst": least("item_id", "rated_id"),
    }
    weight = col("support") / (col("support") + col("distance"))
    predictions = (
        tiled_join(requests, history, ["user_id"], "item_id", "rated_id")
        .withColumns(endpoints)
        .join(materialize(pairs).hint("merge"), PAIR_KEY)
        .groupBy(*RATING_KEY)
        .agg(
            count("*").alias("n_used"),
            (F.sum(weight * col("rating")) / F.sum(weight)).alias("prediction"),
        )
    )
    return requests.join(predictions, RATING_KEY, "left").fillna(0, ["n_used"])
