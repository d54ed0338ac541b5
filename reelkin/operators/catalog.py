"""Join ratings to the movie catalog and select candidate movies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, isnull, lit, sequence, when

from reelkin.functions.hashing import hash_bucket
from reelkin.functions.stars import is_seen
from reelkin.operators.ranking import add_row_index
from reelkin.operators.ratings import count_item_raters
from reelkin.operators.vectors import build_dense_rating_matrix
from reelkin.settings import DEFAULT_SEED


def with_titles(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Append the catalog columns to each row, dropping items that are not in the catalog."""
    metadata_cols = [column for column in catalog.columns if column != "item_id"]
    return df.join(catalog, "item_id").select(*df.columns, *metadata_cols)


def filter_recommendable(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Filter the catalog to movies with at least one rating."""
    return catalog.join(ratings.select("item_id").distinct(), "item_id", "left_semi")


def find_coverage_gaps(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the items that can never be recommended, with the reason in ``problem``."""
    catalog_items = catalog.select("item_id", "title", lit(True).alias("listed"))
    reason = when(isnull("listed"), "not_in_catalog").when(
        isnull("n_raters"), "unrated"
    )
    return (
        count_item_raters(ratings)
        .join(catalog_items, "item_id", "full")
        .select("item_id", reason.alias("problem"), "n_raters", "title")
        .dropna(subset="problem")
        .fillna(0, ["n_raters"])
    )


def get_unseen_movies(
    guests: DataFrame, guest_ratings: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return, for each guest, the candidate movies that they have not rated above 0."""
    rating_matrix = build_dense_rating_matrix(
        guests, guest_ratings, candidates.select("item_id"), "guest_id"
    )
    return with_titles(
        rating_matrix.where(~is_seen(col("rating"))).drop("rating"), candidates
    )


def sample_items(
    users: DataFrame, candidates: DataFrame, n_draws: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``n_draws`` candidates for each row of ``users``, uniformly and with replacement.

    Each draw depends only on the seed, the user and the 1-based ``draw_no``.
    """
    if n_draws < 1:
        raise ValueError("n_draws must be at least 1.")
    indexed_candidates, n_candidates = add_row_index(candidates, ["item_id"], "slot")
    draw_no = explode(sequence(lit(1), lit(n_draws)))
    sampled_index = hash_bucket(
        max(n_candidates, 1), lit(seed), *users.columns, "draw_no"
    )
    draws = users.withColumn("draw_no", draw_no).withColumn("slot", sampled_index)
    return draws.join(indexed_candidates, "slot").drop("slot")
