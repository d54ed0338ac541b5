"""Statistics for item pairs, computed over the users who rated both items.

The distance between two items is the sum of their common raters' squared rating differences, with
no square root or normalization. Each user contributes one term per pair of items they rated. The
terms are aggregated map-side, so only partial sums are shuffled, and long rating histories are
split into tiles to distribute their terms across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    zeroifnull,
)

from reelkin.functions.correlation import (
    is_correlation_defined,
    moment_aggregates,
    pearson,
)
from reelkin.functions.distance import squared_diff
from reelkin.functions.hashing import explode_buckets, hash_bucket
from reelkin.operators.joins import (
    can_broadcast,
    prefiltered_left_join,
    estimate_salt_counts,
    spread,
    tiled_join,
)
from reelkin.operators.ratings import (
    RATING_KEY,
    get_distinct_users,
    count_item_raters,
    filter_ratings_by_item,
)
from reelkin.workspace import materialize, get_scan_row_count

PAIR_KEY = ["src", "dst"]
PAIR_SCHEMA = "src long, dst long, distance double, support long"

# Distance changes below this threshold are floating-point error from terms that cancel out.
_EPSILON = 1e-12


def build_co_rated_pairs(ratings: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Return each user's item pairs ``src > dst`` with ``src_rating`` and ``dst_rating``."""
    tile_key = [user_col, "low", "high"]
    return (
        _build_history_tiles(ratings, user_col)
        .selectExpr(*tile_key, "lows", "if(low = high, lows, highs) AS partners")
        .selectExpr(
            *tile_key, "lows", "partners.item_id AS ids", "partners.rating AS stars"
        )
        .selectExpr(*tile_key, "ids", "stars", "posexplode(lows) AS (place, entry)")
        # Within a bucket, pair each entry only with earlier ones to avoid duplicate and self-pairs.
        .selectExpr(
            "*", "posexplode(if(low = high, slice(ids, 1, place), ids)) AS (n, other)"
        )
        .selectExpr(
            user_col,
            "greatest(entry.item_id, other) AS src",
            "least(entry.item_id, other) AS dst",
            "if(entry.item_id > other, entry.rating, stars[n]) AS src_rating",
            "if(entry.item_id > other, stars[n], entry.rating) AS dst_rating",
        )
    )


def _build_history_tiles(ratings: DataFrame, user_col: str) -> DataFrame:
    """Return a row per user and bucket pair ``low <= high``, with ratings ``lows`` and ``highs``.

    The ``MAX_HOT_KEYS`` longest histories are salted into buckets of about ``JOIN_TILE_ROWS``
    ratings. Any other history is too small a share of the work to cause a straggler, so it uses a
    single bucket and tile. When a bucket is paired with itself, all its ratings are in ``lows``.
    """
    n_salts = expr("coalesce(n_slices, 1)")
    salt_counts = estimate_salt_counts(ratings, [user_col], "item_id", "n_slices")
    salted = ratings.join(salt_counts, user_col, "left").select(
        "*",
        hash_bucket(n_salts, "item_id").alias("own"),
        explode_buckets(n_salts).alias("other"),
    )
    with_tile_key = salted.selectExpr(
        user_col,
        "least(own, other) AS low",
        "greatest(own, other) AS high",
        "own <= other AS is_low",
        "item_id",
        "rating",
    )
    tiles = spread(
        with_tile_key, user_col, "low", "high", n_rows=get_scan_row_count(ratings)
    )
    return tiles.groupBy(user_col, "low", "high").agg(
        expr("collect_list(struct(item_id, rating)) FILTER (WHERE is_low) AS lows"),
        expr(
            "collect_list(struct(item_id, rating)) FILTER (WHERE NOT is_low) AS highs"
        ),
    )


def compute_pair_diffs(ratings: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Compute the squared rating difference ``sq_diff`` per user and item pair ``src > dst``."""
    sq_diff = squared_diff(col("src_rating"), col("dst_rating"))
    return build_co_rated_pairs(ratings, user_col).select(
        user_col, *PAIR_KEY, sq_diff.alias("sq_diff")
    )


def compute_anchor_diffs(ratings: DataFrame, anchor: int | None) -> DataFrame:
    """Return the ``compute_pair_diffs`` rows involving ``anchor``, using a single lookup join."""
    anchor_ratings = filter_ratings_by_item(ratings, anchor).select(
        "user_id", col("rating").alias("anchor")
    )
    return (
        ratings.where(col("item_id") != lit(anchor))
        .join(anchor_ratings, "user_id")
        .select(
            "user_id",
            greatest("item_id", lit(anchor)).alias("src"),
            least("item_id", lit(anchor)).alias("dst"),
            squared_diff(col("rating"), col("anchor")).alias("sq_diff"),
        )
    )


def _aggregate_diffs(diffs: DataFrame) -> DataFrame:
    return diffs.groupBy(*PAIR_KEY).agg(
        F.sum("sq_diff").alias("distance"), count("*").alias("support")
    )


def compute_item_distances(ratings: DataFrame, min_support: int = 1) -> DataFrame:
    """Compute ``distance`` and ``support`` (common rater count) for all co-rated item pairs."""
    pairs = _aggregate_diffs(compute_pair_diffs(ratings))
    return pairs.where(col("support") >= min_support) if min_support > 1 else pairs


def compute_anchor_distances(ratings: DataFrame, anchor: int | None) -> DataFrame:
    """Compute only the ``compute_item_distances`` rows that involve ``anchor``."""
    return _aggregate_diffs(compute_anchor_diffs(ratings, anchor))


def compute_item_correlations(ratings: DataFrame) -> DataFrame:
    """Compute Pearson ``similarity`` and ``support`` for item pairs with a defined correlation."""
    return (
        build_co_rated_pairs(ratings)
        .groupBy(*PAIR_KEY)
        .agg(*moment_aggregates("src_rating", "dst_rating"))
        .where(is_correlation_defined())
        .select(*PAIR_KEY, col("n").alias("support"), pearson().alias("similarity"))
    )


def compute_frequent_pair_distances(
    ratings: DataFrame, min_fraction: float
) -> DataFrame:
    """Compute item distances for the pairs rated by at least ``min_fraction`` of all users.

    Both items of a frequent pair must be frequent themselves, so infrequent items are pruned before
    pair generation, which eliminates most pairs. No sampling is used and the results are exact.
    """
    ratings = materialize(ratings)
    n_users = max(1, get_distinct_users(ratings).count())
    frequent_items = count_item_raters(ratings).where(
        col("n_raters") / n_users >= min_fraction
    )
    pairs = compute_item_distances(
        ratings.join(materialize(frequent_items), "item_id", "left_semi")
    )
    return pairs.where(col("support") / n_users >= min_fraction)


def get_changed_histories(ratings: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` with its users' existing ``ratings`` into ``old``, ``new`` and ``changed``.

    On conflict the higher rating is kept. ``old`` is null for an item that the user had not rated.
    """
    existing = ratings.withColumn("old", col("rating"))
    return (
        existing.unionByName(batch, allowMissingColumns=True)
        .groupBy(*RATING_KEY)
        .agg(F.max("old").alias("old"), F.max("rating").alias("new"))
        .selectExpr("*", "old IS DISTINCT FROM new AS changed")
    )


def compute_changed_distances(pairs: DataFrame, histories: DataFrame) -> DataFrame:
    """Incrementally update the item pairs affected by the output of ``get_changed_histories``.

    ``pairs`` holds the previous values, which are returned as ``old_distance`` and ``old_support``
    alongside the new ones. Only terms that involve a changed rating are computed.
    """
    deltas = _compute_pair_deltas(histories).where(
        f"added_support > 0 OR abs(added_distance) > {_EPSILON}"
    )
    # A changed rating affects one pair for every other rating in that user's history.
    is_small = can_broadcast(histories, get_scan_row_count(histories))
    return prefiltered_left_join(
        deltas, pairs, PAIR_KEY, prefilter=is_small
    ).selectExpr(
        *PAIR_KEY,
        "distance AS old_distance",
        "support AS old_support",
        "greatest(zeroifnull(distance) + added_distance, 0) AS distance",
        "zeroifnull(support) + added_support AS support",
    )


def _compute_pair_deltas(histories: DataFrame) -> DataFrame:
    """Compute each pair's distance and support deltas: new terms minus the terms they replace."""
    other_ratings = histories.withColumnsRenamed(
        {
            column: f"other_{column}"
            for column in histories.columns
            if column != "user_id"
        }
    )
    item = col("item_id")
    other_item = col("other_item_id")
    terms = tiled_join(
        histories.where("changed"),
        other_ratings,
        ["user_id"],
        "item_id",
        "other_item_id",
    )
    new_term = squared_diff(col("new"), col("other_new"))
    old_term = squared_diff(col("old"), col("other_old"))
    # A pair of changed ratings appears twice in the self-join, so keep only one ordering.
    dedup_condition = ~col("other_changed") | (item > other_item)
    return (
        terms.where(dedup_condition)
        .groupBy(
            greatest(item, other_item).alias("src"),
            least(item, other_item).alias("dst"),
        )
        .agg(
            F.sum(new_term - zeroifnull(old_term)).alias("added_distance"),
            count_if(old_term.isNull()).alias("added_support"),
        )
    )
