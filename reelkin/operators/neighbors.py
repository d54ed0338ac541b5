"""Rating similarity between guests and stored users.

``blocking_keys`` names additional join columns, such as ``cluster_id``, present in both DataFrames.
A guest and a user are compared only if they match on these columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    struct,
    when,
)

from reelkin import settings
from reelkin.functions.correlation import (
    add_observation,
    is_correlation_defined,
    moment_aggregates,
    pearson,
)
from reelkin.functions.hashing import hash_bucket
from reelkin.operators.joins import broadcast_if_small, many_to_many_join, spread
from reelkin.operators.ranking import rank_within_groups, top_k_per_group
from reelkin.operators.ratings import counts
from reelkin.workspace import materialize, get_scan_row_count


def join_co_ratings(
    answers: DataFrame, ratings: DataFrame, blocking_keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``guest_rating`` and ``user_rating`` for each guest, user and co-rated item."""
    return many_to_many_join(
        ratings.withColumnRenamed("rating", "user_rating"),
        answers.withColumnRenamed("rating", "guest_rating"),
        [*blocking_keys, "item_id"],
        "user_id",
        "guest_id",
    )


def co_rated_means(
    answers: DataFrame, ratings: DataFrame, blocking_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each guest-user pair's ``overlap`` and both mean ratings over the co-rated items."""
    answers = materialize(answers)
    answered_ratings = _get_answered_item_ratings(ratings, answers, blocking_keys)
    n_pairs = answered_ratings.agg(F.sum("n_guests")).first()[0] or 0
    return (
        join_co_ratings(
            answers, spread(answered_ratings, "user_id", n_rows=n_pairs), blocking_keys
        )
        .groupBy("guest_id", "user_id", *blocking_keys)
        .agg(
            count("*").alias("overlap"),
            avg("guest_rating").alias("guest_mean"),
            avg("user_rating").alias("user_mean"),
        )
    )


def compute_pearson_similarity(
    answers: DataFrame,
    ratings: DataFrame,
    blocking_keys: Sequence[str] = (),
    min_overlap: int = 2,
    exclude_self: bool = False,
) -> DataFrame:
    """Compute ``overlap`` and Pearson ``similarity`` for each guest-user pair where it is defined.

    Correlation requires two co-rated items, so every valid pair shares an item other than the
    user's *hub*, the item in their history that the most guests answered. Hubs are excluded from
    the join and looked up afterwards for the matched pairs. This prevents a movie that nearly
    everyone rated from turning the join into a cross join.

    If the answers can be broadcast, pairs are generated and aggregated in the user's partition
    without a shuffle. The partition count scales with the pair count so that each partition fits
    in memory. Set ``exclude_self`` when the guests are stored users with their original ids.
    """
    answers = materialize(answers)
    hub_answers = broadcast_if_small(answers).selectExpr(
        "guest_id", "item_id AS hub_id", "rating AS guest_hub_rating"
    )
    moments = (
        join_co_ratings(
            answers,
            _get_non_hub_ratings(ratings, answers, blocking_keys),
            blocking_keys,
        )
        .join(hub_answers, ["guest_id", "hub_id"], "left")
        .groupBy("guest_id", "user_id", *blocking_keys, "hub_id")
        .agg(
            *moment_aggregates("user_rating", "guest_rating"),
            expr("max(user_hub_rating) AS user_hub_rating"),
            expr("max(guest_hub_rating) AS guest_hub_rating"),
        )
        .withColumns(add_observation("user_hub_rating", "guest_hub_rating"))
    )
    if exclude_self:
        moments = moments.where("guest_id != user_id")
    return moments_to_similarities(
        moments.where(col("n") >= min_overlap), blocking_keys
    )


def moments_to_similarities(
    moments: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert guest-user ``moment_aggregates`` to similarities, dropping undefined ones."""
    metric_cols = col("n").alias("overlap"), pearson().alias("similarity")
    return moments.where(is_correlation_defined()).select(
        "guest_id", "user_id", *extra_cols, *metric_cols
    )


def _get_answered_item_ratings(
    ratings: DataFrame, answers: DataFrame, blocking_keys: Sequence[str]
) -> DataFrame:
    """Return the ratings of answered items, each with its join fan-out as ``n_guests``."""
    join_keys = [*blocking_keys, "item_id"]
    guest_counts = broadcast_if_small(counts(answers, join_keys, "n_guests"))
    # Spark pushes a semi join, unlike an inner join, below the rating log's aggregation, so
    # unanswered items are never shuffled.
    return materialize(
        ratings.join(guest_counts, join_keys, "left_semi").join(guest_counts, join_keys)
    )


def _get_non_hub_ratings(
    ratings: DataFrame, answers: DataFrame, blocking_keys: Sequence[str]
) -> DataFrame:
    """Return non-hub ratings of answered items, adding ``hub_id`` and ``user_hub_rating``."""
    answered_ratings = _get_answered_item_ratings(ratings, answers, blocking_keys)
    n_rows = get_scan_row_count(answered_ratings) + _estimate_pair_count(
        answered_ratings
    )
    window = "OVER (PARTITION BY user_id ORDER BY n_guests DESC, item_id ROWS UNBOUNDED PRECEDING)"
    hub_exprs = (
        f"first(item_id) {window} AS hub_id",
        f"first(rating) {window} AS user_hub_rating",
    )
    return (
        spread(answered_ratings, "user_id", n_rows=n_rows)
        .selectExpr(*ratings.columns, *hub_exprs)
        .where("item_id != hub_id")
    )


def _estimate_pair_count(answered_ratings: DataFrame) -> int:
    """Estimate how many pairs the non-hub ratings produce, from a partition-sized user sample.

    The estimate only determines the number of tasks and does not affect the result.
    """
    stride = max(
        1,
        get_scan_row_count(answered_ratings)
        // settings.PARTITION_ROWS.get(answered_ratings.sparkSession),
    )
    sample_by_user = answered_ratings.where(
        hash_bucket(stride, "user_id") == 0
    ).groupBy("user_id")
    pair_counts = sample_by_user.agg(expr("sum(n_guests) - max(n_guests) AS n_pairs"))
    return stride * (pair_counts.agg(F.sum("n_pairs")).first()[0] or 0)


def _similarity_order() -> list[Column]:
    return [desc("similarity"), desc("overlap"), asc("user_id")]


def rank_neighbors(similarities: DataFrame) -> DataFrame:
    """Rank each guest's neighbors by similarity, breaking ties by larger overlap, then lower id."""
    return rank_within_groups(similarities, ["guest_id"], _similarity_order())


def get_top_neighbors(similarities: DataFrame, k: int) -> DataFrame:
    """Return each guest's top ``k`` neighbors, ranked as in ``rank_neighbors``."""
    return top_k_per_group(similarities, ["guest_id"], _similarity_order(), k)


def get_best_neighbor(
    similarities: DataFrame, min_similarity: float | None = None
) -> DataFrame:
    """Return each guest's top neighbor, with no threshold unless ``min_similarity`` is given."""
    if min_similarity is not None:
        similarities = similarities.where(col("similarity") >= min_similarity)
    return get_top_neighbors(similarities, 1).drop("rank")


def compute_pruning_loss(
    similarities: DataFrame, guest_clusters: DataFrame, user_clusters: DataFrame
) -> DataFrame:
    """Return each guest's candidate count and best neighbor, overall and within their cluster."""
    guests = guest_clusters.select(
        "guest_id", col("cluster_id").alias("guest_cluster_id")
    )
    with_clusters = similarities.join(
        user_clusters.select("user_id", "cluster_id"), "user_id"
    )
    in_cluster = col("cluster_id") == col("guest_cluster_id")
    candidate = struct(-col("similarity"), -col("overlap"), "user_id", "similarity")
    return (
        with_clusters.join(guests, "guest_id")
        .groupBy("guest_id")
        .agg(
            count("*").alias("n_candidates"),
            F.min(candidate).alias("best"),
            count_if(in_cluster).alias("n_cluster_candidates"),
            F.min(when(in_cluster, candidate)).alias("best_in_cluster"),
        )
        .select(
            "guest_id",
            "n_candidates",
            col("best.user_id").alias("best_user_id"),
            col("best.similarity").alias("best_similarity"),
            "n_cluster_candidates",
            col("best_in_cluster.user_id").alias("cluster_user_id"),
            col("best_in_cluster.similarity").alias("cluster_similarity"),
        )
    )
