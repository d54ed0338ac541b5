"""Approximate nearest neighbor search for all stored users, without an all-pairs comparison.

Similarity is at most 1, so a user's search can stop at the first match within the tolerance of 1.

Two users who have only two movies in common, and prefer the same one, correlate perfectly. Each
user is therefore first compared with two short-history users who share one of their pairwise
preferences, which resolves nearly all users. For the rest, the candidates are the representatives
of all their preferences and the users next to them in signature order. A signature (SimHash) holds
the signs of random projections of the centered ratings; the more two users correlate, the more bits
match (Charikar, "Similarity estimation techniques from rounding algorithms", 2002). The signature
candidates with the smallest Hamming distance are scored exactly.

The search window then doubles until a ``TARGET_RECALL`` fraction of all users have a match within
the tolerance of their best neighbor. Recall is estimated with an exact search on a sample of the
unresolved users. The less informative the signatures, the closer the cost gets to all pairs.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    explode,
    expr,
    lit,
    min_by,
    shiftright,
    xxhash64,
)

from reelkin.functions.correlation import moment_aggregates
from reelkin.functions.hashing import explode_buckets, hash_bucket, hash_fraction
from reelkin.operators.joins import broadcast_if_small, spread, tiled_join
from reelkin.operators.neighbors import (
    get_best_neighbor,
    moments_to_similarities,
    compute_pearson_similarity,
)
from reelkin.operators.ranking import add_row_index, top_k_per_group
from reelkin.operators.ratings import count_item_raters
from reelkin.workspace import (
    materialize_iteration,
    materialize,
    release,
    get_scan_row_count,
)

TARGET_RECALL = 0.9

# Increasing any of these finds better neighbors at a higher compute cost.
_ANCHORS_PER_USER = 2
_SIGNATURES_PER_USER = 32
_INITIAL_WINDOW_SIZE = 8
_CANDIDATES_PER_WINDOW_STEP = 12

_RECALL_SAMPLE_SIZE = 400
_SIGNATURE_BITS = 24
# Users adjacent in signature order are grouped into blocks of this size for the join.
_STRETCH = 16
_PREFERENCE_KEY = ["anchor_id", "item_id", "prefers_anchor"]
_USER_PAIR_KEY = ["guest_id", "user_id"]


def find_approx_neighbors(ratings: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Find a ``neighbor_id`` per user, aiming for a ``similarity`` within ``tolerance`` of the best."""
    ratings = materialize(ratings)
    preferences = materialize(
        _build_pairwise_preferences(
            ratings, broadcast_if_small(count_item_raters(ratings))
        )
    )
    representatives = _select_preference_representatives(preferences)
    grouped_candidates = _generate_preference_candidates(
        _rename_user_to_guest(preferences), representatives
    ).groupBy("guest_id", "half")
    initial_scores = _similarities(
        materialize(
            grouped_candidates.agg(*_min_length_aggs()).select(*_USER_PAIR_KEY)
        ),
        ratings,
    )
    neighbors = materialize(
        get_best_neighbor(initial_scores, min_similarity=1 - tolerance)
    )

    # Users without a preference have constant ratings, so their correlation is undefined.
    eligible_users = materialize(preferences.select("user_id").distinct())
    unresolved_users = materialize(
        _rename_user_to_guest(eligible_users).join(neighbors, "guest_id", "left_anti")
    )
    if not unresolved_users.isEmpty():
        signatures = materialize(_compute_signatures(ratings, eligible_users))
        preference_pairs = _generate_preference_candidates(
            _filter_to_guests(preferences, unresolved_users), representatives
        ).select(*_USER_PAIR_KEY)
        fallback_neighbors = _search_with_expanding_window(
            ratings,
            signatures,
            unresolved_users,
            preference_pairs,
            neighbors.count(),
            tolerance,
        )
        neighbors = neighbors.unionByName(fallback_neighbors)
    return neighbors.selectExpr(
        "guest_id AS user_id", "user_id AS neighbor_id", "similarity", "overlap"
    )


def _search_with_expanding_window(
    ratings: DataFrame,
    signs: DataFrame,
    guests: DataFrame,
    preference_pairs: DataFrame,
    n_resolved: int,
    tolerance: float,
) -> DataFrame:
    """Find neighbors for ``guests`` until recall, counting resolved users, is ``TARGET_RECALL``."""
    n_guests = get_scan_row_count(guests)
    reach = _INITIAL_WINDOW_SIZE
    generate_candidates = partial(
        _generate_signature_candidates, signs, _rank_by_signature(signs), guests
    )
    scored_pairs = materialize(
        preference_pairs.union(generate_candidates(reach)).distinct()
    )
    neighbors = materialize(get_best_neighbor(_similarities(scored_pairs, ratings)))
    if n_resolved >= TARGET_RECALL * (n_resolved + n_guests):
        return neighbors

    shuffled_guests = guests.orderBy(xxhash64("guest_id", lit("audit")), "guest_id")
    sample_ratings = _rename_user_to_guest(ratings).join(
        shuffled_guests.limit(_RECALL_SAMPLE_SIZE), "guest_id", "left_semi"
    )
    exact_neighbors = materialize(
        get_best_neighbor(
            compute_pearson_similarity(sample_ratings, ratings, exclude_self=True)
        )
    )
    if n_guests <= _RECALL_SAMPLE_SIZE:
        return exact_neighbors
    targets = exact_neighbors.select(
        "guest_id", (col("similarity") - tolerance).alias("target")
    )
    max_misses = (1 - TARGET_RECALL) * (
        exact_neighbors.count() + n_resolved * _RECALL_SAMPLE_SIZE / n_guests
    )
    while reach < n_resolved + n_guests:
        comparison = targets.join(neighbors, "guest_id", "left")
        n_misses = comparison.where("similarity IS NULL OR similarity < target").count()
        # Add two standard errors as a margin for sampling error.
        if n_misses + 2 * math.sqrt(n_misses) <= max_misses:
            break
        reach *= 2
        new_pairs = materialize(generate_candidates(reach).subtract(scored_pairs))
        neighbors = materialize_iteration(
            neighbors,
            get_best_neighbor(neighbors.unionByName(_similarities(new_pairs, ratings))),
        )
        scored_pairs = materialize_iteration(
            scored_pairs, scored_pairs.union(new_pairs)
        )
        release(new_pairs)
    return neighbors


def _rename_user_to_guest(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("user_id", "guest_id")


def _filter_to_guests(df: DataFrame, guests: DataFrame) -> DataFrame:
    """Keep the rows of users in ``guests``, renaming ``user_id`` to ``guest_id``."""
    return _rename_user_to_guest(df).join(
        broadcast_if_small(guests), "guest_id", "left_semi"
    )


def _build_pairwise_preferences(
    ratings: DataFrame, rater_counts: DataFrame
) -> DataFrame:
    """Compare each user's ratings of their most popular items (anchors) with their other ratings."""
    user_window = """OVER (
        PARTITION BY user_id ORDER BY n_raters DESC, item_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )"""
    anchor_exprs = (
        f"nth_value(item_id, {n}) {user_window}, nth_value(rating, {n}) {user_window}"
        for n in range(1, _ANCHORS_PER_USER + 1)
    )
    anchor_structs = ", ".join(f"struct({anchor})" for anchor in anchor_exprs)
    return (
        spread(ratings, "user_id")
        .join(rater_counts, "item_id")
        .selectExpr(
            "*",
            f"count(*) {user_window} AS n_items",
            f"array({anchor_structs}) AS anchors",
        )
        .selectExpr("*", "inline(anchors) AS (anchor_id, anchor_rating)")
        .where("anchor_rating != rating")
        .withColumn("prefers_anchor", expr("anchor_rating > rating"))
        .select("user_id", "n_items", *_PREFERENCE_KEY)
    )


def _min_length_aggs() -> list[Column]:
    return [
        min_by("user_id", "length").alias("user_id"),
        F.min("length").alias("length"),
    ]


def _select_preference_representatives(preferences: DataFrame) -> DataFrame:
    """For each preference, select the users who share it and have the fewest ratings.

    One is taken from each of two hash buckets (``half``), so a representative also gets a candidate.
    """
    candidates = preferences.withColumns(
        {
            "half": hash_bucket(2, "user_id"),
            "length": col("n_items") + hash_fraction("user_id"),
        }
    )
    return broadcast_if_small(
        candidates.groupBy(*_PREFERENCE_KEY, "half").agg(*_min_length_aggs())
    )


def _generate_preference_candidates(
    preferences: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Pair each guest with the ``representatives`` of their preferences, excluding self-pairs."""
    return preferences.join(representatives, _PREFERENCE_KEY).where(
        "guest_id != user_id"
    )


def _compute_signatures(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Compute each user's ``signs`` array, with one SimHash signature per hash table (``kind``)."""
    centered_rating = col("rating") - avg("rating").over(Window.partitionBy("user_id"))
    user_ratings = spread(
        ratings, "user_id", n_rows=get_scan_row_count(ratings) * _SIGNATURES_PER_USER
    )
    user_ratings = user_ratings.join(users, "user_id", "left_semi")
    exploded = user_ratings.withColumn("rating", centered_rating).select(
        "*", explode_buckets(_SIGNATURES_PER_USER).alias("kind")
    )
    exploded = exploded.withColumn("signs", xxhash64("kind", "item_id"))
    bit_exprs = (
        f"if(sum(if(getbit(signs, {n}) = 1, rating, -rating)) > 1e-9, {1 << n}, 0)"
        for n in range(_SIGNATURE_BITS)
    )
    # Store the kind in the high bits so that signatures sort by kind first.
    signature = expr(
        " + ".join([f"shiftleft(int(kind), {_SIGNATURE_BITS})", *bit_exprs])
    )
    signatures = exploded.groupBy("user_id", "kind").agg(signature.alias("signature"))
    pivot_exprs = (
        expr(f"max(if(kind = {n}, signature, 0))") for n in range(_SIGNATURES_PER_USER)
    )
    return signatures.groupBy("user_id").agg(array(*pivot_exprs).alias("signs"))


def _rank_by_signature(signs: DataFrame) -> DataFrame:
    """Return each user's position (``place``) in signature order, for each ``kind``."""
    kind = shiftright("signature", _SIGNATURE_BITS).cast("long").alias("kind")
    signatures = signs.select("user_id", explode("signs").alias("signature"))
    order = ["signature", xxhash64(kind, "user_id"), "user_id"]
    ranked, _ = add_row_index(
        signatures, order, "place", get_scan_row_count(signs) * _SIGNATURES_PER_USER
    )
    return ranked.select("user_id", kind, "place")


def _generate_signature_candidates(
    signs: DataFrame, places: DataFrame, guests: DataFrame, reach: int
) -> DataFrame:
    """Pair each guest with the closest users by Hamming distance within ``reach`` positions.

    Nearby users share the longest signature prefix, so the window acts as an LSH bucket that adapts
    to the density of users.
    """
    n_positions = get_scan_row_count(signs) * _SIGNATURES_PER_USER
    n_pairs = get_scan_row_count(guests) * _SIGNATURES_PER_USER * 2 * reach
    block_range = (
        f"sequence((place - {reach}) div {_STRETCH}, (place + {reach}) div {_STRETCH})"
    )
    probes = _filter_to_guests(places, guests).selectExpr(
        "guest_id", "kind", "place AS own_place", f"explode({block_range}) AS stretch"
    )
    pivot_exprs = (
        expr(f"max(if(place % {_STRETCH} = {n}, user_id, NULL))")
        for n in range(_STRETCH)
    )
    user_blocks = places.groupBy("kind", expr(f"place div {_STRETCH} AS stretch"))
    user_blocks = user_blocks.agg(array(*pivot_exprs).alias("user_ids"))
    candidates = (
        probes.join(user_blocks, ["kind", "stretch"])
        .selectExpr("*", "posexplode(user_ids) AS (step, user_id)")
        .where(
            f"abs(stretch * {_STRETCH} + step - own_place) <= {reach} AND guest_id != user_id"
        )
    )
    candidates = spread(
        candidates.select(*_USER_PAIR_KEY), "user_id", n_rows=n_pairs + n_positions
    ).distinct()

    guest_signatures = broadcast_if_small(
        _filter_to_guests(signs, guests).withColumnRenamed("signs", "own")
    )
    distance_exprs = (
        f"bit_count(own[{n}] ^ signs[{n}])" for n in range(_SIGNATURES_PER_USER)
    )
    hamming_distance = expr(" + ".join(distance_exprs))
    distances = (
        candidates.join(signs, "user_id")
        .join(guest_signatures, "guest_id")
        .select(*_USER_PAIR_KEY, hamming_distance.alias("gap"))
    )
    distances = spread(distances, "guest_id", n_rows=n_pairs)
    order = [asc("gap"), asc("user_id")]
    return top_k_per_group(
        distances, ["guest_id"], order, reach * _CANDIDATES_PER_WINDOW_STEP
    ).select(*_USER_PAIR_KEY)


def _similarities(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute Pearson similarity for the given pairs only, allowing for skew on ``user_id``."""
    guests, users = (pairs.select(id_col).distinct() for id_col in _USER_PAIR_KEY)
    guest_ratings = _filter_to_guests(ratings, guests).withColumnRenamed(
        "rating", "guest_rating"
    )
    user_ratings = ratings.join(broadcast_if_small(users), "user_id", "left_semi")
    pair_ratings = tiled_join(pairs, user_ratings, ["user_id"], "guest_id", "item_id")
    join_keys = ["guest_id", "item_id"]
    n_rows = get_scan_row_count(ratings) + get_scan_row_count(pairs)
    co_ratings = spread(pair_ratings, *join_keys, n_rows=n_rows).join(
        spread(guest_ratings, *join_keys, n_rows=n_rows), join_keys
    )
    by_pair = spread(co_ratings.drop("item_id"), "guest_id", n_rows=n_rows).groupBy(
        *_USER_PAIR_KEY
    )
    return moments_to_similarities(
        by_pair.agg(*moment_aggregates("guest_rating", "rating"))
    )
