"""User-based collaborative filtering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from reelkin.functions.correlation import CORRELATION_DECIMALS
from reelkin.operators.catalog import with_titles
from reelkin.operators.centers import Centers, assign_users, with_clusters
from reelkin.operators.cluster_stats import cluster_item_totals
from reelkin.operators.guests import filter_unseen_items
from reelkin.operators.joins import many_to_many_join, matching, spread
from reelkin.operators.neighbors import (
    get_best_neighbor,
    co_rated_means,
    compute_pearson_similarity,
    get_top_neighbors,
)
from reelkin.operators.ranking import (
    first_per_group,
    rank_within_groups,
    sort_rows,
    top_k_per_group,
)
from reelkin.operators.ratings import RATING_KEY, get_distinct_users
from reelkin.operators.shortlists import get_top_unseen_items
from reelkin.operators.vectors import build_dense_rating_matrix
from reelkin.workspace import materialize, materialize_all, release

_RECOMMENDATION_KEY = ["guest_id", "item_id"]


class ClusteredUsers:
    """Stored users and their cluster assignments, prepared for finding guests' neighbors.

    Pass ``assignments`` if they are already computed. With ``repeated_use``, users are assigned
    only once and their ratings are materialized in two copies, sorted by item and by user, so that
    a search reads only the ratings of the answered items and of the neighbors.
    """

    def __init__(
        self,
        ratings: DataFrame,
        centers: DataFrame,
        assignments: DataFrame | None = None,
        repeated_use: bool = False,
    ):
        # Materialized ratings have a known row count, which is used to size the partitioning by user.
        self._centers = Centers.of(centers)
        ratings = materialize(ratings)
        self._ratings, self._tagged = ratings, self._tag(
            ratings, "user_id", assignments
        )
        self._is_sorted = repeated_use
        if repeated_use:
            clustered = materialize(self._tagged)
            self._ratings, self._tagged = materialize_all(
                sort_rows(clustered, RATING_KEY).drop("cluster_id"),
                sort_rows(clustered, ["item_id", "cluster_id", "user_id"]),
            )
            release(clustered)

    def similarities(self, answers: DataFrame, **options) -> DataFrame:
        """Run ``compute_pearson_similarity`` with ``options`` on each guest and their cluster's users."""
        answers = materialize(self._tag(answers, "guest_id"))
        clustered = self._tagged
        if self._is_sorted:
            clustered = matching(clustered, answers, ["item_id", "cluster_id"])
        return compute_pearson_similarity(answers, clustered, ["cluster_id"], **options)

    def co_rated_means(self, answers: DataFrame) -> DataFrame:
        """Compute ``co_rated_means`` for each guest and the users in their cluster."""
        return co_rated_means(
            self._tag(answers, "guest_id"), self._tagged, ["cluster_id"]
        )

    def recommend(self, answers: DataFrame, include_unrated: bool = False) -> DataFrame:
        """Run ``recommend_from_neighbors`` with each guest's best neighbor in their cluster."""
        neighbors = materialize(get_best_neighbor(self.similarities(answers)))
        ratings = self._ratings
        if self._is_sorted and not include_unrated:
            ratings = matching(ratings, neighbors, ["user_id"])
        return recommend_from_neighbors(neighbors, ratings, answers, include_unrated)

    def candidates(self, answers: DataFrame, n_neighbors: int) -> DataFrame:
        """Return unseen items from each guest's top neighbors, keeping the top-ranked rater per item."""
        neighbors = get_top_neighbors(self.similarities(answers), n_neighbors)
        candidates = recommend_from_neighbors(neighbors, self._ratings, answers)
        return first_per_group(
            candidates.withColumnRenamed("rank", "place"),
            _RECOMMENDATION_KEY,
            ["place"],
        )

    def _tag(
        self, ratings: DataFrame, id_col: str, assignments: DataFrame | None = None
    ) -> DataFrame:
        if assignments is None:
            # With a sort-merge join, both sides are co-partitioned by id_col.
            assignments = assign_users(ratings, self._centers, id_col).hint("merge")
        return with_clusters(spread(ratings, id_col), assignments, id_col)


def recommend_from_neighbors(
    neighbors: DataFrame,
    ratings: DataFrame,
    answers: DataFrame,
    include_unrated: bool = False,
) -> DataFrame:
    """Join each row of ``neighbors`` to that user's ratings of items the guest has not seen.

    With ``include_unrated``, items rated only by other users are included with a rating of 0.
    """
    neighbors = materialize(neighbors)
    # Spark pushes this semi join below deduplication, so only the neighbors' rows are shuffled.
    neighbor_ratings = ratings.join(neighbors, "user_id", "left_semi")
    if include_unrated:
        items = ratings.select("item_id").distinct()
        neighbor_ratings = build_dense_rating_matrix(
            get_distinct_users(neighbors), neighbor_ratings, items
        )
    candidates = many_to_many_join(
        neighbor_ratings, neighbors, ["user_id"], "item_id", "guest_id"
    )
    return filter_unseen_items(candidates, answers)


def recommend_user_based(
    ratings: DataFrame,
    answers: DataFrame,
    catalog: DataFrame,
    centers: DataFrame,
    assignments: DataFrame | None = None,
    include_unrated: bool = False,
) -> DataFrame:
    """Recommend to each guest the unseen movies rated by the most similar user in their cluster."""
    recommendations = ClusteredUsers(ratings, centers, assignments).recommend(
        answers, include_unrated
    )
    columns = [
        "guest_id",
        "item_id",
        "cluster_id",
        "user_id",
        "similarity",
        "overlap",
        "rating",
    ]
    return with_titles(recommendations.select(*columns), catalog)


def recommend_from_weighted_neighbors(
    ratings: DataFrame, answers: DataFrame, n_neighbors: int = 20, top_n: int = 10
) -> DataFrame:
    """Return each guest's top unseen items by their neighbors' similarity-weighted mean rating."""
    answers = materialize(answers)
    similarity = col("similarity")
    similar_users = compute_pearson_similarity(answers, ratings).where(similarity > 0)
    neighbors = get_top_neighbors(similar_users, n_neighbors).select(
        "guest_id", "user_id", "similarity"
    )
    # Integer-valued weights make both sums exact, so ties do not depend on row order.
    weight = F.round(similarity * 10**CORRELATION_DECIMALS)
    score = F.round(F.sum(weight * col("rating")) / F.sum(weight), CORRELATION_DECIMALS)
    scored = (
        recommend_from_neighbors(neighbors, ratings, answers)
        .groupBy("guest_id", "item_id")
        .agg(score.alias("score"), count("*").alias("n_neighbors"))
    )
    top_items = top_k_per_group(
        scored, ["guest_id"], [desc("score"), desc("n_neighbors"), "item_id"], top_n
    )
    return top_items.select("guest_id", "rank", "item_id", "score", "n_neighbors")


def recommend_cluster_favorites(
    ratings: DataFrame, centers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Recommend to each user the unrated items with the highest rating sum in their cluster."""
    ratings = materialize(ratings)
    users = materialize(
        assign_users(ratings, centers).withColumnRenamed("n_items", "n_seen")
    )
    return recommend_group_favorites(ratings, users, users, top_n)


def recommend_group_favorites(
    ratings: DataFrame, assignments: DataFrame, users: DataFrame, top_n: int
) -> DataFrame:
    """Like ``recommend_cluster_favorites``, with given ``assignments``; ``users`` needs ``n_seen``."""
    totals = cluster_item_totals(ratings, assignments).withColumnRenamed(
        "total", "score"
    )
    ranked = rank_within_groups(
        totals.drop("n_raters"), ["cluster_id"], [desc("score"), "item_id"]
    )
    favorites = get_top_unseen_items(
        ranked, users, ratings, "user_id", "cluster_id", top_n
    )
    return favorites.select("user_id", "rank", "item_id", "cluster_id", "score")
