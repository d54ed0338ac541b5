"""Jobs for user similarity and nearest-neighbor search."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import neighbors
from reelkin.operators.centers import Centers, assign_users
from reelkin.operators.neighbor_search import find_approx_neighbors
from reelkin.operators.user_based import ClusteredUsers
from reelkin.plans.inputs import Inputs
from reelkin.workspace import materialize


def co_rated_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-rated item count and mean ratings for each guest-user pair in a cluster."""
    inputs = Inputs(spark, data_dir)
    users = ClusteredUsers(inputs.ratings(), inputs.table("preset_centers"))
    return users.co_rated_means(inputs.answers())


def pearson_similarity(
    spark: SparkSession, data_dir: str, min_overlap: int = 2
) -> DataFrame:
    """Compute the Pearson similarity for every guest-user pair where it is defined."""
    inputs = Inputs(spark, data_dir)
    return neighbors.compute_pearson_similarity(
        inputs.answers(), inputs.ratings(), min_overlap=min_overlap
    )


def rank_cluster_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users in each guest's preset cluster by similarity."""
    inputs = Inputs(spark, data_dir)
    users = ClusteredUsers(inputs.ratings(), inputs.table("preset_centers"))
    ranked_neighbors = neighbors.rank_neighbors(users.similarities(inputs.answers()))
    return ranked_neighbors.select(
        "guest_id", "user_id", "rank", "similarity", "overlap"
    )


def best_cluster_neighbors(
    spark: SparkSession, data_dir: str, min_overlap: int = 2
) -> DataFrame:
    """Return the most similar user in each guest's preset cluster.

    The user is returned even if the guest has already seen every item they rated.
    """
    inputs = Inputs(spark, data_dir)
    users = ClusteredUsers(inputs.ratings(), inputs.table("preset_centers"))
    return neighbors.get_best_neighbor(
        users.similarities(inputs.answers(), min_overlap=min_overlap)
    )


def cluster_pruning_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each guest's best in-cluster neighbor with their best neighbor among all users."""
    inputs = Inputs(spark, data_dir)
    ratings = materialize(inputs.ratings())
    guest_ratings = materialize(inputs.answers())
    preset_centers = Centers.of(inputs.table("preset_centers"))
    return neighbors.compute_pruning_loss(
        neighbors.compute_pearson_similarity(guest_ratings, ratings),
        materialize(assign_users(guest_ratings, preset_centers, "guest_id")),
        materialize(assign_users(ratings, preset_centers)),
    )


def approx_user_neighbors(
    spark: SparkSession, data_dir: str, tolerance: float = 0.05
) -> DataFrame:
    """Find an approximate nearest neighbor for every stored user."""
    return find_approx_neighbors(Inputs(spark, data_dir).ratings(), tolerance)
