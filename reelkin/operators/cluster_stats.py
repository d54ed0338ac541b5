"""Summary statistics for user clusters: sizes, means, sums of squared errors and drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, sqrt, zeroifnull

from reelkin.functions.distance import squared_diff
from reelkin.operators.ratings import counts
from reelkin.workspace import materialize


def cluster_sizes(
    assignments: DataFrame, group_cols: Sequence[str] = ("cluster_id",)
) -> DataFrame:
    """Count the users in each non-empty cluster as ``n_users``."""
    return counts(assignments, group_cols, "n_users")


def find_largest_cluster(assignments: DataFrame) -> int | None:
    """Return the id of the largest cluster (ties: lowest id), or ``None`` if there are no users."""
    largest = cluster_sizes(assignments).orderBy(desc("n_users"), "cluster_id").first()
    return largest.cluster_id if largest else None


def cluster_item_totals(
    ratings: DataFrame,
    assignments: DataFrame,
    group_cols: Sequence[str] = ("cluster_id",),
) -> DataFrame:
    """Compute the rating count ``n_raters`` and rating sum ``total`` per cluster and item."""
    clustered_ratings = ratings.join(
        assignments.select("user_id", *group_cols), "user_id"
    )
    return clustered_ratings.groupBy(*group_cols, "item_id").agg(
        count("*").alias("n_raters"), F.sum("rating").alias("total")
    )


def cluster_means(
    ratings: DataFrame,
    assignments: DataFrame,
    group_cols: Sequence[str] = ("cluster_id",),
) -> DataFrame:
    """Compute each cluster's mean vector, averaging item ``weight`` over all ``n_users``."""
    totals = cluster_item_totals(ratings, assignments, group_cols)
    with_sizes = totals.join(cluster_sizes(assignments, group_cols), list(group_cols))
    return with_sizes.withColumn("weight", col("total") / col("n_users")).drop("total")


def _sum_squared_errors() -> Column:
    return zeroifnull(F.sum(col("distance") * col("distance")))


def total_cost(assignments: DataFrame) -> float:
    """Return the sum of squared distances from all users to their assigned centers."""
    return assignments.agg(_sum_squared_errors()).first()[0]


def clustering_cost(assignments: DataFrame, centers: DataFrame) -> DataFrame:
    """Return each center's ``n_users`` and sum of squared errors ``cost``, plus ``total_cost``."""
    costs = assignments.groupBy("cluster_id").agg(
        count("*").alias("n_users"), _sum_squared_errors().alias("cost")
    )
    clusters = centers.select("cluster_id").distinct()
    costs = materialize(clusters.join(costs, "cluster_id", "left").fillna(0))
    return costs.withColumn("total_cost", costs.agg(F.sum("cost")).scalar())


def cluster_drift(
    old_centers: DataFrame,
    old_assignments: DataFrame,
    centers: DataFrame,
    assignments: DataFrame,
) -> DataFrame:
    """Compute each cluster's ``old_n_users``, ``n_users``, ``n_stayed`` and center ``shift``."""
    old_centers = old_centers.withColumnRenamed("weight", "old_weight")
    by_cluster = centers.join(old_centers, ["cluster_id", "item_id"], "full").groupBy(
        "cluster_id"
    )
    squared_shift = squared_diff(zeroifnull("weight"), zeroifnull("old_weight"))
    drift = by_cluster.agg(sqrt(F.sum(squared_shift)).alias("shift"))

    old_assignments = materialize(old_assignments)
    unchanged = assignments.join(
        old_assignments, ["user_id", "cluster_id"], "left_semi"
    )
    cohorts = {
        "old_n_users": old_assignments,
        "n_users": assignments,
        "n_stayed": unchanged,
    }
    for name, users in cohorts.items():
        drift = drift.join(counts(users, ["cluster_id"], name), "cluster_id", "left")
    return drift.select(
        "cluster_id", *(zeroifnull(name).alias(name) for name in cohorts), "shift"
    )
