"""Silhouette scores for user clusters, using squared Euclidean distance.

A user's score is ``(b - a) / max(a, b)``, where ``a`` is the mean squared distance to the other
members of their cluster and ``b`` is the mean squared distance to the members of the nearest other
cluster. No pairwise distances are computed: the mean squared distance to a cluster's members is
derived from their mean vector and their mean squared norm.
"""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    count,
    expr,
    get,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from reelkin.concurrency import run_concurrently
from reelkin.operators.centers import CENTER_COLUMNS, Centers, nearest_cluster
from reelkin.operators.cluster_stats import cluster_means, cluster_sizes
from reelkin.operators.lloyd import (
    build_center_matrix,
    aggregate_cluster_stats,
    nearest_centers,
)
from reelkin.operators.passes import Block, UserVectors
from reelkin.small_tables import to_array_literal, create_df_from_columns
from reelkin.workspace import materialize

_CLUSTER_KEY = ["model_id", "cluster_id"]


def compare_clusterings(user_vectors: UserVectors, centers: DataFrame) -> DataFrame:
    """Evaluate several sets of centers, keyed by ``model_id``, in shared passes over the data.

    Returns each non-empty cluster's ``n_users``, ``cost`` and mean ``silhouette``, which is null
    if the model has no other cluster. ``user_vectors`` must index every item in ``centers``.
    """
    prepare_centers = partial(Centers.of, centers.select("model_id", *CENTER_COLUMNS))
    prepared_centers, _ = run_concurrently(
        centers.sparkSession, [prepare_centers, lambda: user_vectors.item_ids]
    )
    if user_vectors.has_room_for(len(prepared_centers.labels)):
        return _compare_in_memory(user_vectors, prepared_centers)
    return _compare_with_joins(materialize(user_vectors.ratings), prepared_centers)


def compute_silhouette(ratings: DataFrame, centers: DataFrame) -> DataFrame:
    """Compute ``n_users`` and the mean ``silhouette`` for each non-empty cluster."""
    user_vectors = UserVectors(ratings, centers)
    scores = compare_clusterings(user_vectors, centers.withColumn("model_id", lit(0)))
    return scores.select("cluster_id", "n_users", "silhouette")


def _compare_in_memory(user_vectors: UserVectors, centers: Centers) -> DataFrame:
    model_ids, cluster_ids = zip(*centers.labels)
    models = np.split(
        build_center_matrix(centers, user_vectors),
        np.flatnonzero(np.diff(model_ids)) + 1,
    )
    model_stats = aggregate_cluster_stats(user_vectors, models)
    model_args = [
        (model, stats.sizes, stats.norms, stats.means())
        for model, stats in zip(models, model_stats)
    ]
    shapes = [stats.sizes.shape for stats in model_stats]
    score_sums = np.concatenate(
        user_vectors.add_up(_sum_silhouette_scores, model_args, shapes)
    )
    sizes = np.concatenate([stats.sizes for stats in model_stats])
    costs = np.concatenate([stats.costs for stats in model_stats])
    mean_scores = pa.array(score_sums / np.maximum(sizes, 1), mask=np.isnan(score_sums))
    return create_df_from_columns(
        user_vectors.ratings.sparkSession,
        [model_ids, cluster_ids, sizes, costs, mean_scores],
        "model_id int, cluster_id long, n_users long, cost double, silhouette double",
    ).where("n_users > 0")


def _sum_silhouette_scores(
    block: Block,
    centers: np.ndarray,
    sizes: np.ndarray,
    norms: np.ndarray,
    means: np.ndarray,
) -> np.ndarray:
    """Sum the silhouette scores per cluster; return NaNs if fewer than two clusters are non-empty."""
    if np.count_nonzero(sizes) < 2:
        return np.full(len(centers), np.nan)
    labels, _ = nearest_centers(block, centers)
    mean_norms = np.where(sizes > 0, norms / np.maximum(sizes, 1), np.inf)
    sq_dists = block.norms() - 2 * block.dots(means) + mean_norms[:, None]

    assigned_idx = (labels, np.arange(block.n_users))
    n_others = sizes[labels] - 1
    intra_dist = sq_dists[assigned_idx] * (n_others + 1) / np.maximum(n_others, 1)
    sq_dists[assigned_idx] = np.inf
    inter_dist = sq_dists.min(axis=0)
    max_dist = np.maximum(intra_dist, inter_dist)
    is_valid = (n_others > 0) & (max_dist > 0)
    return np.bincount(
        labels[is_valid],
        (inter_dist - intra_dist)[is_valid] / max_dist[is_valid],
        len(centers),
    )


def _compare_with_joins(ratings: DataFrame, centers: Centers) -> DataFrame:
    assignments = materialize(
        _compute_distances_by_model(ratings, centers).select(
            "user_id",
            "model_id",
            nearest_cluster(col("squared"), col("cluster_ids")).alias("cluster_id"),
            array_min("squared").alias("cost"),
            "norm",
        )
    )
    mean_norms = assignments.groupBy(*_CLUSTER_KEY).agg(avg("norm").alias("mean_norm"))
    means = (
        cluster_means(ratings, assignments, _CLUSTER_KEY)
        .drop("n_raters")
        .join(mean_norms, _CLUSTER_KEY)
    )
    means = Centers.of(materialize(means))
    means_with_norms = replace(means, norms=[label.mean_norm for label in means.labels])
    distances = (
        _compute_distances_by_model(ratings, means_with_norms)
        .join(assignments, ["user_id", "model_id"])
        .join(materialize(cluster_sizes(assignments, _CLUSTER_KEY)), _CLUSTER_KEY)
    )
    return distances.groupBy(*_CLUSTER_KEY).agg(
        count("*").alias("n_users"),
        F.sum("cost").alias("cost"),
        avg(_silhouette_score()).alias("silhouette"),
    )


def _compute_distances_by_model(ratings: DataFrame, centers: Centers) -> DataFrame:
    """Return one row per user and model, with ``squared`` distances to the model's ``cluster_ids``."""
    model_ids = [label.model_id for label in centers.labels]
    slices = [
        (model_id, model_ids.index(model_id) + 1, model_ids.count(model_id))
        for model_id in sorted(set(model_ids))
    ]
    return (
        centers.measure(ratings)
        .select(
            "*", inline(to_array_literal(slices, "model_id int, first int, size int"))
        )
        .select(
            "user_id",
            "model_id",
            "norm",
            F.slice("squared", "first", "size").alias("squared"),
            F.slice(centers.cluster_ids(), "first", "size").alias("cluster_ids"),
        )
    )


def _silhouette_score() -> Column:
    """Compute a user's silhouette from their mean ``squared`` distances to each cluster's members."""
    assigned_dist = expr("squared[array_position(cluster_ids, cluster_id) - 1]")
    intra_dist = assigned_dist * expr("try_divide(n_users, n_users - 1)")
    nearest, second_nearest = (get(sort_array("squared"), i) for i in range(2))
    inter_dist = when(assigned_dist == nearest, second_nearest).otherwise(nearest)
    score = try_divide(inter_dist - intra_dist, greatest(intra_dist, inter_dist))
    return when(size("squared") > 1, zeroifnull(score))
