"""K-means on the users' rating vectors.

Centers are initialized to the means of random groups of users, which avoids wasting a center on an
outlier, and are refined with ``lloyd`` until convergence. The groups come from hashing user ids, so
the result is the same for the in-memory and join-based implementations, and for any partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from reelkin.concurrency import run_concurrently
from reelkin.functions.hashing import hash_bucket
from reelkin.operators.centers import CENTER_COLUMNS, MAX_CENTERS, Centers, assign_users
from reelkin.operators.cluster_stats import cluster_means, total_cost
from reelkin.operators.lloyd import (
    ClusteringResult,
    assign_in_memory,
    build_center_matrix,
    aggregate_cluster_stats,
    compute_group_means,
    refine_in_memory,
    refine_with_joins,
)
from reelkin.operators.passes import UserVectors
from reelkin.operators.ratings import get_distinct_users
from reelkin.operators.vectors import item_positions
from reelkin.settings import DEFAULT_SEED
from reelkin.workspace import materialize

DEFAULT_K = 10
MAX_ITERATIONS = 40
DISTANCE_MEASURE = "euclidean"

# Initialization is retried if all group means are equal, which can happen with very few users.
_MAX_INIT_ATTEMPTS = 6


@dataclass(frozen=True)
class ClusterModel:
    """Fitted centers, the item positions they were fitted over, and their sum of squared errors."""

    centers: DataFrame
    item_positions: DataFrame
    k: int
    cost: float
    measure: str = DISTANCE_MEASURE


def fit_user_clusters(
    ratings: DataFrame,
    k: int = DEFAULT_K,
    max_iter: int = MAX_ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> tuple[ClusterModel, DataFrame]:
    """Fit at most ``k`` centers and return the model and the users' cluster assignments."""
    _validate_fit_params(k, max_iter)
    user_vectors = UserVectors(ratings)
    if user_vectors.has_room_for(k):
        [(cluster_ids, result)] = _fit_in_memory(user_vectors, [k], max_iter, seed)
        centers = _matrix_to_centers_df(
            result.centers, user_vectors, cluster_id=cluster_ids
        )
        assignments = assign_in_memory(user_vectors, result.centers, cluster_ids)
        cost = (
            result.cost
            if result.is_final
            else aggregate_cluster_stats(user_vectors, [result.centers])[0].costs.sum()
        )
        item_indices = np.arange(len(user_vectors.item_ids), dtype=np.int32)
        positions = user_vectors.by_item(item_indices, [item_indices], "item_idx int")
    else:
        ratings = materialize(ratings)
        centers = _fit_with_joins(ratings, k, max_iter, seed)
        assignments = materialize(assign_users(ratings, centers).drop("n_items"))
        cost = total_cost(assignments)
        positions = item_positions(ratings).table
    return ClusterModel(centers, positions, k, float(cost)), assignments


def fit_centers_for_each_k(
    user_vectors: UserVectors,
    max_k: int,
    max_iter: int = MAX_ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the centers ``fit_user_clusters`` would fit for every ``k`` from 1 to ``max_k``."""
    k_values = range(1, max_k + 1)
    _validate_fit_params(sum(k_values), max_iter)
    if not user_vectors.has_room_for(sum(k_values)):
        ratings = materialize(user_vectors.ratings)
        jobs = [partial(_fit_with_joins, ratings, k, max_iter, seed) for k in k_values]
        results = zip(k_values, run_concurrently(ratings.sparkSession, jobs))
        return reduce(
            DataFrame.union, (df.selectExpr(f"{k} AS k", "*") for k, df in results)
        )

    cluster_ids, results = zip(*_fit_in_memory(user_vectors, k_values, max_iter, seed))
    centers = _matrix_to_centers_df(
        np.concatenate([result.centers for result in results]),
        user_vectors,
        k=np.repeat(k_values, [len(ids) for ids in cluster_ids]),
        cluster_id=np.concatenate(cluster_ids),
    )
    return centers.withColumn("k", col("k").cast("int"))


def refit_user_clusters(
    ratings: DataFrame, initial_centers: DataFrame, max_iter: int = MAX_ITERATIONS
) -> tuple[ClusterModel, DataFrame]:
    """Warm-start ``fit_user_clusters`` from given centers, keeping ids even of empty clusters."""
    ratings = materialize(ratings)
    initial_centers = initial_centers.select(*CENTER_COLUMNS)
    refined = materialize(
        refine_centers(ratings, initial_centers, max_iter).drop("n_users")
    )
    zero_centers = initial_centers.join(refined, "cluster_id", "left_anti")
    centers = materialize(refined.unionByName(zero_centers))
    assignments = materialize(assign_users(ratings, centers).drop("n_items"))
    k = initial_centers.select("cluster_id").distinct().count()
    cost = total_cost(assignments)
    return ClusterModel(centers, item_positions(ratings).table, k, cost), assignments


def refine_centers(
    ratings: DataFrame, initial_centers: DataFrame, max_iter: int = MAX_ITERATIONS
) -> DataFrame:
    """Run Lloyd iterations from the given centers until convergence or ``max_iter`` is reached.

    An empty cluster keeps its center. ``n_users`` is the cluster size in the last iteration.
    """
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1.")
    initial_centers = initial_centers.select(*CENTER_COLUMNS)
    user_vectors = UserVectors(ratings, initial_centers)
    indexed_centers = Centers.of(initial_centers)
    if user_vectors.has_room_for(len(indexed_centers.labels)):
        [result] = refine_in_memory(
            user_vectors, [build_center_matrix(indexed_centers, user_vectors)], max_iter
        )
        cluster_ids = np.array([label.cluster_id for label in indexed_centers.labels])
        refined = _matrix_to_centers_df(
            result.centers, user_vectors, cluster_id=cluster_ids, n_users=result.sizes
        )
    else:
        refined = refine_with_joins(
            materialize(ratings), initial_centers, max_iter
        ).where("weight != 0")
    return refined.select(*CENTER_COLUMNS, "n_users")


def _validate_fit_params(n_centers: int, max_iter: int) -> None:
    if not 1 <= n_centers <= MAX_CENTERS or max_iter < 1:
        raise ValueError(
            f"Fit from 1 to {MAX_CENTERS} centers in all, with max_iter at least 1."
        )


def _fit_in_memory(
    user_vectors: UserVectors, k_values: Sequence[int], max_iter: int, seed: int
) -> list[tuple[np.ndarray, ClusteringResult]]:
    """Return the cluster ids and fit result for each ``k``, sharing passes over the data."""
    init_by_k, pending_ks = {}, list(k_values)
    for attempt_seed in range(seed, seed + _MAX_INIT_ATTEMPTS):
        init_by_k |= zip(
            pending_ks,
            compute_group_means(
                user_vectors, xxhash64(lit(attempt_seed), "user_id"), pending_ks
            ),
        )
        pending_ks = [
            k for k in pending_ks if k > 1 and not np.ptp(init_by_k[k][1], axis=0).any()
        ]
        if not pending_ks:
            break
    cluster_ids, means = zip(*init_by_k.values())
    return list(zip(cluster_ids, refine_in_memory(user_vectors, means, max_iter)))


def _fit_with_joins(ratings: DataFrame, k: int, max_iter: int, seed: int) -> DataFrame:
    for attempt_seed in range(seed, seed + _MAX_INIT_ATTEMPTS):
        bucket = hash_bucket(k, lit(attempt_seed), "user_id")
        initial_centers = cluster_means(
            ratings, get_distinct_users(ratings).withColumn("cluster_id", bucket)
        )
        initial_centers = materialize(initial_centers.select(*CENTER_COLUMNS))
        if k == 1 or _has_distinct_centers(initial_centers):
            break
    return refine_with_joins(ratings, initial_centers, max_iter).select(*CENTER_COLUMNS)


def _has_distinct_centers(centers: DataFrame) -> bool:
    """Return whether the centers differ in at least one item weight."""
    n_centers = centers.select("cluster_id").distinct().count()
    return (
        not centers.groupBy("item_id", "weight")
        .count()
        .where(f"count < {n_centers}")
        .isEmpty()
    )


def _matrix_to_centers_df(
    matrix: np.ndarray, user_vectors: UserVectors, **labels: np.ndarray
) -> DataFrame:
    """Convert non-zero matrix weights to a DataFrame with ``item_id`` and integer row labels."""
    rows, positions = np.nonzero(matrix)
    columns = [matrix[rows, positions], *(label[rows] for label in labels.values())]
    schema = ", ".join(["weight double", *(f"{name} long" for name in labels)])
    return user_vectors.by_item(positions, columns, schema).select(
        *labels, "item_id", "weight"
    )
