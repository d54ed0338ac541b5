"""Lloyd's algorithm on the users' rating vectors, starting from given centers.

Each user is assigned to the nearest center (ties go to the highest index), then each center is
updated to the mean of its cluster; an empty cluster keeps its center. Centers that fit in memory
are stored as a matrix with one row per center and one column per item. Otherwise they stay in a
DataFrame, and each iteration is a join.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from reelkin.operators.centers import CENTER_COLUMNS, RESOLUTION, Centers, assign_users
from reelkin.operators.cluster_stats import cluster_means, cluster_sizes
from reelkin.operators.passes import Block, UserVectors
from reelkin.workspace import materialize, release

# Relative weight changes up to this size are floating-point noise from summation order.
_RELATIVE_TOLERANCE = 1e-13


class ClusteringResult(NamedTuple):
    """A center matrix, with the cluster sizes and cost measured before its last update.

    ``is_final`` means that the update changed nothing, so the sizes and cost match these centers.
    """

    centers: np.ndarray
    sizes: np.ndarray
    cost: float
    is_final: bool


class ClusterStats(NamedTuple):
    """Per-cluster user counts and sums of squared norms, squared errors and ratings by item."""

    sizes: np.ndarray
    norms: np.ndarray
    costs: np.ndarray
    stars: np.ndarray

    def means(self) -> np.ndarray:
        """Return each cluster's mean vector, or zeros for an empty cluster."""
        return self.stars / np.maximum(self.sizes, 1)[:, None]


def build_center_matrix(centers: Centers, user_vectors: UserVectors) -> np.ndarray:
    """Build a matrix with one row per center, in label order, and one column per item position."""
    weights_table = centers.weights.toArrow()
    weights = pc.list_flatten(weights_table["weights"]).fill_null(0).to_numpy()
    matrix = np.zeros((len(centers.labels), len(user_vectors.item_ids)))
    positions = np.searchsorted(
        user_vectors.item_ids, weights_table["item_id"].to_numpy()
    )
    matrix[:, positions] = weights.reshape(-1, len(matrix)).T
    return matrix


def nearest_centers(block: Block, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index of each user's nearest center and the squared distance to it."""
    raw_sq_dists = (
        block.norms()
        - 2 * block.dots(centers)
        + np.square(centers).sum(axis=1, keepdims=True)
    )
    sq_dists = np.maximum(0, np.rint(raw_sq_dists / RESOLUTION) * RESOLUTION)
    return len(centers) - 1 - sq_dists[::-1].argmin(axis=0), sq_dists.min(axis=0)


def assign_in_memory(
    user_vectors: UserVectors, centers: np.ndarray, ids: np.ndarray
) -> DataFrame:
    """Return the ``cluster_id`` of each user's nearest center and the ``distance`` to it."""
    return user_vectors.by_user(
        _assign_block, (centers, ids), "cluster_id long, distance double"
    )


def _assign_block(
    block: Block, centers: np.ndarray, ids: np.ndarray
) -> dict[str, np.ndarray]:
    nearest, sq_dists = nearest_centers(block, centers)
    return {"cluster_id": ids[nearest], "distance": np.sqrt(sq_dists)}


def compute_group_means(
    user_vectors: UserVectors, user_hash: Column, k_values: Sequence[int]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each ``k``, return the ids and means of the non-empty ``user_hash % k`` groups."""
    shapes = [(k, 1 + len(user_vectors.item_ids)) for k in k_values]
    totals = user_vectors.add_up(_compute_group_sums, shapes, shapes, label=user_hash)
    nonempty_groups = [np.flatnonzero(sums[:, 0]) for sums in totals]
    return [
        (ids, sums[ids, 1:] / sums[ids, :1])
        for ids, sums in zip(nonempty_groups, totals)
    ]


def _compute_group_sums(block: Block, k: int, width: int) -> np.ndarray:
    groups = block.labels % k
    sizes = np.bincount(groups, minlength=k)
    return np.column_stack([sizes, _sum_ratings_by_group(block, groups, k, width - 1)])


def _sum_ratings_by_group(
    block: Block, groups: np.ndarray, k: int, n_items: int
) -> np.ndarray:
    flat_indices = groups[block.users] * n_items + block.items
    return np.bincount(flat_indices, block.stars, k * n_items).reshape(k, n_items)


def aggregate_cluster_stats(
    user_vectors: UserVectors, models: Sequence[np.ndarray], packed: bool = False
) -> list[ClusterStats]:
    """Compute ``ClusterStats`` for several center matrices in a single ``add_up`` pass."""
    # Each center's row holds its size, squared norm sum and cost, then one rating sum per item.
    shapes = [(len(centers), 3 + len(user_vectors.item_ids)) for centers in models]
    totals = user_vectors.add_up(
        _compute_block_stats, [(centers,) for centers in models], shapes, packed=packed
    )
    return [
        ClusterStats(sums[:, 0].astype(np.int64), sums[:, 1], sums[:, 2], sums[:, 3:])
        for sums in totals
    ]


def _compute_block_stats(block: Block, centers: np.ndarray) -> np.ndarray:
    (k, n_items), (nearest, sq_dists) = centers.shape, nearest_centers(block, centers)
    stats = (
        np.bincount(nearest, values, k) for values in (None, block.norms(), sq_dists)
    )
    return np.column_stack([*stats, _sum_ratings_by_group(block, nearest, k, n_items)])


def refine_in_memory(
    user_vectors: UserVectors, initial_matrices: Sequence[np.ndarray], max_iter: int
) -> list[ClusteringResult]:
    """Refine several center matrices in shared passes, each until convergence or ``max_iter``."""
    results = {}
    unconverged = dict(enumerate(initial_matrices))
    for _ in range(max_iter):
        current, unconverged = unconverged, {}
        for i, stats in zip(
            current,
            aggregate_cluster_stats(user_vectors, list(current.values()), packed=True),
        ):
            updated = np.where(stats.sizes[:, None] > 0, stats.means(), current[i])
            converged = np.allclose(
                updated, current[i], rtol=_RELATIVE_TOLERANCE, atol=0
            )
            results[i] = ClusteringResult(
                updated, stats.sizes, stats.costs.sum(), converged
            )
            if not converged:
                unconverged[i] = updated
        if not unconverged:
            break
    return list(results.values())


def refine_with_joins(
    ratings: DataFrame, initial_centers: DataFrame, max_iter: int
) -> DataFrame:
    """Refine a DataFrame of centers until convergence or ``max_iter``, adding ``n_users``."""
    centers = materialize(initial_centers.select(*CENTER_COLUMNS))
    for _ in range(max_iter):
        old_centers = centers.select(*CENTER_COLUMNS)
        assignments = materialize(
            assign_users(ratings, old_centers).select("user_id", "cluster_id")
        )
        updated = cluster_means(ratings, assignments).drop("n_raters")
        empty_clusters = old_centers.join(
            cluster_sizes(assignments), "cluster_id", "left_anti"
        )
        new_centers = materialize(
            updated.unionByName(empty_clusters.withColumn("n_users", lit(0)))
        )
        converged = _has_converged(old_centers, new_centers)
        release(centers, assignments)
        centers = new_centers
        if converged:
            break
    return centers


def _has_converged(old_centers: DataFrame, new_centers: DataFrame) -> bool:
    joined = new_centers.join(
        old_centers.withColumnRenamed("weight", "old"),
        ["cluster_id", "item_id"],
        "full",
    )
    old = zeroifnull("old")
    new = zeroifnull("weight")
    return joined.where(F.abs(new - old) > _RELATIVE_TOLERANCE * F.abs(old)).isEmpty()
