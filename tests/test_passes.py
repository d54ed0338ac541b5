"""Tests for training passes over user vectors with an in-memory model."""

import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle

from reelkin.operators import als
from reelkin.operators.lloyd import (
    aggregate_cluster_stats,
    nearest_centers,
    refine_in_memory,
)
from reelkin.operators.passes import Block, UserVectors
from reelkin.operators.vectors import build_item_index
from reelkin.settings import MODEL_CELLS
from reelkin.small_tables import create_df_from_columns
from tests.comparing import to_sorted_rows
from tests.datasets import RATINGS_SCHEMA


@pytest.fixture(scope="module")
def matrix():
    """Return a user-item rating matrix where all users rated item 0 and user 0 rated all items."""
    rng = np.random.default_rng(1)
    is_rated = rng.random((60, 1_500)) < 0.01
    is_rated[0] = is_rated[:, 0] = True
    return is_rated * rng.integers(1, 11, is_rated.shape) / 2


@pytest.fixture(scope="module")
def users(spark, matrix):
    nonzero_indices = np.nonzero(matrix)
    return UserVectors(
        create_df_from_columns(
            spark, [*nonzero_indices, matrix[nonzero_indices]], RATINGS_SCHEMA
        )
    )


@pytest.mark.parametrize("cells", ["1000000", "10000"], ids=["few tasks", "many tasks"])
def test_cluster_stats_are_exact_regardless_of_partitioning(
    users, matrix, configure, cells
):
    configure(
        {MODEL_CELLS.key: cells, "spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    )
    models = [matrix[1:3], matrix[3:7]]
    for centers, stats in zip(
        models, aggregate_cluster_stats(users, models), strict=True
    ):
        squared_distances = np.square(matrix - centers[:, None]).sum(axis=2)
        assignments = len(centers) - 1 - squared_distances[::-1].argmin(axis=0)
        is_member = assignments == np.arange(len(centers))[:, None]
        assert np.array_equal(stats.sizes, is_member.sum(axis=1))
        assert np.array_equal(stats.stars, is_member @ matrix)
        assert np.array_equal(stats.costs, (is_member * squared_distances).sum(axis=1))


def test_models_trained_in_shared_passes_match_standalone_training(users, matrix):
    initial_center_sets = [matrix[:1], matrix[1:5] / 2]
    for initial_centers, batched_model in zip(
        initial_center_sets,
        refine_in_memory(users, initial_center_sets, 40),
        strict=True,
    ):
        [standalone_model] = refine_in_memory(users, [initial_centers], 40)
        assert np.array_equal(batched_model.centers, standalone_model.centers)


def test_each_pass_performs_one_als_iteration(users, matrix):
    def collect_factors(factors_df):
        return np.array([factors for _, factors in to_sorted_rows(factors_df)])

    def solve_ridge(ratings, fixed_factors, reg_param):
        features = fixed_factors[ratings > 0]
        gram = features.T @ features + reg_param * len(features) * np.eye(
            fixed_factors.shape[1]
        )
        return np.linalg.solve(gram, features.T @ ratings[ratings > 0])

    param_grid = [als.AlsParams(1, 0.1), als.AlsParams(3, 0.5)]
    item_index = build_item_index(users.ratings)
    one_iter_models, two_iter_models = (
        als.fit_als(users.ratings, item_index, param_grid, n, seed=3) for n in (1, 2)
    )
    for (_, reg_param), before, after in zip(
        param_grid, one_iter_models, two_iter_models, strict=True
    ):
        item_factors = collect_factors(before.items)
        user_factors = np.array(
            [solve_ridge(row, item_factors, reg_param) for row in matrix]
        )
        assert np.allclose(collect_factors(before.users), user_factors)
        assert np.allclose(
            collect_factors(after.items),
            [solve_ridge(row, user_factors, reg_param) for row in matrix.T],
        )


def test_pickled_task_runs_without_the_package_installed():
    block = Block(1, users=np.array([0]), items=np.array([1]), stars=np.array([4.0]))
    pickled_task = cloudpickle.dumps((nearest_centers, block, np.eye(2)))
    script = (
        "import pickle, sys; sys.modules['reelkin'] = None;"
        "function, *arguments = pickle.load(sys.stdin.buffer); print(function(*arguments)[0])"
    )
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=pickled_task
        ).strip()
        == b"[1]"
    )
