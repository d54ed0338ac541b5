"""Alternating least squares (ALS) matrix factorization of ``user_id, item_id, rating``.

Minimizes the squared error with an L2 penalty on each factor vector, weighted by its number of
ratings. Item factors are initialized from hashes of the item ids. Each iteration solves for the
user factors and then the item factors, and the user factors are solved once more at the end.

If the item factors fit in memory, an iteration is a single shuffle-free pass: each task solves for
its own users and sums their contributions to the items' normal equations. Otherwise it takes one
join and one aggregation per side. Both strategies give the same factors, up to rounding error.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    col,
    count,
    lit,
    pandas_udf,
)

from reelkin.functions.hashing import hash_fraction
from reelkin.functions.vectors import outer
from reelkin.operators.passes import Block, UserVectors
from reelkin.operators.ranking import IndexedTable
from reelkin.workspace import materialize_iteration, materialize

_FACTORS_SCHEMA = "taste array<double>"


class AlsParams(NamedTuple):
    """ALS hyperparameters: the number of latent factors and the regularization strength."""

    size: int
    regularization: float


class AlsFactors(NamedTuple):
    """User and item factors, with columns ``user_id, taste`` and ``item_id, taste``."""

    users: DataFrame
    items: DataFrame


def fit_als(
    ratings: DataFrame,
    item_index: IndexedTable,
    param_grid: Sequence[AlsParams],
    max_iter: int,
    seed: int,
    n_ratings: int | None = None,
) -> list[AlsFactors]:
    """Fit one model per parameter set. ``item_index`` is ``build_item_index`` of the ratings."""
    user_vectors = UserVectors(ratings, n_ratings=n_ratings)
    if user_vectors.has_room_for(
        sum(len(_normal_equation_terms(params.size)) for params in param_grid)
    ):
        return _fit_with_block_passes(
            user_vectors, item_index, param_grid, max_iter, seed
        )
    ratings = materialize(ratings)
    return [
        _fit_with_joins(ratings, item_index, params, max_iter, seed)
        for params in param_grid
    ]


def _init_item_factors(
    item_index: IndexedTable, n_factors: int, seed: int
) -> DataFrame:
    initial_values = (
        hash_fraction(lit(seed), "item_id", lit(i)) - 0.5 for i in range(n_factors)
    )
    return item_index.table.select("item_id", array(*initial_values).alias("taste"))


def _fit_with_block_passes(
    user_vectors: UserVectors,
    item_index: IndexedTable,
    param_grid: Sequence[AlsParams],
    max_iter: int,
    seed: int,
) -> list[AlsFactors]:
    n_items = item_index.size
    shapes = [
        (len(_normal_equation_terms(n_factors)), n_items) for n_factors, _ in param_grid
    ]
    initial = _init_item_factors(
        item_index, max(n_factors for n_factors, _ in param_grid), seed
    ).toArrow()
    initial = initial.sort_by("item_id")["taste"].combine_chunks().flatten().to_numpy()
    item_factors = [
        initial.reshape(n_items, -1).T[:n_factors].copy() for n_factors, _ in param_grid
    ]
    penalties = [params.regularization for params in param_grid]
    for _ in range(max_iter):
        equations = user_vectors.add_up(
            _build_item_equations, list(zip(item_factors, penalties)), shapes
        )
        item_factors = [
            _solve_normal_equations(sums, *params)
            for sums, params in zip(equations, param_grid)
        ]
    return [
        AlsFactors(
            user_vectors.by_user(
                _compute_user_factor_columns, (factors, penalty), _FACTORS_SCHEMA
            ),
            user_vectors.by_item(
                np.arange(n_items), [_to_list_array(factors)], _FACTORS_SCHEMA
            ),
        )
        for factors, penalty in zip(item_factors, penalties)
    ]


def _normal_equation_terms(n_factors: int) -> list[tuple[int, int]]:
    """Return the index pairs into ``(*inputs, target, 1)`` whose products ridge regression sums."""
    return [(i, j) for i in range(n_factors) for j in range(i, n_factors + 1)] + [
        (n_factors + 1, n_factors + 1)
    ]


def _build_normal_equations(
    group_indices: np.ndarray, n_groups: int, inputs: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Sum the ``_normal_equation_terms`` by group (user or item), with one column per group."""
    augmented = [*inputs, targets, np.ones(len(targets))]
    terms = _normal_equation_terms(len(inputs))
    return np.stack(
        [
            np.bincount(group_indices, augmented[i] * augmented[j], n_groups)
            for i, j in terms
        ]
    )


def _solve_normal_equations(
    sums: np.ndarray, n_factors: int, regularization: float
) -> np.ndarray:
    """Solve the systems from ``_build_normal_equations``, returning one column per group."""
    i, j = np.transpose(_normal_equation_terms(n_factors))
    gram = np.zeros((sums.shape[1], n_factors + 2, n_factors + 2))
    gram[:, i, j] = gram[:, j, i] = sums.T
    penalties = regularization * gram[:, -1:, -1:] * np.eye(n_factors)
    lhs = gram[:, :n_factors, :n_factors] + penalties
    rhs = gram[:, :n_factors, n_factors:-1]
    return np.ascontiguousarray(np.linalg.solve(lhs, rhs)[:, :, 0].T)


def _solve_user_factors(
    block: Block, items: np.ndarray, regularization: float
) -> np.ndarray:
    sums = _build_normal_equations(
        block.users, block.n_users, items.take(block.items, axis=1), block.stars
    )
    return _solve_normal_equations(sums, len(items), regularization)


def _compute_user_factor_columns(
    block: Block, items: np.ndarray, regularization: float
) -> dict[str, pa.Array]:
    return {"taste": _to_list_array(_solve_user_factors(block, items, regularization))}


def _build_item_equations(
    block: Block, items: np.ndarray, regularization: float
) -> np.ndarray:
    user_factors = _solve_user_factors(block, items, regularization)
    return _build_normal_equations(
        block.items, items.shape[1], user_factors.take(block.users, axis=1), block.stars
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per column."""
    offsets = np.arange(0, matrix.size + 1, len(matrix), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.T.ravel())


def _fit_with_joins(
    ratings: DataFrame,
    item_index: IndexedTable,
    params: AlsParams,
    max_iter: int,
    seed: int,
) -> AlsFactors:
    penalties = array_repeat(col("n_rows") * params.regularization, params.size)

    def solve_factors(
        group_key: str, join_key: str, fixed_factors: DataFrame
    ) -> DataFrame:
        joined = ratings.join(fixed_factors, join_key)
        solved = solve_ridge_by_key(
            joined, group_key, col("taste"), col("rating"), penalties
        )
        return solved.withColumnRenamed("solution", "taste")

    item_factors = materialize(_init_item_factors(item_index, params.size, seed))
    user_factors = materialize(solve_factors("user_id", "item_id", item_factors))
    for _ in range(max_iter):
        item_factors = materialize_iteration(
            item_factors, solve_factors("item_id", "user_id", user_factors)
        )
        user_factors = materialize_iteration(
            user_factors, solve_factors("user_id", "item_id", item_factors)
        )
    return AlsFactors(user_factors, item_factors)


def solve_ridge_by_key(
    df: DataFrame, key: str, inputs: Column, target: Column, penalties: Column
) -> DataFrame:
    """Fit a ridge regression of ``target`` on the array ``inputs`` per key, as ``solution``.

    ``penalties`` has one entry per input and may reference the key's ``n_rows``. Spark partially
    aggregates the normal equations before the shuffle, so key skew is not a problem.
    """

    @pandas_udf("array<double>")
    def solve_udf(equations: pd.Series, diagonals: pd.Series) -> pd.Series:
        ridge = np.stack(diagonals)
        n_features = ridge.shape[1]
        systems = np.stack(equations).reshape(-1, n_features, n_features + 1)
        lhs = systems[:, :, :-1] + ridge[:, :, None] * np.eye(n_features)
        return pd.Series(list(np.linalg.solve(lhs, systems[:, :, -1:])[:, :, 0]))

    terms = array_to_vector(outer(inputs, array_append(inputs, target)))
    sums = df.groupBy(key).agg(
        vector_to_array(Summarizer.sum(terms)).alias("equations"),
        count("*").alias("n_rows"),
    )
    return sums.select(key, solve_udf("equations", penalties).alias("solution"))
