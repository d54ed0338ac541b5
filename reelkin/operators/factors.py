"""Matrix factorization of the ratings.

A predicted rating is the dot product of two factor vectors laid out as

    user  (1,     bias, taste ...)
    item  (level, 1,    taste ...)

Most users rate too few movies to estimate latent factors reliably. The item baseline (``level``)
and the user ``bias`` are damped means, which dominate the prediction in that case. The latent
factors (``taste``) are fitted to the residuals.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_repeat,
    broadcast,
    col,
    count,
    expr,
    zeroifnull,
)

from reelkin.functions.vectors import unrolled_dot
from reelkin.operators import als
from reelkin.operators.joins import broadcast_if_small, can_broadcast, spread
from reelkin.operators.vectors import build_item_index
from reelkin.settings import DEFAULT_SEED
from reelkin.workspace import materialize, materialize_all, get_scan_row_count

DEFAULT_RANK = 10
DEFAULT_REGULARIZATION = 0.15
DEFAULT_ITERATIONS = 6

# Number of neutral pseudo-ratings added when computing item baselines and user biases.
DAMPING = 3.0

_N_BASELINE_FACTORS = 2


@dataclass(frozen=True)
class FactorModel:
    """Fitted ``factors`` for ``users`` and ``items``, with the hyperparameters used."""

    users: DataFrame
    items: DataFrame
    rank: int
    regularization: float

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the unclipped ``prediction`` to each row; null for an unknown user or item."""
        users = self.users.withColumnRenamed("factors", "user_factors")
        with_factors = pairs.join(users, "user_id", "left").join(
            self.items, "item_id", "left"
        )
        prediction = unrolled_dot("user_factors", "factors", self.rank)
        return with_factors.select(*pairs.columns, prediction.alias("prediction"))

    def item_tastes(self) -> DataFrame:
        """Return item ``factors`` without the baseline terms, which reflect overall quality."""
        latent = F.slice(
            "factors", _N_BASELINE_FACTORS + 1, self.rank - _N_BASELINE_FACTORS
        )
        return self.items.withColumn("factors", latent)


def fit_factors(
    ratings: DataFrame,
    rank: int = DEFAULT_RANK,
    regularization: float = DEFAULT_REGULARIZATION,
    max_iter: int = DEFAULT_ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> FactorModel:
    """Fit factors of length ``rank``, including two entries for the item baseline and user bias."""
    [model] = fit_factor_grid(ratings, [(rank, regularization)], max_iter, seed)
    users, items = materialize_all(model.users, model.items)
    return replace(model, users=users, items=items)


def fit_factor_grid(
    ratings: DataFrame,
    param_grid: Sequence[tuple[int, float]],
    max_iter: int = DEFAULT_ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> list[FactorModel]:
    """Fit a model per (rank, regularization) in ``param_grid``, sharing passes over the ratings.

    The models are meant to be evaluated once, so their factors are not materialized.
    """
    if min(rank for rank, _ in param_grid) <= _N_BASELINE_FACTORS:
        raise ValueError(f"rank must be at least {_N_BASELINE_FACTORS + 1}.")
    if min(regularization for _, regularization in param_grid) <= 0 or max_iter <= 0:
        raise ValueError("regularization and max_iter must be positive.")
    ratings = materialize(ratings)
    index = build_item_index(ratings)
    baselines = broadcast_if_small(_levels(index.table))
    bias = F.sum(expr("rating - level")) / (count("*") + DAMPING)
    biases = materialize(
        ratings.join(baselines, "item_id").groupBy("user_id").agg(bias.alias("bias"))
    )
    n_ratings = get_scan_row_count(ratings)
    with_bias = spread(ratings, "user_id").join(biases, "user_id")
    residuals = with_bias.join(baselines, "item_id").selectExpr(
        "user_id", "item_id", "rating - level - bias AS rating"
    )

    def build_model(
        latent: als.AlsFactors, rank: int, regularization: float
    ) -> FactorModel:
        users = spread(latent.users, "user_id", n_rows=n_ratings).join(
            biases, "user_id"
        )
        items = latent.items.join(baselines, "item_id")
        # Unless the items are broadcast, a user's factors are shuffled once for each prediction.
        if can_broadcast(items, index.size * rank):
            items = broadcast(items)
        return FactorModel(
            users.selectExpr("user_id", "concat(array(1, bias), taste) AS factors"),
            items.selectExpr("item_id", "concat(array(level, 1), taste) AS factors"),
            rank,
            float(regularization),
        )

    als_params = [
        als.AlsParams(rank - _N_BASELINE_FACTORS, float(reg))
        for rank, reg in param_grid
    ]
    als_factors = als.fit_als(residuals, index, als_params, max_iter, seed, n_ratings)
    return [
        build_model(latent, *params) for latent, params in zip(als_factors, param_grid)
    ]


def _levels(items: DataFrame) -> DataFrame:
    """Compute each item's baseline ``level``: its ``mean_rating`` shrunk to the global mean."""
    n_raters = col("n_raters")
    total = expr("n_raters * mean_rating")
    mean = items.agg(zeroifnull(F.sum(total) / F.sum(n_raters))).first()[0]
    return items.select(
        "item_id", ((total + DAMPING * mean) / (n_raters + DAMPING)).alias("level")
    )


def fold_in_users(
    model: FactorModel, ratings: DataFrame, user_col: str = "guest_id"
) -> DataFrame:
    """Fit ``factors`` for new users from their ratings, holding the item factors fixed."""
    l2_penalty = col("n_rows") * float(model.regularization)
    penalties = array_prepend(
        array_repeat(l2_penalty, model.rank - _N_BASELINE_FACTORS), DAMPING
    )
    solved = als.solve_ridge_by_key(
        ratings.join(model.items, "item_id"),
        user_col,
        inputs=F.slice("factors", 2, model.rank - 1),
        target=col("rating") - col("factors")[0],
        penalties=penalties,
    )
    return solved.select(user_col, array_prepend("solution", 1.0).alias("factors"))
