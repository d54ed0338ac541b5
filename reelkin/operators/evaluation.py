"""Train/test splits and evaluation of recommenders on held-out ratings."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import chain, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    pmod,
    sqrt,
    struct,
    when,
)

from reelkin.concurrency import run_concurrently
from reelkin.functions.distance import abs_distance, squared_diff
from reelkin.functions.hashing import hash_bucket, hash_fraction
from reelkin.functions.stars import clip_to_scale
from reelkin.operators.centers import assign_users
from reelkin.operators.cluster_stats import cluster_item_totals
from reelkin.operators.factors import FactorModel, fit_factor_grid
from reelkin.operators.joins import spread
from reelkin.operators.neighbors import get_best_neighbor, compute_pearson_similarity
from reelkin.operators.ratings import RATING_KEY, drop_zero_ratings
from reelkin.operators.user_based import recommend_from_neighbors
from reelkin.settings import DEFAULT_SEED
from reelkin.workspace import materialize

_HOLDOUT_MODULUS = 5


def split_ratings(
    ratings: DataFrame, train_fraction: float = 0.8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly label each rating's ``split`` as "train" or "test", deterministically per seed."""
    is_train = hash_fraction(lit(seed), *RATING_KEY) < train_fraction
    return ratings.withColumn("split", when(is_train, "train").otherwise("test"))


def split_holdout(
    ratings: DataFrame, user_col: str = "user_id"
) -> tuple[DataFrame, DataFrame]:
    """Split ratings into training and holdout sets using a rule that other tools can reproduce.

    A rating is held out if its user and item ids are congruent modulo 5.
    """
    is_holdout = pmod(user_col, _HOLDOUT_MODULUS) == pmod("item_id", _HOLDOUT_MODULUS)
    return ratings.where(~is_holdout), ratings.where(is_holdout)


def rmse(prediction: Column) -> Column:
    """Aggregate the root mean squared error against ``rating``, ignoring null predictions."""
    return sqrt(avg(squared_diff(prediction, col("rating"))))


def mae(prediction: Column) -> Column:
    """Aggregate the mean absolute error against ``rating``, ignoring null predictions."""
    return avg(abs_distance(prediction, col("rating")))


def predict_with_factors(model: FactorModel, test: DataFrame) -> DataFrame:
    """Add a ``prediction`` clipped to the rating scale; null for cold-start (``is_cold``) rows."""
    prediction = col("prediction")
    return model.predict(test).select(
        *test.columns,
        prediction.isNull().alias("is_cold"),
        clip_to_scale(prediction).alias("prediction"),
    )


def cross_validate_factors(
    ratings: DataFrame,
    ranks: Sequence[int],
    regularizations: Sequence[float],
    n_folds: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cross-validate each rank and regularization; ``is_best`` marks the lowest RMSE.

    Every rating is tested once. ``n_cold`` counts those whose user or item is missing from the
    training folds.
    """
    # Sorting by user reduces the size of every shuffle and intermediate table in the folds.
    by_user = spread(materialize(ratings), "user_id").sortWithinPartitions(*RATING_KEY)
    spark, ratings = ratings.sparkSession, materialize(by_user)
    fold_id = hash_bucket(n_folds, lit(seed), *RATING_KEY)
    grid = list(product(ranks, regularizations))

    def predict_fold(fold: int) -> list[DataFrame]:
        return [
            predict_with_factors(model, ratings.where(fold_id == fold)).withColumns(
                {"rank": lit(model.rank), "regularization": lit(model.regularization)}
            )
            for model in fit_factor_grid(
                ratings.where(fold_id != fold), grid, seed=seed
            )
        ]

    folds = run_concurrently(
        spark, [partial(predict_fold, fold) for fold in range(n_folds)]
    )
    param_cols = ["rank", "regularization"]
    prediction = col("prediction")
    metrics = materialize(
        reduce(DataFrame.unionByName, chain.from_iterable(folds))
        .groupBy(*param_cols)
        .agg(
            count(prediction).alias("n_tested"),
            count_if("is_cold").alias("n_cold"),
            rmse(prediction).alias("rmse"),
            mae(prediction).alias("mae"),
        )
    )
    sort_key = struct("rmse", *param_cols)
    return metrics.withColumn(
        "is_best", sort_key == metrics.agg(F.min(sort_key)).scalar()
    )


def evaluate_mean_baselines(
    train: DataFrame, test: DataFrame, centers: DataFrame
) -> DataFrame:
    """Compute error metrics for the "overall", "item" and per-"cluster" item mean baselines.

    A baseline with no ratings to average falls back to the previous one.
    """
    clusters = materialize(assign_users(train, centers).select("user_id", "cluster_id"))
    totals = materialize(cluster_item_totals(train, clusters))
    mean = F.sum("total") / F.sum("n_raters")
    item_means = materialize(totals.groupBy("item_id").agg(mean.alias("item_mean")))
    global_mean = lit(totals.agg(mean).first()[0]).cast("double")
    baselines = {
        "overall": global_mean,
        "item": coalesce("item_mean", global_mean),
        "cluster": coalesce(col("total") / col("n_raters"), "item_mean", global_mean),
    }
    metrics = (
        struct(
            lit(method).alias("method"),
            count("*").alias("n_test"),
            rmse(prediction).alias("rmse"),
            mae(prediction).alias("mae"),
        )
        for method, prediction in baselines.items()
    )
    return (
        test.join(clusters, "user_id", "left")
        .join(totals, ["cluster_id", "item_id"], "left")
        .join(item_means, "item_id", "left")
        .agg(array(*metrics).alias("errors"))
        .select(inline("errors"))
    )


def count_neighbor_hits(
    observed: DataFrame, holdout: DataFrame, ratings: DataFrame
) -> DataFrame:
    """For each guest with held-out items, count how many their best neighbor recommends."""
    observed = materialize(observed)
    join_keys = ["guest_id", "item_id"]
    neighbors = get_best_neighbor(compute_pearson_similarity(observed, ratings)).select(
        "guest_id", "user_id"
    )
    neighbors = materialize(neighbors)
    recommended = recommend_from_neighbors(neighbors, ratings, observed)
    recommended = recommended.select(*join_keys, lit(True).alias("is_recommended"))
    relevant = drop_zero_ratings(holdout).select(
        *join_keys, lit(True).alias("is_hidden")
    )
    return (
        recommended.join(relevant, join_keys, "full")
        .groupBy("guest_id")
        .agg(
            count("is_hidden").alias("n_hidden"),
            count("is_recommended").alias("n_recommended"),
            count_if(col("is_hidden") & col("is_recommended")).alias("n_hits"),
        )
        .where(col("n_hidden") > 0)
        .join(neighbors, "guest_id", "left")
        .select("guest_id", "user_id", "n_hidden", "n_recommended", "n_hits")
    )
