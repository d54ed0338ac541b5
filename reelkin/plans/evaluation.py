"""Jobs that test the recommenders on ratings that were kept from them."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from reelkin.concurrency import run_concurrently
from reelkin.operators import backtests, evaluation
from reelkin.operators.band_fitting import fit_distance_bands
from reelkin.operators.band_scoring import select_best_band, score_guest_bands
from reelkin.operators.bands import assign_bands, distinct_sources
from reelkin.operators.centers import assign_users
from reelkin.operators.factors import DEFAULT_RANK, fit_factors
from reelkin.operators.guests import get_distinct_guests, filter_unseen_items
from reelkin.operators.item_based import join_band_items
from reelkin.operators.kmeans import fit_user_clusters
from reelkin.operators.ranking import top_k_per_group
from reelkin.operators.ratings import drop_zero_ratings
from reelkin.operators.user_based import ClusteredUsers, recommend_group_favorites
from reelkin.plans.inputs import Inputs
from reelkin.settings import DEFAULT_SEED
from reelkin.sources.results import write_report, write_results
from reelkin.workspace import materialize, resolve_output_dir


def split_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_share: float = 0.8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the ratings at random, write the training and test sets apart and report the sizes."""
    folder = resolve_output_dir(spark, output_dir)
    labeled = evaluation.split_ratings(
        Inputs(spark, data_dir).ratings(), train_share, seed
    )
    written = write_results(labeled, f"{folder}/ratings", partition_by=["split"])
    sizes = (
        count_if(col("split") == part).alias(f"n_{part}") for part in ("train", "test")
    )
    write_report(spark, f"{folder}/summary", **written.agg(*sizes).first().asDict())
    return written


def factor_holdout_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rank: int = DEFAULT_RANK,
) -> DataFrame:
    """Predict a held-out fifth of the ratings by a factorization of the rest; report the error."""
    folder = resolve_output_dir(spark, output_dir)
    train, test = evaluation.split_holdout(Inputs(spark, data_dir).ratings())
    predicted = evaluation.predict_with_factors(fit_factors(train, rank=rank), test)
    written = write_results(predicted, f"{folder}/predictions")
    figures = written.agg(
        count("*").alias("n_test"),
        count_if("is_cold").alias("n_cold"),
        evaluation.rmse(col("prediction")).alias("rmse"),
    )
    write_report(spark, f"{folder}/summary", **figures.first().asDict())
    return written


def tune_factor_model(
    spark: SparkSession,
    data_dir: str,
    ranks: Sequence[int] = (5, 10),
    regularizations: Sequence[float] = (0.15, 0.3),
    n_folds: int = 3,
) -> DataFrame:
    """Choose the factorization's rank and regularization by cross-validation."""
    ratings = Inputs(spark, data_dir).ratings()
    return evaluation.cross_validate_factors(ratings, ranks, regularizations, n_folds)


def holdout_error_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether the preset clusters predict held-out ratings better than plain means do."""
    inputs = Inputs(spark, data_dir)
    train, test = evaluation.split_holdout(materialize(inputs.ratings()))
    return evaluation.evaluate_mean_baselines(
        train, test, inputs.table("preset_centers")
    )


def neighbor_holdout_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hide a fifth of each guest's movies and count those that their best neighbor recovers."""
    inputs = Inputs(spark, data_dir)
    visible, hidden = evaluation.split_holdout(inputs.answers(), "guest_id")
    return evaluation.count_neighbor_hits(visible, hidden, inputs.ratings())


def backtest_recommendations(
    spark: SparkSession, data_dir: str, train_share: float = 0.8, top_n: int = 10
) -> DataFrame:
    """Test lists of cluster favorites from earlier ratings on later ones, beside popular movies."""
    inputs = Inputs(spark, data_dir)
    train, targets = backtests.split_by_time(inputs.table("ratings"), train_share)
    placed = assign_users(train, inputs.table("preset_centers"))
    placed = materialize(placed.withColumnRenamed("n_items", "n_seen"))
    targets = targets.join(placed, "user_id", "left_semi")

    def test(method: str, members: DataFrame) -> DataFrame:
        tested = members.join(targets, "user_id", "left_semi")
        lists = recommend_group_favorites(train, members, tested, top_n)
        quality = backtests.compute_ranking_metrics(lists, targets, "user_id", top_n)
        return quality.select(lit(method).alias("method"), "*")

    groupings = {"popular": placed.withColumn("cluster_id", lit(0)), "cluster": placed}
    popular, by_cluster = run_concurrently(
        spark, [partial(test, *case) for case in groupings.items()]
    )
    return popular.union(by_cluster).withColumnRenamed("n_people", "n_users")


def compare_recommenders(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Train both recommenders and test their top lists on the same hidden answers of the guests.

    A fifth of the answers is hidden, and the listed movies seen among them are the targets. The
    user-based list is ordered by the neighbor's rating, and the item-based one by distance.
    """
    inputs = Inputs(spark, data_dir)
    catalog = inputs.titles()
    visible, hidden = evaluation.split_holdout(
        materialize(inputs.answers()), "guest_id"
    )
    targets = materialize(
        drop_zero_ratings(hidden).join(catalog, "item_id", "left_semi")
    )
    visible = materialize(visible.join(targets, "guest_id", "left_semi"))

    def user_based() -> DataFrame:
        ratings = materialize(inputs.ratings())
        model, assignments = fit_user_clusters(ratings)
        users = ClusteredUsers(ratings, model.centers, materialize(assignments))
        return users.recommend(visible).withColumn("order", -col("rating"))

    def item_based() -> DataFrame:
        chain = inputs.chain()
        banded = assign_bands(chain, fit_distance_bands(chain))
        sources = materialize(distinct_sources(banded))
        scores = score_guest_bands(
            get_distinct_guests(targets), visible, banded, sources
        )
        offered = join_band_items(
            select_best_band(scores, person="guest_id"), sources, "guest_id"
        )
        return filter_unseen_items(offered, visible).withColumnRenamed(
            "distance", "order"
        )

    def test(recommend: Callable[[], DataFrame]) -> DataFrame:
        listed = recommend().join(catalog, "item_id", "left_semi")
        lists = materialize(
            top_k_per_group(listed, ["guest_id"], ["order", "item_id"], top_n)
        )
        quality = backtests.compute_ranking_metrics(lists, targets, "guest_id", top_n)
        named = quality.select(lit(recommend.__name__).alias("recommender"), "*")
        return backtests.with_coverage(named, lists, "guest_id", catalog.count())

    first, second = run_concurrently(
        spark, [partial(test, user_based), partial(test, item_based)]
    )
    return first.union(second).withColumnRenamed("n_people", "n_guests")
