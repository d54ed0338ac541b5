"""Tests for matrix factorization accuracy and the outputs derived from its factors."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from reelkin.operators import factor_scoring
from reelkin.operators.factor_scoring import find_similar_items, get_top_items
from reelkin.operators.factors import DAMPING, fit_factors
from reelkin.operators.joins import spread
from reelkin.plans import evaluation, factors
from reelkin.settings import MODEL_CELLS, SCORE_TILE_ROWS
from reelkin.small_tables import create_df_from_rows
from reelkin.sources.models import load_factor_model
from tests import brute_force
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.datasets import RATINGS_SCHEMA, read_rows, write_tables


def load_user_ratings(data_dir):
    return brute_force.deduplicate_ratings(read_rows(data_dir, "ratings"))


def collect_vectors(df):
    return {key: np.array(values) for key, values in to_sorted_rows(df)}


def compute_top_n_items(queries, items, excluded, top_n=10):
    rows = []
    for key, query in queries.items():
        scores = {
            item: float(query @ items[item])
            for item in items
            if item not in excluded[key]
        }
        top_items = sorted(scores, key=lambda item: (-round(scores[item], 12), item))[
            :top_n
        ]
        rows += [
            (key, rank, item, scores[item]) for rank, item in enumerate(top_items, 1)
        ]
    return rows


def root_mean_square(values):
    return np.sqrt(np.mean(np.square(values)))


def make_polarized_ratings():
    """Return ratings of 5 if user and item IDs differ in parity, else 1. No user rates both 0 and 2."""
    rng = random.Random(2)
    return [
        (user, item, 5.0 if (user + item) % 2 else 1.0, None)
        for user in range(120)
        for item in rng.sample([n for n in range(16) if n != 2 * (user // 60)], 10)
    ]


@pytest.mark.parametrize(
    "limits",
    [{}, {MODEL_CELLS.key: "100000"}, {MODEL_CELLS.key: "0"}],
    ids=["few items", "many tasks", "many items"],
)
def test_loaded_factors_fit_training_ratings(spark, small_dir, configure, limits):
    configure(limits)
    rows = to_sorted_rows(factors.fit_rating_factors(spark, small_dir))

    vectors = {(side, key): np.array(values) for side, key, values in rows}
    ratings = brute_force.flat(load_user_ratings(small_dir))
    keys = {("user", user) for user, _, _ in ratings} | {
        ("item", item) for _, item, _ in ratings
    }
    assert [row[:2] for row in rows] == sorted(keys)
    assert all(
        len(values) == 10 and np.isfinite(values).all() for values in vectors.values()
    )
    errors = [
        vectors["user", user] @ vectors["item", item] - rating
        for user, item, rating in ratings
    ]
    assert root_mean_square(errors) < 0.75 * np.std([rating for *_, rating in ratings])


def test_recommendations_match_saved_factors(spark, odd_dir, tmp_path, both_strategies):
    recommendations_df = factors.factor_recommendations(spark, odd_dir, str(tmp_path))

    model = load_factor_model(spark, f"{tmp_path}/model")
    expected = compute_top_n_items(
        collect_vectors(model.users),
        collect_vectors(model.items),
        load_user_ratings(odd_dir),
    )
    assert_same_rows(recommendations_df, expected)


def test_recommended_movies_are_rated_above_average(spark, small_dir):
    ratings = brute_force.flat(load_user_ratings(small_dir))
    ratings_by_item = brute_force.to_nested_dict(
        (item, user, rating) for user, item, rating in ratings
    )
    recommendations = to_sorted_rows(factors.factor_recommendations(spark, small_dir))
    recommended_mean = np.mean(
        [
            np.mean(list(ratings_by_item[item].values()))
            for _, _, item, _ in recommendations
        ]
    )
    assert recommended_mean > np.mean([rating for *_, rating in ratings])


def test_guest_factors_match_ridge_regression_on_item_factors(spark, odd_dir, tmp_path):
    recommendations_df = factors.factor_guest_recommendations(
        spark, odd_dir, str(tmp_path)
    )

    model = load_factor_model(spark, f"{tmp_path}/model")
    items = collect_vectors(model.items)
    guest_ratings = brute_force.deduplicate_ratings(
        r for r in read_rows(odd_dir, "guest_ratings") if r[1] in items
    )
    guest_factors = {}
    for guest, ratings in guest_ratings.items():
        features = np.array([items[item][1:] for item in ratings])
        targets = np.array(
            [rating - items[item][0] for item, rating in ratings.items()]
        )
        penalty = np.diag([DAMPING] + [model.regularization * len(ratings)] * 8)
        guest_factors[guest] = np.r_[
            1, np.linalg.solve(features.T @ features + penalty, features.T @ targets)
        ]
    saved_df = spark.read.parquet(f"{tmp_path}/guest_factors")
    assert_same_rows(
        saved_df, [(guest, vector.tolist()) for guest, vector in guest_factors.items()]
    )
    assert_same_rows(
        recommendations_df, compute_top_n_items(guest_factors, items, guest_ratings)
    )


def test_holdout_rmse_beats_global_mean_baseline(spark, medium_dir, tmp_path):
    rows = to_sorted_rows(
        evaluation.factor_holdout_predictions(spark, medium_dir, str(tmp_path))
    )

    ratings = brute_force.flat(load_user_ratings(medium_dir))
    train = [row for row in ratings if row[0] % 5 != row[1] % 5]
    assert [row[:3] for row in rows] == sorted(set(ratings) - set(train))
    users, items, train_ratings = zip(*train)
    users, items = set(users), set(items)
    for user, item, _, is_cold, prediction in rows:
        assert is_cold == (user not in users or item not in items)
        assert prediction is None if is_cold else 0.5 <= prediction <= 5

    holdout_ratings, predictions = np.array(
        [(row[2], row[4]) for row in rows if not row[3]]
    ).T
    rmse = root_mean_square(holdout_ratings - predictions)
    assert rmse < 0.8 * root_mean_square(holdout_ratings - np.mean(train_ratings))
    assert spark.read.json(f"{tmp_path}/summary").first().rmse == pytest.approx(rmse)


def test_holdout_ratings_do_not_leak_into_predictions(spark, tmp_path):
    modified_ratings = [
        (u, i, 3.0 if u % 5 == i % 5 else rating, ts)
        for u, i, rating, ts in make_polarized_ratings()
    ]
    original_df, modified_df = (
        evaluation.factor_holdout_predictions(
            spark, write_tables(tmp_path / name, ratings=rows)
        )
        for name, rows in [
            ("first", make_polarized_ratings()),
            ("second", modified_ratings),
        ]
    )
    assert_same_rows(original_df.drop("rating"), modified_df.drop("rating"))


def test_finds_similar_movies_without_common_raters(spark, tmp_path):
    movies = [(item, f"Movie {item}", None) for item in range(15)]
    data_dir = write_tables(tmp_path, ratings=make_polarized_ratings(), movies=movies)
    similar_df = factors.factor_similar_items(spark, data_dir, top_n=7).where(
        "src % 2 = 0"
    )
    even_ids = range(0, 15, 2)
    expected = [
        (src, dst, f"Movie {dst}") for src in even_ids for dst in even_ids if src != dst
    ]
    assert_same_rows(similar_df.select("src", "dst", "title"), expected)


def test_cross_validation_rejects_excessive_regularization(spark, tmp_path):
    data_dir = write_tables(tmp_path, ratings=make_polarized_ratings())
    trials = evaluation.tune_factor_model(spark, data_dir, [3], [0.05, 50], n_folds=2)
    low_reg, high_reg = trials.orderBy("regularization").collect()
    assert low_reg.is_best and not high_reg.is_best
    assert low_reg.rmse < 1 and high_reg.rmse > 2
    assert low_reg.n_tested + low_reg.n_cold == len(make_polarized_ratings())


def test_top_items_break_ties_by_lowest_item_id(spark, both_strategies):
    rng = random.Random(4)
    queries, items = (
        {key: np.array([rng.randrange(-2, 3) for _ in range(2)], float) for key in keys}
        for keys in (range(150), range(-5, 35))
    )
    excluded = {key: rng.sample([*items, 999], key % 42) for key in queries}

    def create_factors_df(factors_by_key, key_col):
        rows = [(key, values.tolist()) for key, values in factors_by_key.items()]
        return create_df_from_rows(
            spark, rows, f"{key_col} long, factors array<double>"
        )

    pairs = [(key, item) for key, item_ids in excluded.items() for item in item_ids]
    excluded_df = create_df_from_rows(spark, pairs, "user_id long, item_id long")
    top_items_df = get_top_items(
        create_factors_df(queries, "user_id"),
        create_factors_df(items, "item_id"),
        excluded_df,
        "user_id",
        5,
    )
    assert_same_rows(top_items_df, compute_top_n_items(queries, items, excluded, 5))


def test_item_replication_runs_across_multiple_partitions(
    spark, configure, monkeypatch
):
    configure({SCORE_TILE_ROWS.key: "20"})
    partition_counts = []

    def spy_spread(df, *keys):
        if {"item_id", "group"} <= set(df.columns):
            partition_counts.append(df.select(spark_partition_id()).distinct().count())
        return spread(df, *keys)

    monkeypatch.setattr(factor_scoring, "spread", spy_spread)
    users = spark.range(400).selectExpr("id AS user_id", "array(1D) AS factors")
    items = spark.range(0, 20, 1, 1).selectExpr(
        "id AS item_id", "array(double(id)) AS factors"
    )
    top_items_df = get_top_items(
        users, items, create_df_from_rows(spark, [], RATINGS_SCHEMA), "user_id", 1
    )
    assert_same_rows(top_items_df, [(user, 1, 19, 19.0) for user in range(400)])
    assert partition_counts == [4]


def test_similar_items_use_cosine_similarity(spark):
    rows = [(1, [3.0, 4.0]), (2, [0.0, 9.0]), (3, [-1.0, 0.0]), (4, [0.0, 0.0])]
    similar_df = find_similar_items(
        create_df_from_rows(spark, rows, "item_id long, factors array<double>"), top_n=1
    )
    assert_same_rows(
        similar_df, [(1, 1, 2, 0.8), (2, 1, 1, 0.8), (3, 1, 2, 0.0), (4, 1, 1, 0.0)]
    )


def test_rejects_rank_too_small_for_latent_factors(spark):
    with pytest.raises(ValueError, match="rank"):
        fit_factors(create_df_from_rows(spark, [(1, 1, 4.0)], RATINGS_SCHEMA), rank=2)


@pytest.mark.parametrize(
    "job",
    [
        factors.fit_rating_factors,
        factors.factor_recommendations,
        factors.factor_guest_recommendations,
        factors.factor_similar_items,
        evaluation.factor_holdout_predictions,
    ],
)
def test_empty_ratings_return_empty_result(spark, unrated_dir, job):
    assert job(spark, unrated_dir).isEmpty()
