"""Tests for serving from saved models, retraining, and recommending from per-item guest ratings."""

import math
from collections import Counter
from pathlib import Path

import pytest

from reelkin.operators.guests import explode_sheet_ratings
from reelkin.operators.passes import UserVectors
from reelkin.plans import bands, factors, ingest_sql, recommenders, serving
from reelkin.plans.inputs import Inputs
from reelkin.sources.models import load_cluster_model, load_factor_model
from tests import brute_force
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql
from tests.datasets import BIG_ID, make_edge_case_tables, read_rows, write_tables


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


@pytest.fixture
def train_and_serve(spark, odd_dir, tmp_path, monkeypatch):
    """Run a job, then check that it returns the same rows from its saved model without refitting."""

    def run(job, model_subdir="model", empty_tables=(), allow_refit=False):
        trained_rows = to_sorted_rows(job(spark, odd_dir, f"{tmp_path}/first"))
        saved_mtimes = get_file_mtimes(f"{tmp_path}/first")
        if not allow_refit:
            monkeypatch.delattr(UserVectors, "add_up")
        data_dir = write_tables(
            tmp_path / "later",
            **make_edge_case_tables() | dict.fromkeys(empty_tables, []),
        )
        served_df = job(
            spark.newSession(), data_dir, model_dir=f"{tmp_path}/first/{model_subdir}"
        )
        assert_same_rows(served_df, trained_rows)
        assert trained_rows and get_file_mtimes(f"{tmp_path}/first") == saved_mtimes
        return trained_rows

    return run


def load_users_and_refined_centers(data_dir):
    users = brute_force.deduplicate_ratings(read_rows(data_dir, "ratings"))
    presets = brute_force.to_nested_dict(read_rows(data_dir, "preset_centers"))
    return users, brute_force.refine_centers(users, presets, 40)[0]


def test_serving_from_saved_clusters(train_and_serve, odd_dir):
    users, centers = load_users_and_refined_centers(odd_dir)
    guests = brute_force.deduplicate_ratings(
        read_rows(odd_dir, "guest_ratings"), lowest=0
    )
    movies = {item: rest for item, *rest in read_rows(odd_dir, "movies")}
    recommendations = brute_force.user_based_recommendations(users, guests, centers)
    expected = [(*row, *movies[row[1]]) for row in recommendations if row[1] in movies]
    assert_same_rows(train_and_serve(serving.recommend_from_saved_clusters), expected)


def test_serving_from_saved_bands(train_and_serve, odd_dir):
    users = brute_force.deduplicate_ratings(read_rows(odd_dir, "ratings"))
    edges = brute_force.chain(brute_force.item_distances(users))
    presets = dict(read_rows(odd_dir, "preset_bands"))
    sheets = read_rows(odd_dir, "guest_sheets")
    refined_bands = brute_force.refine_bands([edge[-1] for edge in edges], presets, 40)
    band_by_center = {center: band for band, center, _ in refined_bands}
    recommendations = brute_force.item_based_recommendations(
        edges, band_by_center, sheets
    )
    expected = [(*row[:2], band_by_center[row[2]], *row[2:]) for row in recommendations]
    actual = train_and_serve(
        serving.recommend_from_saved_bands, empty_tables=["ratings"]
    )
    assert_same_rows(actual, expected)


def test_predicting_from_saved_factors(spark, train_and_serve, odd_dir, tmp_path):
    actual = train_and_serve(
        factors.predict_from_saved_factors, empty_tables=["ratings"]
    )
    model = load_factor_model(spark, f"{tmp_path}/first/model")
    users = dict(to_sorted_rows(model.users))
    items = dict(to_sorted_rows(model.items))
    expected = []
    for user, item in {
        pair for pair in read_rows(odd_dir, "lookup_pairs") if None not in pair
    }:
        is_cold_start = user not in users or item not in items
        prediction = (
            None
            if is_cold_start
            else sum(a * b for a, b in zip(users[user], items[item]))
        )
        expected.append((user, item, is_cold_start, prediction))
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "job, model, without",
    [
        (recommenders.user_based_recommender, "model", []),
        (recommenders.item_based_recommender, "", ["rating_text_lines"]),
        (factors.factor_guest_recommendations, "model", ["ratings"]),
    ],
)
def test_end_to_end_recommenders_serve_without_retraining(
    train_and_serve, job, model, without
):
    train_and_serve(job, model, without)


def test_retraining_reports_drift_per_cluster(
    spark, train_and_serve, odd_dir, tmp_path
):
    old_users, old_centers = load_users_and_refined_centers(odd_dir)
    incoming_ratings = [
        row[1:]
        for row in to_sorted_rows(run_sql(ingest_sql.TYPED_CSV_RATINGS, odd_dir))
    ]
    new_users = brute_force.deduplicate_ratings(
        read_rows(odd_dir, "ratings") + incoming_ratings
    )
    new_centers, _ = brute_force.refine_centers(new_users, old_centers, 40)
    old_labels = brute_force.assign_clusters(old_users, old_centers)
    new_labels = brute_force.assign_clusters(new_users, new_centers)
    groups = (
        old_labels.items(),
        new_labels.items(),
        old_labels.items() & new_labels.items(),
    )
    sizes = [Counter(cluster for _, cluster in group) for group in groups]
    costs = [
        brute_force.cost(new_users, brute_force.assign_clusters(new_users, c), c)
        for c in (old_centers, new_centers)
    ]
    shifts = {
        c: math.sqrt(brute_force.squared_distance(old_centers[c], new_centers[c]))
        for c in old_centers
    }
    expected = [
        (c, *(size[c] for size in sizes), shift, *costs) for c, shift in shifts.items()
    ]

    assert_same_rows(
        train_and_serve(serving.retrain_cluster_model, allow_refit=True), expected
    )
    saved_model = load_cluster_model(spark, f"{tmp_path}/first/retrained_model")
    assert_same_rows(
        saved_model.centers, [row for row in brute_force.flat(new_centers) if row[2]]
    )


def test_guest_ratings_and_equivalent_sheets_have_same_scores(spark, odd_dir, tmp_path):
    sheets = Inputs(spark, odd_dir).table("guest_sheets")
    guest_ratings = to_sorted_rows(explode_sheet_ratings(sheets))
    guest_ratings += [
        (sheet_id, 0, None) for sheet_id, _ in read_rows(odd_dir, "guest_sheets")
    ]
    data_dir = write_tables(
        tmp_path, **make_edge_case_tables() | {"guest_ratings": guest_ratings}
    )
    recommenders.band_guest_recommendations(spark, data_dir, f"{tmp_path}/out")
    saved_scores = spark.read.parquet(f"{tmp_path}/out/scores")
    assert_same_rows(
        saved_scores.drop("center"), bands.band_scores(spark, odd_dir).drop("is_best")
    )


def test_guest_ratings_with_sparse_ids_match_hand_computed_scores(spark, tmp_path):
    """The chain has edges 70-900 (distance 1) and 70-BIG_ID (distance 9, the seed, counted twice)."""
    data_dir = write_tables(
        tmp_path,
        ratings=[
            (1, 70, 5.0, 0),
            (1, 900, 4.0, 0),
            (2, 70, 1.0, 0),
            (2, BIG_ID, 4.0, 0),
        ],
        preset_bands=[(0, 2.0), (1, 12.0)],
        guest_ratings=[
            (5, 70, 3.0),
            (5, BIG_ID, 3.0),
            (6, 70, 2.0),
            (6, 900, 0.0),
            (7, 70, None),
        ],
    )
    far_band_rows = [
        (5, item, 1, 2, (12 - math.sqrt(2 * 81)) ** 4) for item in (70, BIG_ID)
    ]
    near_band_rows = [
        (guest, item, 0, n, score)
        for guest, n, score in [(6, 1, 1), (7, 0, 16)]
        for item in (70, 900)
    ]
    assert_same_rows(
        recommenders.band_guest_recommendations(spark, data_dir),
        far_band_rows + near_band_rows,
    )


@pytest.mark.parametrize(
    "job",
    [
        serving.recommend_from_saved_clusters,
        serving.recommend_from_saved_bands,
        recommenders.band_guest_recommendations,
    ],
)
def test_empty_ratings_yield_no_recommendations(spark, unrated_dir, job):
    assert job(spark, unrated_dir).isEmpty()
