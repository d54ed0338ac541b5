"""Tests for k-means user clustering and its evaluation metrics."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator

from reelkin.operators import centers, kmeans, silhouettes, vectors
from reelkin.plans import clusters
from reelkin.plans.inputs import Inputs
from reelkin.settings import MODEL_CELLS
from reelkin.small_tables import create_df_from_rows
from reelkin.sources.models import load_cluster_model
from reelkin.sources.tables import SCHEMAS
from tests import brute_force
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.datasets import RATINGS_SCHEMA, read_rows, write_tables


def load_users_and_preset_centers(data_dir):
    users = brute_force.deduplicate_ratings(read_rows(data_dir, "ratings"))
    return users, brute_force.to_nested_dict(read_rows(data_dir, "preset_centers"))


def compute_expected_refined_centers(data_dir, max_iter):
    final_centers, assignments = brute_force.refine_centers(
        *load_users_and_preset_centers(data_dir), max_iter
    )
    sizes = Counter(assignments.values())
    return [
        (*row, sizes[row[0]]) for row in brute_force.flat(final_centers) if row[2] != 0
    ]


@pytest.mark.parametrize("max_iter", [1, 40])
def test_refined_centers_match_brute_force_on_edge_cases(
    spark, odd_dir, both_strategies, max_iter
):
    refined_df = clusters.refine_user_centers(spark, odd_dir, max_iter)
    assert_same_rows(refined_df, compute_expected_refined_centers(odd_dir, max_iter))


def test_refined_centers_match_brute_force(spark, small_dir):
    refined_df = clusters.refine_user_centers(spark, small_dir)
    assert_same_rows(refined_df, compute_expected_refined_centers(small_dir, 40))


def test_centers_are_unchanged_without_users(spark, unrated_dir, both_strategies):
    refined_df = clusters.refine_user_centers(spark, unrated_dir)
    assert_same_rows(refined_df, compute_expected_refined_centers(unrated_dir, 40))


def test_fit_converges_to_cluster_means(spark, small_dir, tmp_path):
    rows = to_sorted_rows(clusters.fit_user_clusters(spark, small_dir, str(tmp_path)))

    users, _ = load_users_and_preset_centers(small_dir)
    assignments = {user: cluster for user, cluster, _ in rows}
    means = brute_force.means(users, assignments)
    cost = brute_force.cost(users, assignments, means)
    assert brute_force.assign_clusters(users, means) == assignments
    assert 1 < len(means) and set(means) <= set(range(10))
    assert sum(distance**2 for *_, distance in rows) == pytest.approx(cost)
    assert load_cluster_model(spark, f"{tmp_path}/model").cost == pytest.approx(cost)


def test_fit_recovers_synthetic_clusters(spark, both_strategies):
    rows = [
        (u, i * 1_000, 5.0 if (u + i) % 2 else 1.0)
        for u in range(21)
        for i in range(10)
    ]
    model, assignments = kmeans.fit_user_clusters(
        create_df_from_rows(spark, rows, RATINGS_SCHEMA), k=2
    )
    assert model.cost == 0
    assert (
        len({(user % 2, cluster) for user, cluster, _ in to_sorted_rows(assignments)})
        == 2
    )


def test_saved_model_includes_centers_and_metadata(spark, odd_dir, tmp_path):
    rows = to_sorted_rows(
        clusters.save_and_reload_cluster_model(spark, odd_dir, str(tmp_path), k=3)
    )

    users, _ = load_users_and_preset_centers(odd_dir)
    sizes = Counter(
        brute_force.assign_clusters(users, brute_force.to_nested_dict(rows)).values()
    )
    for cluster, _, weight, n_users, distance_measure in rows:
        assert 0 < weight <= 5
        assert (n_users, distance_measure) == (sizes[cluster], "euclidean")
    model = load_cluster_model(spark, f"{tmp_path}/model")
    items = sorted({item for user_ratings in users.values() for item in user_ratings})
    assert model.k == 3
    assert_same_rows(model.item_positions, [(item, n) for n, item in enumerate(items)])


@pytest.mark.parametrize(
    "max_k, limits",
    [(10, {}), (3, {MODEL_CELLS.key: "0"})],
    ids=["in memory", "in tables"],
)
def test_scores_for_each_k_match_saved_centers(
    spark, odd_dir, tmp_path, configure, max_k, limits
):
    configure(limits)
    scores = clusters.choose_cluster_count(spark, odd_dir, str(tmp_path), max_k)

    users, _ = load_users_and_preset_centers(odd_dir)
    single_cluster = dict.fromkeys(users, 0)
    total_cost = brute_force.cost(
        users, single_cluster, brute_force.means(users, single_cluster)
    )
    saved_centers = to_sorted_rows(spark.read.parquet(f"{tmp_path}/centers"))
    expected = []
    for k in range(2, max_k + 1):
        fitted_centers = brute_force.to_nested_dict(
            row[1:] for row in saved_centers if row[0] == k
        )
        assignments = brute_force.assign_clusters(users, fitted_centers)
        scores_by_cluster = brute_force.silhouette_scores(users, assignments)
        cost = brute_force.cost(users, assignments, fitted_centers)
        assert cost < total_cost and len(scores_by_cluster) <= k
        silhouette = np.concatenate(list(scores_by_cluster.values())).mean()
        expected.append(
            (k, len(users), total_cost, len(scores_by_cluster), cost, silhouette)
        )
    assert_same_rows(scores, expected)


def test_identical_users_form_one_cluster_with_null_silhouette(spark, tmp_path):
    ratings = [(user, item, 4.0, None) for user in range(7) for item in (3, 9)]
    scores = clusters.choose_cluster_count(
        spark, write_tables(tmp_path, ratings=ratings), max_k=3
    )
    assert_same_rows(scores, [(k, 7, 0.0, 1, 0.0, None) for k in (2, 3)])


def test_silhouette_matches_brute_force(spark, odd_dir, both_strategies):
    users, presets = load_users_and_preset_centers(odd_dir)
    scores = brute_force.silhouette_scores(
        users, brute_force.assign_clusters(users, presets)
    )
    expected = [
        (cluster, len(values), np.mean(values)) for cluster, values in scores.items()
    ]
    assert_same_rows(clusters.cluster_silhouette(spark, odd_dir), expected)


def test_silhouette_matches_mllib(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    ratings = inputs.ratings()
    presets = inputs.table("preset_centers")
    features = vectors.to_ml_vectors(
        vectors.build_sparse_vectors(ratings, vectors.item_positions(ratings))
    )
    assigned_df = features.join(centers.assign_users(ratings, presets), "user_id")

    _, sizes, scores = zip(
        *to_sorted_rows(silhouettes.compute_silhouette(ratings, presets))
    )
    expected = ClusteringEvaluator(predictionCol="cluster_id").evaluate(assigned_df)
    assert np.average(scores, weights=sizes) == pytest.approx(expected)


def test_breaks_ties_by_highest_cluster_id_despite_rounding_error(spark):
    ratings = create_df_from_rows(
        spark, [(1, item, 1.0) for item in range(3)], RATINGS_SCHEMA
    )
    for first, second in [(4, 7), (7, 4)]:
        equidistant_centers = {
            first: {0: 0.1, 1: 0.2, 2: 0.3},
            second: {0: 0.3, 1: 0.2, 2: 0.1},
        }
        presets = create_df_from_rows(
            spark, brute_force.flat(equidistant_centers), SCHEMAS["preset_centers"]
        )
        assert centers.assign_users(ratings, presets).first().cluster_id == 7


def test_find_reassigned_users_ignores_distance_ties(spark):
    schema = "user_id long, cluster_id long, distance double"
    before = create_df_from_rows(spark, [(user, 0, 2.0) for user in range(4)], schema)
    after = create_df_from_rows(
        spark, [(0, 0, 2.0), (1, 5, 2.0 + 1e-13), (2, 5, 1.999)], schema
    )
    assert_same_rows(
        centers.find_reassigned_users(before, after).select("user_id"), [(2,), (3,)]
    )


def test_empty_centers_return_no_assignments(spark):
    ratings = create_df_from_rows(spark, [(1, 1, 4.0)], RATINGS_SCHEMA)
    assert centers.assign_users(
        ratings, create_df_from_rows(spark, [], SCHEMAS["preset_centers"])
    ).isEmpty()


def test_rejects_too_many_centers(spark):
    rows = [(cluster, 1, 1.0) for cluster in range(centers.MAX_CENTERS + 1)]
    with pytest.raises(ValueError, match="centers"):
        centers.Centers.of(create_df_from_rows(spark, rows, SCHEMAS["preset_centers"]))


def test_assignments_are_partitioned_by_cluster_id(spark, small_dir, tmp_path):
    assignments = clusters.assign_users(spark, small_dir, str(tmp_path))
    partition_df = spark.read.parquet(f"{tmp_path}/assignments/cluster_id=2")
    assert_same_rows(
        partition_df, centers.filter_by_cluster(assignments, [2]).drop("cluster_id")
    )


@pytest.mark.parametrize(
    "job",
    [
        clusters.fit_user_clusters,
        clusters.save_and_reload_cluster_model,
        clusters.choose_cluster_count,
        clusters.cluster_silhouette,
    ],
)
def test_empty_ratings_return_empty_result(spark, unrated_dir, job):
    assert job(spark, unrated_dir).isEmpty()
