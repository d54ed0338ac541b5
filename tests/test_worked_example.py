"""Step-by-step tests of both recommenders against hand-computed results for four users."""

import pytest
from pyspark.sql import functions as F

from reelkin.operators import (
    band_scoring,
    bands,
    chain,
    item_graph,
    item_pairs,
    neighbors,
)
from reelkin.operators.catalog import get_unseen_movies
from reelkin.operators.centers import assign_users, predict_clusters
from reelkin.operators.cluster_stats import total_cost
from reelkin.operators.guests import get_distinct_guests
from reelkin.operators.item_based import recommend_top_band_items, recommend_item_based
from reelkin.operators.user_based import recommend_user_based
from reelkin.small_tables import create_df_from_rows
from reelkin.sources.tables import SCHEMAS
from tests.brute_force import flat
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.datasets import ANSWERS_SCHEMA, RATINGS_SCHEMA

USERS = {
    1: {0: 5, 1: 4, 2: 1, 3: 2},
    2: {0: 4, 1: 4, 2: 2},
    3: {0: 1, 1: 3, 3: 5},
    4: {1: 3, 2: 3, 3: 3},
}
GUESTS = {101: {0: 5, 1: 3, 2: 1}, 102: {0: 4, 1: 4, 2: 1}}
CENTERS = {0: {0: 4.5, 1: 4, 2: 1.5, 3: 1}, 1: {0: 0.5, 1: 3, 2: 1.5, 3: 4}}


@pytest.fixture(scope="module")
def ratings(spark):
    return create_df_from_rows(spark, flat(USERS), RATINGS_SCHEMA)


@pytest.fixture(scope="module")
def answers(spark):
    return create_df_from_rows(spark, flat(GUESTS), ANSWERS_SCHEMA)


@pytest.fixture(scope="module")
def centers(spark):
    return create_df_from_rows(spark, flat(CENTERS), SCHEMAS["preset_centers"])


@pytest.fixture(scope="module")
def catalog(spark):
    return create_df_from_rows(spark, enumerate("ABCD"), "item_id long, title string")


@pytest.fixture(scope="module")
def pairs(ratings):
    return item_pairs.compute_item_distances(ratings)


@pytest.fixture(scope="module")
def banded(spark, pairs):
    preset_bands = create_df_from_rows(
        spark, enumerate([3.0, 10.5, 23.0]), SCHEMAS["preset_bands"]
    )
    return bands.assign_bands(chain.build_chain_edges(pairs), preset_bands)


@pytest.fixture(scope="module")
def sheets(spark):
    return create_df_from_rows(
        spark, [(101, [5.0, 3.0, 1.0]), (103, [4.0])], SCHEMAS["guest_sheets"]
    )


def test_users_and_guests_are_assigned_to_nearest_center(ratings, answers, centers):
    assignments = assign_users(ratings, centers).drop("n_items")
    distance_0, distance_1 = 1.5**0.5, 3.5**0.5
    assert_same_rows(
        assignments,
        [
            (1, 0, distance_0),
            (2, 0, distance_0),
            (3, 1, distance_1),
            (4, 1, distance_1),
        ],
    )
    assert total_cost(assignments) == pytest.approx(10)
    assert_same_rows(
        predict_clusters(get_distinct_guests(answers), answers, centers),
        [(101, 0), (102, 0)],
    )


def test_pearson_similarity_excludes_zero_variance_pairs(ratings, answers):
    similarities = neighbors.compute_pearson_similarity(answers, ratings)
    assert_same_rows(
        similarities.withColumn("similarity", F.round("similarity", 6)),
        [
            (101, 1, 3, 0.960769),
            (101, 2, 3, 0.866025),
            (101, 3, 2, -1.0),
            (102, 1, 3, 0.970725),
            (102, 2, 3, 1.0),
        ],
    )
    best_neighbors = neighbors.get_best_neighbor(similarities).select(
        "guest_id", "user_id"
    )
    assert_same_rows(best_neighbors, [(101, 1), (102, 2)])


def test_no_recommendations_when_neighbor_has_no_unseen_movies(
    ratings, answers, catalog, centers
):
    recommendations = recommend_user_based(ratings, answers, catalog, centers)
    assert_same_rows(
        recommendations.select("guest_id", "user_id", "title", "rating"),
        [(101, 1, "D", 2.0)],
    )
    unseen = get_unseen_movies(get_distinct_guests(answers), answers, catalog)
    assert_same_rows(unseen, [(101, 3, "D"), (102, 3, "D")])


def test_include_unrated_adds_movies_not_rated_by_neighbor(
    ratings, answers, catalog, centers
):
    recommendations = recommend_user_based(
        ratings, answers, catalog, centers, include_unrated=True
    )
    expected = [(101, 1, "D", 2.0), (102, 2, "D", 0.0)]
    assert_same_rows(
        recommendations.select("guest_id", "user_id", "title", "rating"), expected
    )


def test_item_distances(ratings, pairs):
    high_support_pairs = [(1, 0, 5.0, 3), (2, 1, 13.0, 3), (3, 1, 8.0, 3)]
    assert_same_rows(
        pairs, [*high_support_pairs, (2, 0, 20.0, 2), (3, 0, 25.0, 2), (3, 2, 1.0, 2)]
    )
    assert_same_rows(
        item_pairs.compute_item_distances(ratings, min_support=3), high_support_pairs
    )
    assert_same_rows(
        item_pairs.compute_anchor_distances(ratings, 1), high_support_pairs
    )
    assert_same_rows(item_graph.get_seed_edge(pairs, 0), [(3, 0, 25.0, 2)])


def test_similarity_walk_from_first_item(spark, pairs):
    start = create_df_from_rows(spark, [(0,)], "item_id long")
    steps = to_sorted_rows(
        chain.build_similarity_walks(item_graph.add_reverse_edges(pairs), 15, start)
    )
    assert [dst for *_, dst, _ in steps] == [1, 0, 2, 3, 2, 1, 3, 1, 2, 0, 3, 0]


def test_different_start_item_leaves_edges_unused(pairs):
    assert chain.find_unused_edges(pairs).isEmpty()
    unused = chain.find_unused_edges(pairs, start=1).select("src", "dst")
    assert_same_rows(unused, [(0, 2), (2, 0), (0, 3), (3, 0)])


def test_seed_edge_is_counted_twice_in_its_band(banded):
    assert_same_rows(
        bands.band_costs(banded),
        [
            (0, 3.0, 4, 1.0, 5.0, 16.0),
            (1, 10.5, 4, 8.0, 13.0, 25.0),
            (2, 23.0, 5, 20.0, 25.0, 30.0),
        ],
    )


def test_band_scores_and_top_items(sheets, banded):
    scores = band_scoring.score_bands(sheets, banded)
    matched = [
        (101, 0, 3.0, 1, 16.0),
        (101, 1, 10.5, 1, 5.0625),
        (101, 2, 23.0, 1, 130_321.0),
    ]
    unmatched = [
        (103, band, center, 0, center**4)
        for band, center in enumerate([3.0, 10.5, 23.0])
    ]
    assert_same_rows(scores, matched + unmatched)

    top_items = recommend_top_band_items(sheets, banded, top_n=2)
    assert_same_rows(
        top_items.select("sheet_id", "rank", "item_id"),
        [(101, 1, 3), (103, 1, 2), (103, 2, 3)],
    )


def test_require_match_excludes_unmatched_sheets(sheets, banded):
    recommendations = recommend_item_based(sheets, banded, require_match=True)
    assert_same_rows(
        recommendations.select("sheet_id", "item_id"), [(101, 1), (101, 2), (101, 3)]
    )


def test_exclude_seen_removes_seen_items_from_best_band(sheets, banded):
    recommendations = recommend_item_based(sheets, banded, exclude_seen=True)
    expected = [(101, 3), (103, 1), (103, 2), (103, 3)]
    assert_same_rows(recommendations.select("sheet_id", "item_id"), expected)
