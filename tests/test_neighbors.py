"""Tests for Pearson similarity between users and nearest-neighbor search."""

import random

import numpy as np
import pytest

from reelkin.operators import neighbor_search
from reelkin.operators.neighbors import get_best_neighbor, compute_pearson_similarity
from reelkin.operators.user_based import recommend_from_neighbors
from reelkin.plans.neighbors import approx_user_neighbors
from reelkin.small_tables import create_df_from_rows
from tests import brute_force
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.datasets import ANSWERS_SCHEMA, RATINGS_SCHEMA, read_rows, write_tables


def create_input_dfs(spark, guests, users):
    return (
        create_df_from_rows(spark, brute_force.flat(guests), ANSWERS_SCHEMA),
        create_df_from_rows(spark, brute_force.flat(users), RATINGS_SCHEMA),
    )


def test_similarity_matches_numpy_on_fractional_ratings(spark, both_strategies):
    rng = random.Random(3)
    users = {
        user: {
            item: rng.choice([3.3, 3.3, 0.7, 4.9]) for item in rng.sample(range(12), 7)
        }
        for user in range(25)
    }
    similarities_df = compute_pearson_similarity(
        *create_input_dfs(spark, users, users), min_overlap=4, exclude_self=True
    )
    matches = {
        (a, b): brute_force.pearson(users[a], users[b]) for a in users for b in users
    }
    expected = [
        (a, b, m[1], m[0])
        for (a, b), m in matches.items()
        if a != b and m and m[1] >= 4
    ]
    assert_same_rows(similarities_df, expected)


def test_best_neighbor_allows_negative_similarity_unless_minimum_is_set(spark):
    users = {1: {1: 1, 2: 3, 3: 5}, 2: {1: 2, 2: 1, 3: 3}}
    similarities_df = compute_pearson_similarity(
        *create_input_dfs(spark, {9: {1: 5, 2: 3, 3: 1}}, users)
    )
    assert_same_rows(get_best_neighbor(similarities_df), [(9, 2, 3, -0.5)])
    assert get_best_neighbor(similarities_df, min_similarity=0).isEmpty()


def test_best_neighbor_breaks_ties_by_larger_overlap_then_lower_id(spark):
    users = {1: {1: 2, 2: 1}, 8: {1: 3, 2: 2, 3: 1}, 5: {1: 5, 2: 4, 3: 3}}
    similarities_df = compute_pearson_similarity(
        *create_input_dfs(spark, {9: {1: 5, 2: 3, 3: 1}}, users)
    )
    assert get_best_neighbor(similarities_df).first().user_id == 5


def test_zero_guest_rating_affects_similarity_but_counts_as_unseen(spark):
    guest_ratings_df, ratings_df = create_input_dfs(
        spark, {1: {1: 4, 2: 0}}, {1: {1: 5, 2: 2}}
    )
    neighbors_df = get_best_neighbor(
        compute_pearson_similarity(guest_ratings_df, ratings_df)
    )
    recommendations_df = recommend_from_neighbors(
        neighbors_df, ratings_df, guest_ratings_df
    )
    assert_same_rows(
        recommendations_df.select("item_id", "overlap", "similarity"), [(2, 2, 1.0)]
    )


def assert_near_optimal_neighbors(spark, data_dir):
    neighbor_rows = to_sorted_rows(approx_user_neighbors(spark, data_dir))

    users = brute_force.deduplicate_ratings(read_rows(data_dir, "ratings"))
    max_similarity = {}
    for user, ratings in users.items():
        matches = (
            brute_force.pearson(ratings, users[other])
            for other in users
            if other != user
        )
        if best_match := max(filter(None, matches), default=None):
            max_similarity[user] = best_match[0]
    near_optimal = {
        user
        for user, _, similarity, _ in neighbor_rows
        if similarity >= max_similarity[user] - 0.05
    }
    assert len({user for user, *_ in neighbor_rows}) == len(neighbor_rows) and len(
        near_optimal
    ) >= 0.9 * len(max_similarity)
    for user, neighbor, similarity, overlap in neighbor_rows:
        assert neighbor != user
        expected = brute_force.pearson(users[user], users[neighbor])
        assert (similarity, overlap) == pytest.approx(expected)


def test_approx_neighbors_are_near_optimal_on_typical_data(spark, small_dir):
    assert_near_optimal_neighbors(spark, small_dir)


def test_approx_neighbors_are_near_optimal_on_edge_case_data(
    spark, odd_dir, tight_limits
):
    assert_near_optimal_neighbors(spark, odd_dir)


def test_users_without_a_close_match_fall_back_to_signature_search(spark, tmp_path):
    rng = random.Random(6)
    ratings = [
        (user, item, rng.randint(1, 5), 0) for user in range(40) for item in range(6)
    ]
    assert_near_optimal_neighbors(spark, write_tables(tmp_path, ratings=ratings))


def compute_near_optimal_fraction(rating_rows, neighbor_rows):
    """Return the fraction of users whose neighbor's similarity is within 0.05 of the optimum.

    User IDs must be numbered consecutively from 0.
    """
    users, items, ratings = map(np.array, zip(*rating_rows))
    matrix = np.zeros((users.max() + 1, items.max() + 1))
    matrix[users, items] = ratings
    rated_mask = np.sign(matrix)
    n = rated_mask @ rated_mask.T
    sums = matrix @ rated_mask.T
    variances = n * (matrix**2 @ rated_mask.T) - sums**2
    with np.errstate(invalid="ignore"):
        similarities = (n * (matrix @ matrix.T) - sums * sums.T) / np.sqrt(
            variances * variances.T
        )
    np.fill_diagonal(similarities, np.nan)
    max_similarity = np.nanmax(similarities, axis=1)
    return sum(
        similarities[user, other] >= max_similarity[user] - 0.05
        for user, other, *_ in neighbor_rows
    ) / len(max_similarity)


def test_search_expands_when_signatures_are_uninformative(spark):
    rng = random.Random(8)
    rows = [
        (user, item, float(rng.randint(1, 5)))
        for user in range(600)
        for item in rng.sample(range(40), 20)
    ]
    neighbor_rows = to_sorted_rows(
        neighbor_search.find_approx_neighbors(
            create_df_from_rows(spark, rows, RATINGS_SCHEMA)
        )
    )
    assert compute_near_optimal_fraction(rows, neighbor_rows) >= 0.9


def test_comparison_count_scales_roughly_linearly_with_users(spark, monkeypatch):
    rng = random.Random(7)
    original_similarities = neighbor_search._similarities
    pair_counts = []
    base_ratings = [[rng.randint(2, 4) for _ in range(40)] for _ in range(5)]

    def similarities_spy(pairs_df, ratings_df):
        pair_counts[-1] += pairs_df.count()
        return original_similarities(pairs_df, ratings_df)

    monkeypatch.setattr(neighbor_search, "_similarities", similarities_spy)
    for n_users in (600, 1_200):
        pair_counts.append(0)
        rows = [
            (user, item, float(base_ratings[user % 5][item] + rng.randint(-1, 1)))
            for user in range(n_users)
            for item in rng.sample(range(40), 30)
        ]
        neighbor_rows = to_sorted_rows(
            neighbor_search.find_approx_neighbors(
                create_df_from_rows(spark, rows, RATINGS_SCHEMA)
            )
        )
        assert (
            sum(user % 5 == neighbor % 5 for user, neighbor, *_ in neighbor_rows)
            > 0.95 * n_users
        )
        assert compute_near_optimal_fraction(rows, neighbor_rows) >= 0.9
    assert pair_counts[0] < 600**2 / 4 and pair_counts[1] < 2.3 * pair_counts[0]


def test_approx_neighbors_are_empty_without_ratings(spark, unrated_dir):
    assert approx_user_neighbors(spark, unrated_dir).isEmpty()
