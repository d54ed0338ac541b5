"""Compare jobs with pure-Python reference implementations on data with ties, duplicates and nulls."""

import math
from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean
from types import SimpleNamespace

import pytest

from reelkin.plans import (
    clusters,
    evaluation,
    ingest_sql,
    item_graph,
    neighbors,
    recommenders,
)
from tests import brute_force
from tests.brute_force import (
    assign_clusters,
    deduplicate_ratings,
    flat,
    to_nested_dict,
    pearson,
)
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql
from tests.datasets import make_edge_case_tables


@pytest.fixture(scope="module")
def data(odd_dir):
    tables = make_edge_case_tables()
    users = deduplicate_ratings(tables["ratings"])
    centers = to_nested_dict(tables["preset_centers"])
    return SimpleNamespace(
        log=tables["ratings"],
        delivered=[
            row[1:]
            for row in to_sorted_rows(run_sql(ingest_sql.TYPED_CSV_RATINGS, odd_dir))
        ],
        requests={pair for pair in tables["lookup_pairs"] if None not in pair},
        users=users,
        raters=by_item(users),
        guests=deduplicate_ratings(tables["guest_ratings"], lowest=0),
        titles={item: title for item, title, _ in tables["movies"]},
        centers=centers,
        clusters=assign_clusters(users, centers),
        distances=brute_force.item_distances(users),
    )


def by_item(ratings_by_user):
    return to_nested_dict(
        (item, user, rating) for user, item, rating in flat(ratings_by_user)
    )


def rank_neighbors(guest_ratings, users):
    """Return ``(user, similarity)`` pairs, most similar first."""
    candidates = [
        (*match, -user)
        for user in users
        if (match := pearson(guest_ratings, users[user]))
    ]
    return [
        (-negated_id, similarity)
        for similarity, _, negated_id in sorted(candidates, reverse=True)
    ]


def rank_top_ten(scores):
    """Return the top ten ``(rank, item)`` pairs by descending score, breaking ties by item ID."""
    return list(enumerate(sorted(sorted(scores), key=scores.get, reverse=True)[:10], 1))


def get_item_edges(data, item):
    """Return the item's edges as ``{adjacent item: (distance, support)}``."""
    distances = {
        sum(pair) - item: distance
        for pair, distance in data.distances.items()
        if item in pair
    }
    return {
        dst: (distance, len(data.raters[dst].keys() & data.raters[item]))
        for dst, distance in distances.items()
    }


def rank_nearest_items(edges):
    return rank_top_ten(
        {
            dst: (-dist / support, support)
            for dst, (dist, support) in edges.items()
            if support >= 5
        }
    )


def score_cluster_favorites(users, assignments, user):
    totals = sum(
        (
            Counter(users[other])
            for other in users
            if assignments[other] == assignments[user]
        ),
        Counter(),
    )
    return {item: total for item, total in totals.items() if item not in users[user]}


def held_out(ratings_by_user):
    rows = flat(ratings_by_user)
    return to_nested_dict(r for r in rows if (r[0] - r[1]) % 5), [
        r for r in rows if not (r[0] - r[1]) % 5
    ]


def compute_ranking_metrics(rankings, targets):
    """Return the number of users and their mean precision, recall and NDCG at 10."""
    metrics = []
    for user, relevant_items in targets.items():
        gains = [
            1 / math.log2(rank + 1)
            for rank, item in rankings[user]
            if item in relevant_items
        ]
        ideal_dcg = sum(
            1 / math.log2(rank + 2) for rank in range(min(10, len(relevant_items)))
        )
        metrics.append(
            (len(gains) / 10, len(gains) / len(relevant_items), sum(gains) / ideal_dcg)
        )
    return len(metrics), *map(fmean, zip(*metrics))


def weighted_neighbor_recommendations(data):
    for guest, guest_ratings in data.guests.items():
        weighted_ratings = defaultdict(list)
        for user, similarity in rank_neighbors(guest_ratings, data.users)[:20]:
            for item, rating in data.users[user].items():
                if similarity > 0 and not guest_ratings.get(item):
                    weighted_ratings[item].append((rating, similarity))
        scores = {
            item: (round(fmean(*zip(*pairs)), 9), len(pairs))
            for item, pairs in weighted_ratings.items()
        }
        yield from (
            (guest, rank, item, *scores[item]) for rank, item in rank_top_ten(scores)
        )


def cluster_favorite_recommendations(data):
    for user, cluster in data.clusters.items():
        scores = score_cluster_favorites(data.users, data.clusters, user)
        yield from (
            (user, rank, item, cluster, scores[item])
            for rank, item in rank_top_ten(scores)
        )


def similar_item_recommendations(data):
    for user, ratings in data.users.items():
        scores = Counter()
        for item, rating in ratings.items():
            scores.update(
                {
                    dst: rating
                    for _, dst in rank_nearest_items(get_item_edges(data, item))
                    if dst not in ratings
                }
            )
        yield from (
            (user, rank, item, scores[item]) for rank, item in rank_top_ten(scores)
        )


def item_based_predictions(data):
    for user, item in data.requests:
        ratings, edges = data.users.get(user, {}), get_item_edges(data, item).items()
        weighted_ratings = [
            (ratings[dst], support / (support + dist))
            for dst, (dist, support) in edges
            if dst in ratings
        ]
        yield user, item, len(weighted_ratings), (
            fmean(*zip(*weighted_ratings)) if weighted_ratings else None
        )


def recommendation_exposure(data):
    recommendations = brute_force.user_based_recommendations(
        data.users, data.guests, data.centers
    )
    exposure_counts = Counter(row[1] for row in recommendations)
    return [
        (item, exposure_counts[item], len(data.raters.get(item, ())))
        for item in data.titles
    ]


def cluster_pruning_loss(data):
    for guest, cluster in assign_clusters(data.guests, data.centers).items():
        if candidates := rank_neighbors(data.guests[guest], data.users):
            in_cluster = [
                match for match in candidates if data.clusters[match[0]] == cluster
            ]
            yield guest, len(candidates), *candidates[0], len(in_cluster), *(
                in_cluster or [(None, None)]
            )[0]


def cluster_migration(data):
    new_assignments = assign_clusters(
        deduplicate_ratings(data.log + data.delivered), data.centers
    )
    return [
        (user, data.clusters.get(user), cluster)
        for user, cluster in new_assignments.items() - data.clusters.items()
    ]


def cluster_top_titles(data):
    for cluster, members in brute_force.group_by_cluster(
        data.users, data.clusters
    ).items():
        weights = {
            item: weight
            for item, weight in brute_force.mean_vector(members).items()
            if item in data.titles
        }
        for rank, item in rank_top_ten(weights):
            yield cluster, rank, item, data.titles[item], sum(
                item in ratings for ratings in members
            ), weights[item]


def holdout_error_by_method(data):
    train, test = held_out(data.users)
    assignments = assign_clusters(train, data.centers)
    ratings_by_item = by_item(train)
    errors = defaultdict(list)
    for user, item, actual in test:
        all_ratings, item_ratings = [
            row[2] for row in flat(train)
        ], ratings_by_item.get(item, {})
        cluster_ratings = [
            rating
            for rater, rating in item_ratings.items()
            if assignments[rater] == assignments.get(user)
        ]
        errors["overall"].append(fmean(all_ratings) - actual)
        errors["item"].append(fmean(item_ratings.values() or all_ratings) - actual)
        errors["cluster"].append(
            fmean(cluster_ratings or item_ratings.values() or all_ratings) - actual
        )
    for method, residuals in errors.items():
        yield method, len(test), math.sqrt(fmean(e * e for e in residuals)), fmean(
            map(abs, residuals)
        )


def neighbor_holdout_hits(data):
    train, test = held_out(data.guests)
    for guest, relevant_items in to_nested_dict(row for row in test if row[2]).items():
        guest_ratings = train.get(guest, {})
        neighbor = next(
            (user for user, _ in rank_neighbors(guest_ratings, data.users)), None
        )
        recommended = {
            item for item in data.users.get(neighbor, ()) if not guest_ratings.get(item)
        }
        yield guest, neighbor, len(relevant_items), len(recommended), len(
            recommended & relevant_items.keys()
        )


def item_correlations(data):
    for dst, src in combinations(sorted(data.raters), 2):
        if match := pearson(data.raters[src], data.raters[dst]):
            yield src, dst, *reversed(match)


def similar_titles(data):
    for src in data.titles:
        edges = {
            dst: edge
            for dst, edge in get_item_edges(data, src).items()
            if dst in data.titles
        }
        for rank, dst in rank_nearest_items(edges):
            yield src, rank, dst, data.titles[dst], edges[dst][0] / edges[dst][
                1
            ], edges[dst][1]


def likeness_playlists(data):
    for start in data.raters:
        path = [dst for _, dst, _ in brute_force.walk_chain(data.distances, start)[:10]]
        playlist = dict.fromkeys(
            item for item in path if item != start and item in data.titles
        )
        for rank, item in enumerate(playlist, 1):
            yield start, item, path.index(item) + 1, rank, data.titles[item]


def chain_coverage(data):
    degrees = Counter(item for pair in data.distances for item in pair)
    traversed_counts = Counter(
        src for src, _, _ in brute_force.walk_chain(data.distances, min(degrees))
    )
    return [(item, degree, traversed_counts[item]) for item, degree in degrees.items()]


def backtest_recommendations(data):
    valid_rows = [row for row in data.log if None not in row and 0.5 <= row[2] <= 5]
    cutoff_ts = min(
        ts
        for *_, ts in valid_rows
        if 5 * sum(row[3] <= ts for row in valid_rows) >= 4 * len(valid_rows)
    )
    train = deduplicate_ratings(row for row in valid_rows if row[3] <= cutoff_ts)
    targets = to_nested_dict(
        row for row in valid_rows if row[0] in train and row[1] not in train[row[0]]
    )
    assignments_by_method = {
        "popular": dict.fromkeys(train),
        "cluster": assign_clusters(train, data.centers),
    }
    for method, assignments in assignments_by_method.items():
        rankings = {
            user: rank_top_ten(score_cluster_favorites(train, assignments, user))
            for user in targets
        }
        yield method, *compute_ranking_metrics(rankings, targets)


CASES = [
    (recommenders, weighted_neighbor_recommendations),
    (recommenders, cluster_favorite_recommendations),
    (recommenders, similar_item_recommendations),
    (recommenders, item_based_predictions),
    (recommenders, recommendation_exposure),
    (neighbors, cluster_pruning_loss),
    (clusters, cluster_migration),
    (clusters, cluster_top_titles),
    (evaluation, holdout_error_by_method),
    (evaluation, neighbor_holdout_hits),
    (evaluation, backtest_recommendations),
    (item_graph, item_correlations),
    (item_graph, similar_titles),
    (item_graph, likeness_playlists),
    (item_graph, chain_coverage),
]


@pytest.mark.parametrize(
    "module, definition", CASES, ids=[case[1].__name__ for case in CASES]
)
def test_job_matches_reference_implementation(spark, odd_dir, data, module, definition):
    expected = list(definition(data))
    assert expected
    assert_same_rows(getattr(module, definition.__name__)(spark, odd_dir), expected)


def test_both_recommenders_are_evaluated_on_the_same_holdout_set(spark, odd_dir, data):
    train, test = held_out(data.guests)
    targets = to_nested_dict(row for row in test if row[2] and row[1] in data.titles)
    centers = to_nested_dict(
        to_sorted_rows(clusters.save_and_reload_cluster_model(spark, odd_dir))
    )
    recommendations = brute_force.user_based_recommendations(data.users, train, centers)
    recommendations = to_nested_dict(
        (row[0], row[1], row[-1]) for row in recommendations if row[1] in data.titles
    )
    rankings = {
        guest: rank_top_ten(recommendations.get(guest, {})) for guest in targets
    }
    n_served = sum(map(bool, rankings.values()))
    covered_items = {item for ranking in rankings.values() for _, item in ranking}
    expected = (
        "user_based",
        *compute_ranking_metrics(rankings, targets),
        n_served,
        len(covered_items) / len(data.titles),
    )

    item_based, user_based = to_sorted_rows(
        evaluation.compare_recommenders(spark, odd_dir)
    )
    assert_same_rows([user_based], [expected])
    assert item_based[:2] == ("item_based", len(targets)) and item_based[5] == len(
        targets
    )
    assert all(0 < metric <= 1 for metric in (*item_based[2:5], item_based[6]))


def test_backtest_returns_null_metrics_without_ratings(spark, unrated_dir):
    expected = [(method, 0, None, None, None) for method in ("popular", "cluster")]
    assert_same_rows(evaluation.backtest_recommendations(spark, unrated_dir), expected)
