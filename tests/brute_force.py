"""Naive pure-Python reference implementations used to verify the distributed operators."""

from collections import defaultdict
from itertools import combinations

import numpy as np


def deduplicate_ratings(rows, lowest=0.5):
    """Return ``{user: {item: highest valid rating}}`` from ``(user, item, rating, ...)`` rows."""
    ratings = defaultdict(dict)
    for user, item, rating, *_ in rows:
        if rating is not None and lowest <= rating <= 5:
            ratings[user][item] = max(rating, ratings[user].get(item, rating))
    return dict(ratings)


def to_nested_dict(rows):
    """Convert rows to ``{outer_key: {inner_key: value}}`` using their first three fields."""
    nested = defaultdict(dict)
    for outer_key, inner_key, value, *_ in rows:
        nested[outer_key][inner_key] = value
    return dict(nested)


def flat(nested):
    """Flatten a nested dict into rows; the inverse of ``to_nested_dict``."""
    return [
        (key, *entry) for key, entries in nested.items() for entry in entries.items()
    ]


def squared_distance(a, b):
    return sum((a.get(item, 0) - b.get(item, 0)) ** 2 for item in a.keys() | b.keys())


def mean_vector(vectors):
    totals = defaultdict(float)
    for vector in vectors:
        for item, rating in vector.items():
            totals[item] += rating
    return {item: total / len(vectors) for item, total in totals.items()}


def assign_clusters(vectors, centers):
    """Return ``{user: nearest center id}``, breaking ties by the highest id."""
    return {
        user: min(
            centers, key=lambda c: (round(squared_distance(vector, centers[c]), 9), -c)
        )
        for user, vector in vectors.items()
    }


def group_by_cluster(vectors, assignments):
    """Return ``{cluster: member vectors}``."""
    groups = defaultdict(list)
    for user, cluster in assignments.items():
        groups[cluster].append(vectors[user])
    return dict(groups)


def means(vectors, assignments):
    return {
        cluster: mean_vector(group)
        for cluster, group in group_by_cluster(vectors, assignments).items()
    }


def cost(vectors, assignments, centers):
    return sum(
        squared_distance(vectors[user], centers[cluster])
        for user, cluster in assignments.items()
    )


def refine_centers(vectors, centers, max_iter):
    """Run k-means and return the final centers and the last iteration's cluster assignments."""
    for _ in range(max_iter):
        assignments = assign_clusters(vectors, centers)
        previous_centers = centers
        centers = {**centers, **means(vectors, assignments)}
        if centers == previous_centers:
            break
    return centers, assignments


def silhouette_scores(vectors, assignments):
    """Return ``{cluster: member silhouette scores}``, computed from all pairwise distances."""
    groups = group_by_cluster(vectors, assignments)
    scores = defaultdict(list)
    for user, own_cluster in assignments.items():
        totals = {
            cluster: sum(squared_distance(vectors[user], other) for other in group)
            for cluster, group in groups.items()
        }
        if len(groups[own_cluster]) == 1:
            scores[own_cluster].append(0.0)
            continue
        a = totals[own_cluster] / (len(groups[own_cluster]) - 1)
        b = min(
            totals[cluster] / len(groups[cluster])
            for cluster in groups
            if cluster != own_cluster
        )
        scores[own_cluster].append((b - a) / max(a, b))
    return dict(scores)


def pearson(a, b):
    """Return ``(similarity, overlap)``, or None if the Pearson correlation is undefined."""
    common_items = a.keys() & b.keys()
    x = [a[item] for item in common_items]
    y = [b[item] for item in common_items]
    if len(set(x)) < 2 or len(set(y)) < 2:
        return None
    return round(float(np.corrcoef(x, y)[0, 1]), 9), len(common_items)


def user_based_recommendations(users, guests, centers):
    """Return ``(guest, item, cluster, neighbor, similarity, overlap, neighbor rating)`` rows."""
    user_clusters = assign_clusters(users, centers)
    rows = []
    for guest, cluster in assign_clusters(guests, centers).items():
        candidates = [
            (*match, -user)
            for user in users
            if user_clusters[user] == cluster
            and (match := pearson(guests[guest], users[user]))
        ]
        if candidates:
            similarity, overlap, negated_user_id = max(candidates)
            rows += [
                (guest, item, cluster, -negated_user_id, similarity, overlap, rating)
                for item, rating in users[-negated_user_id].items()
                if guests[guest].get(item, 0) == 0
            ]
    return rows


def item_distances(vectors):
    """Return ``{(larger item id, smaller item id): sum of squared rating differences}``."""
    distances = defaultdict(float)
    for vector in vectors.values():
        for dst, src in combinations(sorted(vector), 2):
            distances[src, dst] += (vector[src] - vector[dst]) ** 2
    return dict(distances)


def walk_chain(distances, start):
    """Greedily follow the shortest unvisited edge and return the ``(src, dst, distance)`` path."""
    unvisited_edges = defaultdict(list)
    for (a, b), distance in distances.items():
        unvisited_edges[a].append((distance, b))
        unvisited_edges[b].append((distance, a))
    for edges in unvisited_edges.values():
        edges.sort(reverse=True)
    node, path = start, []
    while unvisited_edges[node]:
        distance, next_node = unvisited_edges[node].pop()
        path.append((node, next_node, distance))
        node = next_node
    return path


def chain(distances, start=None):
    """Return the similarity chain and its seed edge as ``(src, dst, is_seed, distance)`` rows."""
    start = min(dst for _, dst in distances) if start is None else start
    path = walk_chain(distances, start)
    src, dst, distance = max(edge for edge in path if edge[1] == start)
    return [(src, dst, True, distance), *((s, d, False, x) for s, d, x in path)]


def nearest_center(distance, centers):
    return min(centers, key=lambda center: (abs(distance - center), -center))


def refine_bands(distances, bands, max_iter):
    """Run 1-D k-means and return ``(band, final center, size in the last iteration)`` rows."""
    for _ in range(max_iter):
        groups = defaultdict(list)
        for distance in distances:
            groups[nearest_center(distance, bands.values())].append(distance)
        members = {band: groups[center] for band, center in bands.items()}
        new_centers = {
            band: sum(group) / len(group) for band, group in members.items() if group
        }
        previous_bands, bands = bands, {**bands, **new_centers}
        if bands == previous_bands:
            break
    return [(band, center, len(members[band])) for band, center in bands.items()]


def item_based_recommendations(edges, centers, sheets):
    """Return ``(sheet, item, center, score)`` rows for each sheet's best band."""
    bands = defaultdict(list)
    for src, dst, _, distance in edges:
        bands[nearest_center(distance, centers)].append((src, dst, distance))
    rows = []
    for sheet, ratings in sheets:
        valid_ratings = {
            i: x for i, x in enumerate(ratings or []) if x is not None and 0 <= x <= 5
        }
        scores = []
        for center, band in bands.items():
            residuals = [
                distance - (valid_ratings[src] - valid_ratings[dst]) ** 2
                for src, dst, distance in band
                if src > dst and src in valid_ratings and dst in valid_ratings
            ]
            scores.append(
                ((center - sum(r * r for r in residuals) ** 0.5) ** 4, center)
            )
        score, center = min(scores)
        rows += [
            (sheet, item, center, score)
            for item in {src for src, _, _ in bands[center]}
        ]
    return rows
