"""Tests for item pairs, the item graph and the similarity chain that traverses it."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.operators import chain, item_graph, item_pairs
from reelkin.operators.components import item_components
from reelkin.plans.item_graph import approx_distance_quantiles, likeness_chain
from reelkin.settings import JOIN_TILE_ROWS, TASK_ROWS
from reelkin.small_tables import create_df_from_rows
from tests import brute_force
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.datasets import PAIRS_SCHEMA, RATINGS_SCHEMA, read_rows

graphs = st.dictionaries(
    st.sampled_from([(src, dst) for dst, src in combinations(range(-2, 7), 2)]),
    st.sampled_from([0.0, 0.25, 1.0, 2.0, 9.0]),
    min_size=6,
    max_size=25,
)


def create_pairs_df(spark, distances):
    return create_df_from_rows(
        spark, [(*pair, distance) for pair, distance in distances.items()], PAIRS_SCHEMA
    )


def compute_item_distances(data_dir):
    return brute_force.item_distances(
        brute_force.deduplicate_ratings(read_rows(data_dir, "ratings"))
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(graphs, st.data())
def test_chain_edges_match_brute_force(spark, distances, data):
    start = data.draw(
        st.sampled_from(sorted({item for pair in distances for item in pair}))
    )
    edges_df = chain.build_chain_edges(create_pairs_df(spark, distances), start)
    assert_same_rows(edges_df, brute_force.chain(distances, start))


@pytest.mark.parametrize("seed", range(3))
def test_chain_matches_brute_force_when_split_into_many_ranges(spark, configure, seed):
    configure({TASK_ROWS.key: "25"})
    rng = random.Random(seed)
    pairs = rng.sample(list(combinations(range(40), 2)), 130)
    distances = {(src, dst): float(rng.randrange(12)) for dst, src in pairs}
    assert_same_rows(
        chain.build_chain_edges(create_pairs_df(spark, distances)),
        brute_force.chain(distances),
    )


def test_chain_fully_traverses_long_path_with_decreasing_distances(spark, configure):
    configure({TASK_ROWS.key: "1000"})
    distances = {(n + 1, n): 3_000.0 - n for n in range(3_000)}
    assert (
        chain.build_chain_edges(create_pairs_df(spark, distances)).count()
        == 2 * len(distances) + 1
    )


def test_saved_chain_matches_brute_force_on_typical_ratings(
    spark, medium_dir, tmp_path
):
    likeness_chain(spark, medium_dir, str(tmp_path))
    chain_table = spark.read.parquet(f"{tmp_path}/chain").toArrow()
    edges = zip(*(column.to_pylist() for column in chain_table.columns))
    assert sorted(edges) == sorted(
        brute_force.chain(compute_item_distances(medium_dir))
    )


def test_chain_is_empty_when_start_item_has_no_edges(spark):
    assert chain.build_chain_edges(
        create_pairs_df(spark, {(2, 1): 1.0}), start=7
    ).isEmpty()


def test_similarity_walks_are_chain_prefixes(spark, odd_dir):
    distances = compute_item_distances(odd_dir)
    walks_df = chain.build_similarity_walks(
        item_graph.add_reverse_edges(create_pairs_df(spark, distances)), 13
    )
    expected = [
        (start, step, *edge)
        for start in {item for pair in distances for item in pair}
        for step, edge in enumerate(brute_force.walk_chain(distances, start)[:13], 1)
    ]
    assert_same_rows(walks_df, expected)


def test_unused_edges_are_the_complement_of_chain_edges(spark, odd_dir):
    pairs_df = create_pairs_df(spark, compute_item_distances(odd_dir))
    unused_df = item_graph.exclude_used_edges(
        item_graph.add_reverse_edges(pairs_df), chain.build_chain_edges(pairs_df)
    )
    assert not unused_df.isEmpty()
    assert_same_rows(chain.find_unused_edges(pairs_df), unused_df)


def test_pairs_of_a_skewed_user_are_spread_across_partitions(spark, configure):
    configure({JOIN_TILE_ROWS.key: "32"})
    ratings_df = create_df_from_rows(
        spark, [(1, item, 1.0 + item % 5) for item in range(400)], RATINGS_SCHEMA
    )
    pairs_df = item_pairs.build_co_rated_pairs(ratings_df).selectExpr(
        "src", "dst", "spark_partition_id() task"
    )
    pairs_pdf = pairs_df.toPandas()
    assert (
        len(pairs_pdf)
        == len(pairs_pdf.drop_duplicates(["src", "dst"]))
        == 400 * 399 // 2
    )
    assert pairs_pdf.task.value_counts(normalize=True).max() < 0.5


def test_edge_list_conversions_and_filters(spark):
    edges_df = create_df_from_rows(
        spark, [(1, 2, 4.0), (2, 1, 4.0), (1, 2, 4.0), (3, 1, 0.0)], PAIRS_SCHEMA
    )
    assert_same_rows(
        item_graph.canonicalize_edges(edges_df), [(2, 1, 4.0), (3, 1, 0.0)]
    )

    symmetric_df = item_graph.symmetrize_edges(edges_df)
    assert_same_rows(symmetric_df, [(1, 2, 4.0), (2, 1, 4.0), (1, 3, 0.0), (3, 1, 0.0)])
    assert_same_rows(
        item_graph.explode_adjacency_lists(
            item_graph.build_adjacency_lists(symmetric_df)
        ),
        symmetric_df,
    )
    assert_same_rows(item_graph.filter_edges_by_item(symmetric_df, 3), [(3, 1, 0.0)])
    incident_df = item_graph.filter_edges_by_item(symmetric_df, 3, either_end=True)
    assert_same_rows(incident_df, [(3, 1, 0.0), (1, 3, 0.0)])


def test_connected_components_span_long_paths(spark):
    shuffled_items = random.Random(5).sample(range(1_000, 1_200), 200)
    user_histories = [*pairwise(range(200)), *pairwise(shuffled_items), (5_000,)]
    rows = [
        (user, item, 3.0)
        for user, history in enumerate(user_histories)
        for item in history
    ]
    expected = [(item, 0, 200) for item in range(200)] + [
        (item, 1_000, 200) for item in shuffled_items
    ]
    components_df = item_components(create_df_from_rows(spark, rows, RATINGS_SCHEMA))
    assert_same_rows(components_df, [*expected, (5_000, 5_000, 1)])


def test_distance_quantiles_are_within_rank_error_tolerance(spark, medium_dir):
    distances = np.sort(list(compute_item_distances(medium_dir).values()))
    rows = to_sorted_rows(approx_distance_quantiles(spark, medium_dir))
    assert [percentile for percentile, *_ in rows] == list(range(1, 100))
    for percentile, distance, n_pairs in rows:
        lower_rank, upper_rank = (
            np.searchsorted(distances, distance, side) for side in ("left", "right")
        )
        assert n_pairs == len(distances) and lower_rank < upper_rank
        assert (
            lower_rank / n_pairs - 0.001
            <= percentile / 100
            <= upper_rank / n_pairs + 0.001
        )


def test_distance_quantiles_are_empty_without_pairs(spark, unrated_dir):
    assert approx_distance_quantiles(spark, unrated_dir).isEmpty()
