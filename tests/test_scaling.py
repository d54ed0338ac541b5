"""Tests for the operators that handle large and skewed data, and for their query plans."""

import random
import re
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, row_number, spark_partition_id

from reelkin import settings
from reelkin.operators import joins, ranking
from reelkin.operators.components import connected_components
from reelkin.operators.ratings import filter_ratings_by_item, filter_ratings_by_user
from reelkin.plans import bands, clusters, explore, item_graph, neighbors, recommenders
from reelkin.plans.inputs import Inputs
from reelkin.small_tables import create_df_from_rows
from reelkin.workspace import (
    materialize_iteration,
    materialize,
    release,
    scratch_scope,
    get_checkpoint_dir,
)
from tests.comparing import assert_same_rows


def create_skewed_df(spark, n_rows, id_col):
    """Create a DataFrame in which half of the rows have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 5 != 0 THEN id % 37 END AS key"
    return spark.range(n_rows).selectExpr(key_expr, f"id AS {id_col}")


def get_max_task_fraction(df):
    partition_ids = df.select(spark_partition_id().alias("task")).toPandas().task
    return partition_ids.value_counts(normalize=True).max()


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def test_tiled_join_distributes_hot_key_and_matches_plain_join(spark, configure):
    configure({settings.JOIN_TILE_ROWS.key: "16"})
    left = create_skewed_df(spark, 300, "a")
    right = create_skewed_df(spark, 200, "b")
    joined = joins.tiled_join(left, right, ["key"], "a", "b")
    assert_same_rows(joined, left.join(right, "key"))
    assert get_max_task_fraction(joined) < 0.5


def test_skew_joins_are_correct_above_max_hot_keys(spark, tight_limits, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    left = create_skewed_df(spark, 600, "a")
    right = create_skewed_df(spark, 40, "b")
    assert_same_rows(
        joins.tiled_join(left, right, ["key"], "a", "b"), left.join(right, "key")
    )

    lookup = spark.range(30).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        joins.skew_aware_left_join(left, lookup, ["key"]),
        left.join(lookup, "key", "left"),
    )


def test_many_to_many_join_broadcasts_only_within_threshold(spark, configure, plan_of):
    left = create_skewed_df(spark, 60, "a")
    right = create_skewed_df(spark, 40, "b")
    configure({settings.BROADCAST_ROWS.key: "40"})
    assert "SortMergeJoin" not in plan_of(
        joins.many_to_many_join(left, right, ["key"], "a", "b")
    )
    configure({settings.BROADCAST_ROWS.key: "39"})
    assert "SortMergeJoin" in plan_of(
        joins.many_to_many_join(left, right, ["key"], "a", "b")
    )


def test_ranking_across_partitions_matches_window_row_number(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = create_skewed_df(spark, 1_000, "a").dropna()
    order_by = [desc(col("a") % 7), "a"]
    window_rank = row_number().over(Window.partitionBy("key").orderBy(*order_by))
    assert_same_rows(
        ranking.rank_within_groups(df, ["key"], order_by),
        df.withColumn("rank", window_rank),
    )

    indexed, n_rows = ranking.add_row_index(spark.range(1_000), [desc("id")], "n")
    assert n_rows == 1_000 and len(indexed.inputFiles()) > 1
    assert_same_rows(indexed, [(999 - n, n) for n in range(1_000)])


def test_top_k_limits_groups_before_shuffle(spark, plan_of):
    plan = plan_of(
        ranking.top_k_per_group(create_skewed_df(spark, 100, "a"), ["key"], ["a"], 3)
    )
    assert re.search(r"row_number\(\), 3, Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        explore.item_index,
        explore.rating_summary,
        explore.unseen_titles,
        clusters.center_distances,
        clusters.clustering_cost,
        neighbors.pearson_similarity,
        item_graph.item_distances,
        recommenders.cluster_favorite_recommendations,
    ],
)
def test_plans_have_no_nested_loop_joins_or_python_udfs(
    spark, odd_dir, executed_plans, job
):
    job(spark, odd_dir).collect()
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InArrow|InPandas", executed_plans()
    )


def test_band_scores_use_python_only_to_finish_chain(
    spark, odd_dir, executed_plans, plan_of
):
    assert not re.search(
        "Python|Arrow", plan_of(scores := bands.band_scores(spark, odd_dir))
    )
    scores.collect()
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InPandas", executed_plans()
    )


def test_executed_plans_include_table_writes(spark, odd_dir, executed_plans):
    clusters.cluster_silhouette(spark, odd_dir)
    assert "InArrow" in executed_plans() and "InsertInto" in executed_plans()


def test_sheet_item_filter_is_pushed_down_to_edge_scan(
    spark, odd_dir, configure, executed_plans
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    bands.band_scores(spark, odd_dir)
    assert re.search(r"PushedFilters: [^\]]*LessThan\(src,15\)", executed_plans())


def test_guest_user_pairs_are_not_shuffled(spark, small_dir, plan_of):
    plan = plan_of(neighbors.pearson_similarity(spark, small_dir))
    assert "hashpartitioning(user_id" in plan
    assert not re.search(r"hashpartitioning\([^)]*(guest_id|hub_id)", plan)


def test_filters_and_projections_are_pushed_down(spark, small_dir, plan_of):
    ratings = Inputs(spark, small_dir).ratings()
    assert "EqualTo(item_id,5)" in plan_of(filter_ratings_by_item(ratings, 5))
    plan = plan_of(filter_ratings_by_user(ratings, 4))
    assert "EqualTo(user_id,4)" in plan and "GreaterThanOrEqual(rating,0.5)" in plan
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:double>" in plan


def get_first_input_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_materialize_writes_to_checkpoint_dir_and_is_idempotent(spark):
    df = materialize(spark.range(3))
    assert get_first_input_file(df).is_relative_to(
        urlparse(get_checkpoint_dir(spark)).path
    )
    assert materialize(df) is df


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        inner_file = get_first_input_file(materialize(spark.range(3)))
        assert inner_file.exists()
    assert outer_file.exists() and not inner_file.exists()


def test_materialize_iteration_releases_previous_table(spark):
    previous = materialize(spark.range(3))
    previous_file = get_first_input_file(previous)
    current = materialize_iteration(previous, previous.where("id > 0"))
    assert current.count() == 2 and not previous_file.exists()
    with pytest.raises(KeyError):
        release(spark.read.parquet(str(get_first_input_file(current))))


def test_running_total_spans_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df, total = ranking.add_running_total(spark.range(100), ["id"], "id", "so_far")
    assert total == 4_950 and len(df.inputFiles()) > 1
    assert_same_rows(df, [(n, n * (n + 1) // 2) for n in range(100)])


def test_connected_components_handles_long_paths_in_random_order(spark):
    nodes = random.Random(1).sample(range(-50, 50), 100)
    paths = [nodes[:70], nodes[70:]]
    edges = [(max(pair), min(pair)) for path in paths for pair in pairwise(path)]
    components = connected_components(
        create_df_from_rows(spark, edges * 2, "high long, low long")
    )
    assert_same_rows(
        components, [(n, min(path)) for path in paths for n in path if n != min(path)]
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///x/"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///x"
