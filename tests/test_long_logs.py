"""Tests that large rating logs are deduplicated in bounded partitions with unchanged results."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from reelkin import settings
from reelkin.operators.ratings import deduplicate_ratings
from reelkin.plans import evaluation, neighbors, recommenders, serving
from reelkin.plans.inputs import Inputs
from reelkin.streaming import jobs
from tests.comparing import assert_same_rows
from tests.datasets import write_tables

ROWS_PER_PARTITION = 100
N_USERS, N_ITEMS = 160, 5
N_PARTITIONS = N_USERS * N_ITEMS // ROWS_PER_PARTITION


@pytest.fixture
def long_log(tmp_path, configure):
    """Write tables where every user gives item n a rating of n, as does guest 1 for items 1-3."""
    configure({settings.PARTITION_ROWS.key: str(ROWS_PER_PARTITION)})
    items = range(1, N_ITEMS + 1)
    return write_tables(
        tmp_path,
        ratings=[
            (user, item, float(item), 0) for user in range(N_USERS) for item in items
        ],
        guest_ratings=[(1, item, float(item)) for item in items[:3]],
        movies=[(item, f"Movie {item}", "Drama") for item in items],
        preset_centers=[(7, 1, 1.0)],
    )


def assert_bounded_shuffles(plans):
    """Assert that every shuffle on (user_id, item_id) uses ``N_PARTITIONS`` partitions.

    The count over the small sample used to detect hot keys is exempt.
    """
    shuffle_pattern = r"hashpartitioning\(user_id#\w+, item_id#\w+, (\d+)\), [A-Z].*\n(?!.*partial_count)"
    assert set(map(int, re.findall(shuffle_pattern, plans))) == {N_PARTITIONS}


def test_large_log_is_deduplicated_in_bounded_partitions(spark, long_log):
    ratings_df = Inputs(spark, long_log).ratings()
    partition_ids = (
        ratings_df.select(spark_partition_id().alias("task")).toPandas().task
    )
    assert (
        len(partition_ids) == N_USERS * N_ITEMS
        and partition_ids.value_counts().max() < 1.5 * ROWS_PER_PARTITION
    )


def test_hot_key_is_aggregated_before_repartitioning(spark, configure, executed_plans):
    configure({settings.PARTITION_ROWS.key: str(ROWS_PER_PARTITION)})
    log_df = spark.range(800).selectExpr(
        "if(id < 400, 0, nullif(id % 50, 7)) AS user_id",
        "if(id < 400, 0, nullif(id % 3, 2)) AS item_id",
        "double(nullif(id % 13, 4)) / 2 AS rating",
    )
    assert_same_rows(deduplicate_ratings(log_df, 800), deduplicate_ratings(log_df))
    assert "LeftAnti" in executed_plans()


def test_weighted_neighbor_recommendations_use_bounded_shuffles(
    spark, long_log, executed_plans
):
    result_df = recommenders.weighted_neighbor_recommendations(spark, long_log)
    assert_same_rows(result_df, [(1, 1, 5, 5.0, 20), (1, 2, 4, 4.0, 20)])
    assert_bounded_shuffles(executed_plans())


def test_pearson_similarity_shuffles_only_guest_rated_items(
    spark, long_log, executed_plans
):
    result_df = neighbors.pearson_similarity(spark, long_log)
    assert_same_rows(result_df, [(1, user, 3, 1.0) for user in range(N_USERS)])
    assert_bounded_shuffles(plans := executed_plans())
    assert re.search(
        r"hashpartitioning\(user_id#\w+, item_id(.*\n){1,3}.*LeftSemi", plans
    )


def test_neighbor_holdout_hits_use_bounded_shuffles(spark, long_log, executed_plans):
    assert_same_rows(
        evaluation.neighbor_holdout_hits(spark, long_log), [(1, 0, 1, 3, 1)]
    )
    assert_bounded_shuffles(plans := executed_plans())
    assert re.search(r"pmod\(\w*hash\w*\(user_id#.*, 3\) = 0", plans)


def test_cluster_pruning_loss_uses_bounded_shuffles(spark, long_log, executed_plans):
    result_df = neighbors.cluster_pruning_loss(spark, long_log)
    assert_same_rows(result_df, [(1, N_USERS, 0, 1.0, N_USERS, 0, 1.0)])
    assert_bounded_shuffles(executed_plans())


def test_recommend_all_unseen_uses_bounded_shuffles(spark, long_log, executed_plans):
    result_df = recommenders.recommend_all_unseen(spark, long_log)
    assert_same_rows(result_df, [(1, 4, 0, 4.0, "Movie 4"), (1, 5, 0, 5.0, "Movie 5")])
    assert_bounded_shuffles(executed_plans())


def test_recommend_with_preset_centers_uses_bounded_shuffles(
    spark, long_log, executed_plans
):
    result_df = recommenders.recommend_with_preset_centers(spark, long_log)
    assert_same_rows(
        result_df,
        [
            (1, item, 7, 0, 1.0, 3, float(item), f"Movie {item}", "Drama")
            for item in (4, 5)
        ],
    )
    assert_bounded_shuffles(executed_plans())


def test_recommendation_exposure_deduplicates_log_once(spark, long_log, executed_plans):
    result_df = recommenders.recommendation_exposure(spark, long_log)
    assert not any("/ratings.parquet" in path for path in result_df.inputFiles())
    assert_same_rows(
        result_df, [(item, int(item > 3), N_USERS) for item in range(1, N_ITEMS + 1)]
    )
    assert_bounded_shuffles(executed_plans())


def test_rank_cluster_neighbors_uses_bounded_shuffles(spark, long_log, executed_plans):
    result_df = neighbors.rank_cluster_neighbors(spark, long_log)
    assert_same_rows(
        result_df, [(1, user, user + 1, 1.0, 3) for user in range(N_USERS)]
    )
    assert_bounded_shuffles(executed_plans())


def test_streaming_job_sorts_log_in_bounded_partitions(spark, long_log, executed_plans):
    result_df = jobs.stream_guest_recommendations(spark, long_log)
    assert_same_rows(result_df, [(1, 4, 0, 1.0, "Movie 4"), (1, 5, 0, 1.0, "Movie 5")])
    assert_bounded_shuffles(plans := executed_plans())
    range_shuffles = re.findall(
        r"rangepartitioning\((user_id|item_id)#.*, (\d+)\), [A-Z]", plans
    )
    assert set(range_shuffles) == {
        ("user_id", str(N_PARTITIONS)),
        ("item_id", str(N_PARTITIONS)),
    }


def test_saved_cluster_training_and_serving_use_bounded_shuffles(
    spark, long_log, executed_plans
):
    result_df = serving.recommend_from_saved_clusters(spark, long_log)
    assert_same_rows(
        result_df,
        [
            (1, item, 7, 0, 1.0, 3, float(item), f"Movie {item}", "Drama")
            for item in (4, 5)
        ],
    )
    assert_bounded_shuffles(executed_plans())
