"""Tests for the read and shuffle costs of maintaining the rating store, and for edge-case rows."""

from itertools import pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from reelkin import settings
from reelkin.operators import item_pairs, joins
from reelkin.plans import ingest, item_graph
from reelkin.plans.inputs import Inputs
from reelkin.small_tables import create_df_from_rows
from reelkin.sources import stored_tables
from reelkin.sources.rating_store import RatingStore
from reelkin.sources.tables import SCHEMAS
from reelkin.streaming import jobs, jobs_sql
from reelkin.workspace import materialize
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.datasets import write_tables
from tests.test_streaming import StreamingInputs, get_rows_read_by_stage

RATING_LOG = [(n // 4, n % 7, 1.0 + n % 5, n) for n in range(400)]

EDGE_CASE_RATING_LOG = [
    (1, 1, 1.0, 0),
    (1, 1, 1.0, 0),
    (1, 2, 5.0, None),
    (None, 1, 2.0, 3),
    (None, 2, 4.0, 3),
    (2, None, 3.0, 1),
    (2, 1, None, 1),
]


def make_edge_case_lines(separator):
    # Synthetic data: a duplicate line, an invalid timestamp, a null line and an empty line.
    lines = [
        (1, "1 1 3 7"),
        (1, "1 1 3 7"),
        (2, "1 3 4 x"),
        (3, None),
        (4, ""),
        (5, "1 2 2 9"),
    ]
    return [
        (line_id, "part", line and line.replace(" ", separator))
        for line_id, line in lines
    ]


def measure_rows_read(spark, action):
    last_stage = max(get_rows_read_by_stage(spark), default=-1)
    action()
    return sum(
        n for stage, n in get_rows_read_by_stage(spark).items() if stage > last_stage
    )


def measure_rows_shuffled(spark, action):
    last_stage = max(get_rows_read_by_stage(spark), default=-1)
    action()
    status_store = spark.sparkContext._jsc.sc().statusStore()
    stages = (
        status_store.lastStageAttempt(stage)
        for stage in get_rows_read_by_stage(spark)
        if stage > last_stage
    )
    return sum(stage.shuffleWriteRecords() for stage in stages)


def read_keys_by_file(ratings):
    files = (
        pq.read_table(urlparse(path).path).to_pydict() for path in ratings.inputFiles()
    )
    return sorted(list(zip(file["user_id"], file["item_id"])) for file in files)


def test_store_build_reads_only_the_log_once(spark, tmp_path):
    log = Inputs(spark, write_tables(tmp_path / "in", ratings=RATING_LOG)).table(
        "ratings"
    )
    store = RatingStore(spark, f"{tmp_path}/store")
    assert measure_rows_read(spark, lambda: store.build(log)) == len(RATING_LOG)
    assert_same_rows(store.read(), [row[:3] for row in RATING_LOG])


def test_files_are_sorted_and_compacted_files_do_not_overlap(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(stored_tables, "WRITES_PER_MERGE", 2)
    store = RatingStore(spark, str(tmp_path))
    store.build(create_df_from_rows(spark, RATING_LOG[1:], SCHEMAS["ratings"]))
    assert all(keys == sorted(keys) for keys in read_keys_by_file(store.read()))

    store.add_log(create_df_from_rows(spark, RATING_LOG[:1], SCHEMAS["ratings"]))
    keys_by_file = read_keys_by_file(store.read())
    assert len(keys_by_file) > 1 and all(
        max(low) < min(high) for low, high in pairwise(keys_by_file)
    )


@pytest.mark.parametrize("n_ids", [0, 1, 5, 6, 20])
def test_lookup_collects_ids_or_id_range_in_one_scan(spark, monkeypatch, n_ids):
    monkeypatch.setattr(joins, "_MAX_LISTED_IDS", 5)
    ids = [(3 * n - 4,) for n in range(n_ids)]
    keys_df = materialize(create_df_from_rows(spark, [*ids, *ids, (None,)], "id long"))
    df = spark.range(-10, 100)
    assert (
        measure_rows_read(spark, lambda: joins.matching(df, keys_df, ["id"]))
        <= 2 * n_ids + 1
    )
    assert_same_rows(joins.matching(df, keys_df, ["id"]), ids)


def test_left_join_skips_semi_join_when_prefilter_is_disabled(spark, executed_plans):
    left = create_df_from_rows(spark, [(1, 1), (2, 2), (None, 3)], "id long, a long")
    right = create_df_from_rows(spark, [(1, 4), (3, 5), (None, 6)], "id long, b long")
    joined = joins.prefiltered_left_join(left, right, ["id"], prefilter=False)
    assert_same_rows(joined, [(1, 1, 4), (2, 2, None), (None, 3, None)])
    assert "LeftSemi" not in executed_plans() and "InsertInto" not in executed_plans()


@pytest.mark.parametrize("limit, is_filtered", [(2, True), (1, False)])
def test_distances_are_prefiltered_only_within_broadcast_threshold(
    spark, configure, executed_plans, limit, is_filtered
):
    configure({settings.BROADCAST_ROWS.key: str(limit)})
    schema = "user_id long, item_id long, rating double"
    rating_dfs = (
        create_df_from_rows(spark, [row], schema) for row in [(1, 1, 1.0), (1, 2, 3.0)]
    )
    histories = materialize(item_pairs.get_changed_histories(*rating_dfs))
    pairs = create_df_from_rows(
        spark, [(2, 1, 9.0, 1), (3, 1, 0.0, 1)], item_pairs.PAIR_SCHEMA
    )
    assert_same_rows(
        item_pairs.compute_changed_distances(pairs, histories),
        [(2, 1, 9.0, 1, 13.0, 2)],
    )
    assert ("LeftSemi" in executed_plans()) == is_filtered


def test_distance_update_handles_null_ids_and_duplicate_lines(
    spark, tmp_path, both_strategies
):
    data_dir = write_tables(
        tmp_path / "in",
        ratings=EDGE_CASE_RATING_LOG,
        rating_text_lines=make_edge_case_lines("::"),
    )
    assert_same_rows(
        item_graph.update_item_distances(spark, data_dir, f"{tmp_path}/store"),
        [
            (2, 1, 20.0, 2, 8.0, 2),
            (3, 1, None, None, 1.0, 1),
            (3, 2, None, None, 1.0, 1),
        ],
    )


def test_first_batch_written_to_store_is_shuffled_once(spark, tmp_path):
    log = Inputs(spark, write_tables(tmp_path / "in", ratings=RATING_LOG)).table(
        "ratings"
    )
    store = RatingStore(spark, f"{tmp_path}/store")
    assert measure_rows_shuffled(spark, lambda: store.add_log(log)) == len(RATING_LOG)
    assert_same_rows(store.ratings.read(), [(*row, 0, 0) for row in RATING_LOG])


def test_stream_shuffles_ratings_only_to_deduplicate_and_pair(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", ratings=RATING_LOG)
    store_dir = f"{tmp_path}/store"
    n_shuffled = measure_rows_shuffled(
        spark, lambda: jobs.stream_item_distances(spark, data_dir, store_dir)
    )
    assert 2 * len(RATING_LOG) < n_shuffled < 3 * len(RATING_LOG)
    distances = RatingStore(spark, store_dir).read_distances()
    assert_matches_sql(distances, jobs_sql.ITEM_DISTANCES, data_dir)


def test_later_batches_handle_null_ids_null_timestamps_and_duplicates(
    spark, tmp_path, both_strategies
):
    inputs = StreamingInputs(tmp_path / "in", "ratings", {})
    store_dir = f"{tmp_path}/store"
    inputs.deliver([*EDGE_CASE_RATING_LOG, (3, 1, 2.0, 5), (4, 1, 4.0, 1)])
    jobs.stream_item_distances(spark, inputs.data_dir, store_dir)
    second_batch = [
        (1, 1, 3.0, None),
        (1, 2, 5.0, 8),
        (3, 1, 2.0, None),
        (4, 1, 1.0, 9),
    ]
    inputs.deliver([*second_batch, *second_batch, (None, 1, 1.0, 4)])

    assert_same_rows(
        jobs.stream_item_distances(spark, inputs.data_dir, store_dir), [(2, 1, 8.0, 2)]
    )
    keyed_rows = [(1, 1, 3.0, None), (1, 2, 5.0, 8), (3, 1, 2.0, 5), (4, 1, 4.0, 1)]
    null_key_rows = [
        (None, 1, 1.0, 4),
        (None, 1, 2.0, 3),
        (None, 2, 4.0, 3),
        (2, None, 3.0, 1),
    ]
    stored = RatingStore(spark, store_dir).ratings.read()
    assert_same_rows(stored, [(*row, 0, 0) for row in keyed_rows + null_key_rows])


def test_merge_looks_up_incoming_ratings_once(spark, tmp_path, both_strategies):
    # Synthetic data: user IDs spread across the stored table's key range.
    lines = [(user, "part", f"{user},1,5,0") for user in range(0, 100, 11)]
    data_dir = write_tables(tmp_path / "in", ratings=RATING_LOG, rating_csv_lines=lines)
    store_dir = f"{tmp_path}/store"
    RatingStore(spark, store_dir).build(Inputs(spark, data_dir).table("ratings"))
    n_read = measure_rows_read(
        spark, lambda: ingest.merge_rating_delivery(spark, data_dir, store_dir)
    )
    assert n_read < 2 * len(RATING_LOG)


@pytest.mark.parametrize(
    "keeps_distances", [False, True], ids=["ratings", "distances too"]
)
def test_merge_handles_null_ids_and_duplicate_lines(
    spark, tmp_path, both_strategies, keeps_distances
):
    data_dir = write_tables(
        tmp_path / "in",
        ratings=EDGE_CASE_RATING_LOG,
        rating_csv_lines=make_edge_case_lines(","),
    )
    store_dir = f"{tmp_path}/store"
    store = RatingStore(spark, store_dir)
    if keeps_distances:
        store.build(Inputs(spark, data_dir).table("ratings"))
        store.keep_distances()

    null_key_rows = [(None, 1, 2.0, 3), (None, 2, 4.0, 3), (2, None, 3.0, 1)]
    keyed_rows = [
        (1, 1, 3.0, 1.0, "updated"),
        (1, 2, 5.0, 5.0, "kept"),
        (1, 3, 4.0, None, "inserted"),
    ]
    assert_same_rows(
        ingest.merge_rating_delivery(spark, data_dir, store_dir),
        keyed_rows + [(*row[:3], row[2], "kept") for row in null_key_rows],
    )
    merged = [(1, 1, 3.0, 7, 4, 2), (1, 2, 5.0, None, 2, 1), (1, 3, 4.0, None, 1, 1)]
    assert_same_rows(
        store.ratings.read(), merged + [(*row, 1, 0) for row in null_key_rows]
    )
    distances = [(2, 1, 8.0, 2), (3, 1, 1.0, 1), (3, 2, 1.0, 1)]
    assert_same_rows(store.read_distances(), distances if keeps_distances else [])
