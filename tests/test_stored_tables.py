"""Tests for versioned tables and the batch jobs that maintain them."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, raise_error, when

from reelkin.cli import run_job
from reelkin.plans import (
    explore,
    explore_sql,
    ingest,
    ingest_sql,
    item_graph,
    item_graph_sql,
)
from reelkin.small_tables import create_df_from_rows
from reelkin.sources import stored_tables
from reelkin.sources.lines import read_quarantine
from reelkin.sources.rating_store import RatingStore
from reelkin.sources.stored_tables import WRITES_PER_MERGE, StoredTable
from reelkin.sources.tables import SCHEMAS
from reelkin.streaming import jobs as streams
from tests import brute_force
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    to_sorted_rows,
    run_sql,
)
from tests.datasets import (
    WRONG_FIELD_COUNT_LINES,
    INVALID_FIELD_LINES,
    make_edge_case_tables,
    read_rows,
    write_parquet_file,
    write_tables,
)

SCHEMA = "id long, value long"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, f"{tmp_path}/table", SCHEMA, ["id"])


def test_upserts_match_dict_updates(spark, table):
    rng = random.Random(0)
    expected = {}
    snapshots = []
    assert table.read().isEmpty()
    for version in range(WRITES_PER_MERGE + 2):
        snapshots.append(dict(expected))
        changes = dict.fromkeys(rng.sample(range(30), version % 5), version)
        table.add(create_df_from_rows(spark, changes.items(), SCHEMA))
        expected |= changes

    assert_same_rows(table.read(), expected.items())
    assert_same_rows(table.read(before=5), snapshots[5].items())
    active_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    obsolete_dirs = {path.split("/")[-1] for path in table.obsolete_folders()}
    assert (len(active_dirs), len(obsolete_dirs - active_dirs)) == (3, WRITES_PER_MERGE)


@pytest.mark.parametrize("key", [["id"], []], ids=["upsert", "append"])
def test_compacted_writes_are_compacted_again(spark, tmp_path, monkeypatch, key):
    monkeypatch.setattr(stored_tables, "WRITES_PER_MERGE", 2)
    table = StoredTable(spark, str(tmp_path), SCHEMA, key)
    rows = [(version % 5, version) for version in range(7)]
    for row in rows:
        table.add(create_df_from_rows(spark, [row], SCHEMA))
    assert_same_rows(table.read(), dict(rows).items() if key else rows)
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 3


def test_upsert_replaces_all_rows_for_key(spark, table):
    table.add(create_df_from_rows(spark, [(1, 1), (1, 2), (2, 3)], SCHEMA))
    table.add(create_df_from_rows(spark, [(1, 4), (1, 5), (1, 6)], SCHEMA))
    table.add(create_df_from_rows(spark, [(1, 7), (1, 8)], SCHEMA))
    assert_same_rows(table.read(), [(1, 7), (1, 8), (2, 3)])


@pytest.mark.parametrize("key", [["id"], []], ids=["upsert", "append"])
def test_rewriting_a_version_overwrites_it(spark, tmp_path, key):
    table = StoredTable(spark, str(tmp_path), SCHEMA, key)
    table.add(create_df_from_rows(spark, [(1, 1)], SCHEMA), 0)
    table.add(create_df_from_rows(spark, [(2, 2)], SCHEMA), 1)
    table.add(create_df_from_rows(spark, [(3, 3)], SCHEMA), 1)
    assert_same_rows(table.read(), [(1, 1), (3, 3)])


def test_failed_write_is_not_visible_to_readers(spark, table):
    table.add(create_df_from_rows(spark, [(1, 1)], SCHEMA))
    failing_expr = when(col("id") == 7, raise_error("lost")).otherwise(col("id"))
    with pytest.raises(Exception, match="lost"):
        table.add(spark.range(8).withColumn("value", failing_expr))
    assert_same_rows(table.read(), [(1, 1)])

    table.add(create_df_from_rows(spark, [(2, 2)], SCHEMA))
    assert_same_rows(table.read(), [(1, 1), (2, 2)])


def test_rebuilding_rating_table_overwrites_it(spark, odd_dir, tmp_path):
    ingest.build_rating_table(spark, odd_dir, f"{tmp_path}/out")
    new_data_dir = write_tables(
        tmp_path / "later", ratings=[(1, 2, 3.0, 9), (1, 2, 4.0, None)]
    )
    ingest.build_rating_table(spark, new_data_dir, f"{tmp_path}/out")
    assert_same_rows(spark.sql("SELECT * FROM rating_table"), [(1, 2, 4.0, None, 2)])


def test_merge_rating_delivery_is_idempotent(spark, odd_dir, tmp_path):
    merged = [
        row[:3] for row in to_sorted_rows(run_sql(ingest_sql.MERGED_RATINGS, odd_dir))
    ]
    ingest.merge_rating_delivery(spark, odd_dir, str(tmp_path))
    assert_same_rows(RatingStore(spark, str(tmp_path)).read(), merged)

    rerun_result = ingest.merge_rating_delivery(spark, odd_dir, str(tmp_path))
    assert_same_rows(rerun_result, [(*row, row[2], "kept") for row in merged])
    assert_same_rows(RatingStore(spark, str(tmp_path)).read(), merged)


def compute_pair_distances(log):
    distances = brute_force.item_distances(brute_force.deduplicate_ratings(log))
    return [(*pair, distance) for pair, distance in distances.items()]


def test_incremental_distances_match_full_recomputation(spark, odd_dir, tmp_path):
    assert not item_graph.update_item_distances(spark, odd_dir, str(tmp_path)).isEmpty()
    assert item_graph.update_item_distances(spark, odd_dir, str(tmp_path)).isEmpty()

    incoming_ratings = [
        row[1:]
        for row in to_sorted_rows(run_sql(ingest_sql.TYPED_TEXT_RATINGS, odd_dir))
    ]
    stored = RatingStore(spark, str(tmp_path)).read_distances().drop("support")
    assert_same_rows(
        stored, compute_pair_distances(read_rows(odd_dir, "ratings") + incoming_ratings)
    )


def test_distances_without_committed_ratings_are_superseded(spark, tmp_path):
    first_batch = [(1, 1, 1.0, 0), (1, 2, 5.0, 0)]
    second_batch = [(1, 1, 4.0, 0), (1, 3, 2.0, 0)]
    store = RatingStore(spark, str(tmp_path))
    store.build(create_df_from_rows(spark, first_batch, SCHEMAS["ratings"]))
    store.keep_distances()
    store.distances.add(
        create_df_from_rows(spark, [(9, 1, 16.0, 1)], store.distances.schema)
    )
    assert_same_rows(
        store.read_distances().drop("support"), compute_pair_distances(first_batch)
    )

    store.add_log(create_df_from_rows(spark, second_batch, SCHEMAS["ratings"]))
    assert_same_rows(
        store.read_distances().drop("support"),
        compute_pair_distances(first_batch + second_batch),
    )


def test_batch_and_streaming_jobs_can_share_one_store(
    spark, odd_dir, tmp_path, monkeypatch
):
    store_dir = f"{tmp_path}/store"
    original_add = StoredTable.add
    new_ratings = [
        (1, 2, 0.5, 7),
        (1, -3, 4.0, 7),
        (990, 1, 2.0, None),
        (990, 2, 5.0, 7),
    ]
    write_parquet_file(f"{tmp_path}/later/ratings.parquet", "ratings", new_ratings)

    def fail_before_ratings_write(table, *args):
        if table.path.endswith("/ratings"):
            raise OSError("Lost between two tables.")
        return original_add(table, *args)

    ingest.build_rating_table(spark, odd_dir, store_dir, view="shared")
    streams.stream_item_distances(spark, odd_dir, store_dir)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "add", fail_before_ratings_write)
        streams.stream_rating_ingest(spark, odd_dir, store_dir)
    Path(store_dir, "checkpoints").rename(tmp_path / "earlier checkpoints")
    streams.stream_item_distances(spark, f"{tmp_path}/later", store_dir)
    ingest.merge_rating_delivery(spark, odd_dir, store_dir)
    changed = item_graph.update_item_distances(spark, odd_dir, store_dir)
    assert not changed.where("old_support > 0").isEmpty()
    ingested = streams.stream_rating_ingest(spark, odd_dir, store_dir)

    queries = (ingest_sql.TYPED_TEXT_RATINGS, ingest_sql.TYPED_CSV_RATINGS)
    parsed_rows = [
        row[1:] for sql in queries for row in to_sorted_rows(run_sql(sql, odd_dir))
    ]
    line_counts = Counter(row[:2] for row in parsed_rows if 0.5 <= row[2] <= 5)
    full_log = read_rows(odd_dir, "ratings") + new_ratings + parsed_rows
    ratings = brute_force.flat(brute_force.deduplicate_ratings(full_log))
    assert_same_rows(ingested, [(*row, line_counts[row[:2]]) for row in ratings])
    assert_same_rows(
        spark.table("shared").where("n_rows >= 0").drop("ts", "n_rows"), ratings
    )
    distances = RatingStore(spark, store_dir).read_distances()
    assert_same_rows(distances.drop("support"), compute_pair_distances(full_log))
    n_malformed = 2 * len(WRONG_FIELD_COUNT_LINES + INVALID_FIELD_LINES)
    assert read_quarantine(spark, f"{store_dir}/quarantine").count() == n_malformed


def test_stale_outputs_in_data_dir_do_not_hide_new_ratings(spark, odd_dir, tmp_path):
    log = make_edge_case_tables()["ratings"]
    write_parquet_file(f"{tmp_path}/ratings.parquet/1.parquet", "ratings", log[:60])
    for job in ("build_rating_table", "likeness_chain"):
        run_job(spark, job, str(tmp_path), f"{tmp_path}/prepared")
    write_parquet_file(f"{tmp_path}/ratings.parquet/2.parquet", "ratings", log[60:])

    summary = explore.rating_summary(spark, str(tmp_path))
    assert_matches_sql(summary, explore_sql.RATING_SUMMARY, odd_dir)
    chain = item_graph.likeness_chain(spark, str(tmp_path))
    assert_matches_sql(chain, item_graph_sql.LIKENESS_CHAIN, odd_dir)
