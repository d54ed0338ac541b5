"""Tests that streaming jobs match the batch result regardless of micro-batching and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from reelkin.sources.lines import read_quarantine
from reelkin.sources.rating_files import TEXT
from reelkin.sources.stored_tables import StoredTable
from reelkin.sources.tables import SCHEMAS, stream_table
from reelkin.streaming import jobs, jobs_sql
from reelkin.streaming.ratings import (
    start_item_activity_stream,
    start_rating_table_stream,
)
from tests import datasets
from tests.comparing import assert_matches_sql, assert_same_rows

STREAMING_CASES = [
    (jobs.stream_rating_ingest, "rating_text_lines", jobs_sql.INGESTED_RATINGS),
    (jobs.stream_item_activity, "ratings", jobs_sql.DAILY_ITEM_ACTIVITY),
    (jobs.stream_user_clusters, "ratings", jobs_sql.USER_CLUSTERS),
    (jobs.stream_item_distances, "ratings", jobs_sql.ITEM_DISTANCES),
    (
        jobs.stream_guest_recommendations,
        "guest_ratings",
        jobs_sql.GUEST_RECOMMENDATIONS,
    ),
    (jobs.stream_sheet_bands, "guest_sheets", jobs_sql.SHEET_BANDS),
]


class StreamingInputs:
    """Input tables, one of which is a directory used as a streaming file source."""

    def __init__(self, data_dir, streamed_table, tables):
        self.data_dir = str(data_dir)
        self.streamed = streamed_table
        self.n_files = 0
        self.path = f"{data_dir}/{streamed_table}.parquet"
        for name in SCHEMAS.keys() - {streamed_table}:
            datasets.write_parquet_file(
                f"{data_dir}/{name}.parquet", name, tables.get(name, [])
            )

    def deliver(self, rows):
        self.n_files += 1
        datasets.write_parquet_file(
            f"{self.path}/{self.n_files}.parquet", self.streamed, rows
        )


@pytest.mark.parametrize(
    "job, streamed, sql",
    STREAMING_CASES,
    ids=[row[0].__name__ for row in STREAMING_CASES],
)
def test_stream_resumes_after_stop_and_crash(
    spark, odd_dir, tmp_path, monkeypatch, job, streamed, sql
):
    tables = datasets.make_edge_case_tables()
    rows = random.Random(0).sample(tables[streamed], len(tables[streamed]))
    inputs = StreamingInputs(tmp_path / "in", streamed, tables)
    output_dir = f"{tmp_path}/out"

    inputs.deliver(rows[0::3])
    job(spark, inputs.data_dir, output_dir)

    original_add = StoredTable.add

    def add_and_crash(table, *args):
        original_add(table, *args)
        raise OSError("Lost before the stream could record the batch.")

    inputs.deliver(rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "add", add_and_crash)
        job(spark, inputs.data_dir, output_dir)
    assert not spark.streams.active

    inputs.deliver(rows[2::3])
    assert_matches_sql(job(spark, inputs.data_dir, output_dir), sql, odd_dir)


def test_recommendations_are_removed_once_guest_has_rated_all_items(spark, tmp_path):
    tables = {
        "ratings": [(1, item, float(item), 0) for item in (1, 2, 3)],
        "movies": [(3, "Third", None)],
        "preset_centers": [(0, 1, 1.0)],
    }
    inputs = StreamingInputs(tmp_path / "in", "guest_ratings", tables)
    output_dir = f"{tmp_path}/out"
    inputs.deliver([(9, 1, 1.0), (9, 2, 5.0)])
    recommendations = jobs.stream_guest_recommendations(
        spark, inputs.data_dir, output_dir
    )
    assert_same_rows(recommendations, [(9, 3, 1, 1.0, "Third")])

    inputs.deliver([(9, 3, 4.0)])
    assert jobs.stream_guest_recommendations(
        spark, inputs.data_dir, output_dir
    ).isEmpty()


def test_malformed_lines_from_all_batches_are_quarantined(spark, tmp_path):
    inputs = StreamingInputs(tmp_path / "in", "rating_text_lines", {})
    # The second line of each file is intentionally malformed.
    inputs.deliver([(1, "a", "1::2::3::0"), (2, "a", "1::2")])
    inputs.deliver([(3, "b", "1::2::1::0"), (4, "b", "x::2::5::0")])
    lines = stream_table(
        spark, inputs.path, SCHEMAS["rating_text_lines"], files_per_batch=1
    )

    assert_same_rows(
        start_rating_table_stream(lines, TEXT, f"{tmp_path}/out").wait(),
        [(1, 2, 3.0, 2)],
    )
    assert_same_rows(
        read_quarantine(spark, f"{tmp_path}/out/quarantine"),
        [(2, "a", "1::2", "bad_shape"), (4, "b", "x::2::5::0", "bad_number")],
    )


def test_table_is_readable_while_stream_is_running(spark, tmp_path):
    inputs = StreamingInputs(tmp_path / "in", "ratings", {})
    inputs.deliver([(1, 7, 4.0, 1_000 * 86_400)])
    log = stream_table(spark, inputs.path, SCHEMAS["ratings"])
    stream = start_item_activity_stream(
        log, f"{tmp_path}/out", interval="100 milliseconds"
    )
    try:
        stream.queries[0].processAllAvailable()
        assert_same_rows(stream.read(), [(7, 1_000 * 86_400, 1, 4.0)])

        inputs.deliver([(1, 7, 4.0, 1_000 * 86_400), (2, 7, 2.0, 5)])
        stream.queries[0].processAllAvailable()
        assert_same_rows(stream.read(), [(7, 1_000 * 86_400, 1, 4.0), (7, 0, 1, 2.0)])
    finally:
        stream.stop()


def get_rows_read_by_stage(spark):
    """Return the number of rows read from files by each stage so far, keyed by stage ID."""
    context = spark.sparkContext
    context._jsc.sc().listenerBus().waitUntilEmpty()
    empty_quantiles = context._gateway.new_array(context._jvm.double, 0)
    java_stages = (
        context._jsc.sc()
        .statusStore()
        .stageList(None, False, False, empty_quantiles, [])
    )
    stages = (java_stages.apply(i) for i in range(java_stages.size()))
    return {stage.stageId(): stage.inputRecords() for stage in stages}


@pytest.mark.parametrize(
    "job, streamed",
    [case[:2] for case in STREAMING_CASES[:4]],
    ids=[c[0].__name__ for c in STREAMING_CASES[:4]],
)
def test_small_batch_avoids_full_table_scan(spark, tmp_path, configure, job, streamed):
    configure(
        {
            "parquet.page.row.count.limit": "100",
            "parquet.page.size.row.check.max": "100",
        }
    )
    rows = [(n // 2, n, 3.0, n * 3_600) for n in range(20_000)]
    if streamed == "rating_text_lines":
        rows = [(n, "part", "::".join(map(str, row))) for n, row in enumerate(rows)]
    inputs = StreamingInputs(tmp_path / "in", streamed, {})
    output_dir = f"{tmp_path}/out"
    late_row = rows.pop(7_777)
    inputs.deliver(rows)
    job(spark, inputs.data_dir, output_dir)

    inputs.deliver([late_row])
    last_stage = max(get_rows_read_by_stage(spark))
    job(spark, inputs.data_dir, output_dir)
    assert (
        0
        < sum(
            n
            for stage, n in get_rows_read_by_stage(spark).items()
            if stage > last_stage
        )
        < 2_000
    )
    assert not list((tmp_path / "out" / "checkpoints").glob("*/state"))
