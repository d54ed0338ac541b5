"""Tests for ingesting raw files and writing results. The malformed lines are synthetic."""

import gzip

import pytest

from reelkin.plans import ingest
from reelkin.small_tables import create_df_from_rows
from reelkin.sources.lines import MalformedLineError, read_lines, read_quarantine
from reelkin.sources.rating_files import BAD_NUMBER, BAD_SHAPE, CSV, TEXT
from reelkin.sources.results import write_results
from reelkin.sources.tables import FORMAT_OPTIONS, SCHEMAS, read_table
from tests.comparing import assert_same_rows
from tests.datasets import (
    CATALOG_LINES,
    WRONG_FIELD_COUNT_LINES,
    INVALID_FIELD_LINES,
    EDGE_CASE_LINES,
)


@pytest.mark.parametrize("layout", [TEXT, CSV], ids=lambda layout: layout.name)
def test_every_line_in_directory_is_loaded_skipped_or_quarantined(
    spark, tmp_path, layout
):
    def format_lines(lines):
        return [
            line.replace("|", layout.separator) for line in lines if "\n" not in line
        ]

    header = [layout.header] if layout.header else []
    files = {
        "a": EDGE_CASE_LINES,
        "b": WRONG_FIELD_COUNT_LINES,
        "c": INVALID_FIELD_LINES,
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_bytes(
            "\r\n".join(header + format_lines(lines)).encode()
        )

    loaded_df = ingest.load_rating_files(
        spark, f"{tmp_path}/in", layout, f"{tmp_path}/out"
    )

    ratings = [
        (7, -3, 4.5, -9),
        (7, 1, 4, None),
        (7, 2, 45, 9),
        (7, 2, 0, None),
        (7, 3, 3, None),
    ]
    assert_same_rows(
        loaded_df, [(n, *row) for n, row in enumerate(ratings, 1 + len(header))]
    )
    quarantine_df = read_quarantine(spark, f"{tmp_path}/out/quarantine")
    assert_same_rows(
        quarantine_df.selectExpr("right(file_name, 1)", "line", "reason"),
        [("b", line, BAD_SHAPE) for line in format_lines(WRONG_FIELD_COUNT_LINES)]
        + [("c", line, BAD_NUMBER) for line in format_lines(INVALID_FIELD_LINES)],
    )


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    numbers = [str(n) for n in range(1, 1_001)]
    (tmp_path / "a.txt").write_text("\n".join(numbers[:20]))
    (tmp_path / "b.txt").write_text("\n".join(numbers[20:900]))
    (tmp_path / "c.txt").write_text("")
    (tmp_path / "d.txt.gz").write_bytes(
        gzip.compress("\n".join(numbers[900:]).encode())
    )
    lines_df = read_lines(spark, str(tmp_path)).select("line_id", "line")
    assert_same_rows(lines_df, enumerate(numbers, 1))


@pytest.mark.parametrize(
    "job",
    [ingest.load_ratings_text, ingest.load_ratings_csv, ingest.load_movie_catalog],
)
def test_strict_load_fails_and_writes_only_quarantine(spark, odd_dir, tmp_path, job):
    with pytest.raises(MalformedLineError, match=BAD_SHAPE):
        job(spark, odd_dir, str(tmp_path), strict=True)
    assert [path.name for path in tmp_path.iterdir()] == ["quarantine"]

    n_malformed = read_quarantine(spark, f"{tmp_path}/quarantine").count()
    assert not job(spark, odd_dir, str(tmp_path)).isEmpty()
    assert read_quarantine(spark, f"{tmp_path}/quarantine").count() == n_malformed


def test_strict_load_accepts_valid_file_with_byte_order_mark(spark, tmp_path):
    path = tmp_path / "ratings.csv"
    path.write_text(f"{CSV.header}\n7,12,3.5,1700000000\n", encoding="utf-8-sig")
    loaded_df = ingest.load_rating_files(
        spark, str(path), CSV, f"{tmp_path}/out", strict=True
    )
    assert_same_rows(loaded_df, [(2, 7, 12, 3.5, 1_700_000_000)])


def test_catalog_load_preserves_titles(spark, tmp_path):
    (tmp_path / "movies.csv").write_text("\n".join(CATALOG_LINES), encoding="utf-8")
    catalog_df = ingest.load_catalog_files(
        spark, f"{tmp_path}/movies.csv", f"{tmp_path}/out"
    )
    assert_same_rows(
        catalog_df,
        [
            (1, "Harbor, The (1999)", "Drama"),
            (2, '"Kiln" and the Errand', "Comedy|Crime"),
            (3, " Café\\ (2001) ", None),
            (4, None, '"'),
            (5, "Café", "Drama"),
            (6, 'long, "quoted" ' * 3_000, "Epic"),
        ],
    )
    quarantine_df = read_quarantine(spark, f"{tmp_path}/out/quarantine").select(
        "line", "reason"
    )
    assert_same_rows(
        quarantine_df, zip(CATALOG_LINES[-8:], [BAD_SHAPE] * 6 + [BAD_NUMBER] * 2)
    )


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_results_round_trip(spark, tmp_path, file_format):
    rows = [(1, ' "A", B\\ ', None), (2, "two\nlines", ""), (2**40, "千と", "x|y")]
    path = f"{tmp_path}/movies.{file_format}"
    assert_same_rows(
        write_results(create_df_from_rows(spark, rows, SCHEMAS["movies"]), path), rows
    )
    assert_same_rows(read_table(spark, path, SCHEMAS["movies"]), rows)


def test_write_results_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("kept")
    with pytest.raises(Exception, match="already exists"):
        write_results(spark.range(1), str(tmp_path))
    assert (tmp_path / "keep.txt").read_text() == "kept"
