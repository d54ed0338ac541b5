"""Jobs that validate and ingest source files, and maintain and export the stored ratings."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import ratings
from reelkin.operators.catalog import with_titles
from reelkin.operators.guests import combine_answers
from reelkin.plans.inputs import Inputs
from reelkin.sources import rating_files
from reelkin.sources.catalog_files import read_catalog
from reelkin.sources.lines import read_lines
from reelkin.sources.rating_files import CSV, TEXT, RatingFormat
from reelkin.sources.rating_store import RatingStore
from reelkin.sources.results import write_results
from reelkin.workspace import materialize, resolve_output_dir


def load_rating_files(
    spark: SparkSession,
    path: str,
    layout: RatingFormat,
    output_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Load rating files, or a table of their lines, into ``ratings`` and ``quarantine`` tables.

    If ``strict`` is set, any malformed line fails the load before ratings are written.
    """
    parsed_ratings = rating_files.read_ratings(
        spark, path, layout, f"{output_dir}/quarantine", strict
    )
    return write_results(parsed_ratings, f"{output_dir}/ratings")


def load_catalog_files(
    spark: SparkSession, path: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Load catalog files, or a table of their lines, into ``movies`` and ``quarantine`` tables."""
    catalog = read_catalog(spark, path, f"{output_dir}/quarantine", strict)
    return write_results(catalog, f"{output_dir}/movies")


def load_ratings_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the '::'-delimited ratings into a typed table and quarantine malformed lines."""
    path = Inputs(spark, data_dir).path("rating_text_lines")
    return load_rating_files(
        spark, path, TEXT, resolve_output_dir(spark, output_dir), strict
    )


def load_ratings_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the CSV ratings into a typed table and quarantine malformed lines."""
    path = Inputs(spark, data_dir).path("rating_csv_lines")
    return load_rating_files(
        spark, path, CSV, resolve_output_dir(spark, output_dir), strict
    )


def load_movie_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the CSV catalog as one row per movie, preserving full titles."""
    path = Inputs(spark, data_dir).path("movie_csv_lines")
    return load_catalog_files(
        spark, path, resolve_output_dir(spark, output_dir), strict
    )


def validate_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each rating file would pass a strict load, with error counts by type."""
    inputs = Inputs(spark, data_dir)
    text_report = rating_files.build_file_report(
        inputs.table("rating_text_lines"), TEXT
    )
    return text_report.unionByName(
        rating_files.build_file_report(inputs.table("rating_csv_lines"), CSV)
    )


def preview_ratings_csv(
    spark: SparkSession, data_dir: str, n_rows: int = 100
) -> DataFrame:
    """Return the first ``n_rows`` parsed ratings from the CSV input."""
    lines = Inputs(spark, data_dir).table("rating_csv_lines")
    return rating_files.parse_rating_lines(lines, CSV).orderBy("line_id").limit(n_rows)


def build_rating_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    view: str = "rating_table",
) -> DataFrame:
    """Deduplicate the rating log by user and item, save the table and register it as a view.

    Rerunning with the same output directory atomically overwrites the table.
    """
    store = RatingStore(spark, resolve_output_dir(spark, output_dir))
    store.build(Inputs(spark, data_dir).table("ratings"))
    return store.show_as(view)


def merge_rating_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the incoming CSV batch into the rating table and return each rating's merge action.

    The table is initialized from the rating log if it does not exist in ``output_dir``. The job is
    idempotent: a repeated or resumed run leaves previously committed work unchanged.
    """
    inputs = Inputs(spark, data_dir)
    store = RatingStore(spark, resolve_output_dir(spark, output_dir))
    if not store.exists():
        store.build(inputs.table("ratings"))
    existing = store.read()
    incoming = store.accept(read_lines(spark, inputs.path("rating_csv_lines")), CSV)
    deduplicated = materialize(ratings.deduplicate_ratings(incoming))
    affected_rows = store.affected_by(deduplicated)
    previous_ratings = affected_rows.select(*existing.columns)
    changes = materialize(
        ratings.detect_rating_changes(previous_ratings, deduplicated, prefilter=False)
    )
    store.add_lines(incoming, affected_rows)
    return ratings.merge_ratings(existing, changes)


def export_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Export the ratings of catalog movies with their titles, then read back the output."""
    inputs = Inputs(spark, data_dir)
    ratings_with_titles = with_titles(inputs.ratings(), inputs.table("movies"))
    return write_results(
        ratings_with_titles,
        f"{resolve_output_dir(spark, output_dir)}/ratings",
        file_format,
    )


def guest_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine new users' per-title answers and positional sheets into one validated table."""
    inputs = Inputs(spark, data_dir)
    return combine_answers(inputs.table("guest_ratings"), inputs.table("guest_sheets"))
