"""Incremental jobs that process all available input files and return the updated table.

When rerun with the same ``output_dir``, a job reads only the files added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.user_based import ClusteredUsers
from reelkin.plans.inputs import Inputs
from reelkin.sources.rating_files import TEXT
from reelkin.streaming import guests, ratings
from reelkin.workspace import resolve_output_dir


def stream_rating_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest '::'-delimited lines into one rating per user and item, quarantining malformed lines."""
    lines = Inputs(spark, data_dir).stream("rating_text_lines")
    return ratings.start_rating_table_stream(
        lines, TEXT, resolve_output_dir(spark, output_dir)
    ).wait()


def stream_item_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each movie's daily rating count and mean, handling duplicate and late rows."""
    rating_log = Inputs(spark, data_dir).stream("ratings")
    return ratings.start_item_activity_stream(
        rating_log, resolve_output_dir(spark, output_dir)
    ).wait()


def stream_user_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each user's preset cluster assignment as their ratings arrive."""
    inputs = Inputs(spark, data_dir)
    resolved_dir = resolve_output_dir(spark, output_dir)
    centers = inputs.table("preset_centers")
    return ratings.start_user_clusters_stream(
        inputs.stream("ratings"), centers, resolved_dir
    ).wait()


def stream_item_distances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the item distances as ratings arrive."""
    rating_log = Inputs(spark, data_dir).stream("ratings")
    return ratings.start_item_distances_stream(
        rating_log, resolve_output_dir(spark, output_dir)
    ).wait()


def stream_guest_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh each guest's user-based recommendations as their answers arrive."""
    inputs = Inputs(spark, data_dir)
    resolved_dir = resolve_output_dir(spark, output_dir)
    users = ClusteredUsers(
        inputs.ratings(), inputs.table("preset_centers"), repeated_use=True
    )
    answers = inputs.stream("guest_ratings")
    return guests.start_guest_recommendations_stream(
        answers, users, inputs.titles(), resolved_dir
    ).wait()


def stream_sheet_bands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the best preset band for each new user's sheet as it arrives."""
    inputs = Inputs(spark, data_dir)
    resolved_dir = resolve_output_dir(spark, output_dir)
    sheets = inputs.stream("guest_sheets")
    return guests.start_sheet_bands_stream(
        sheets, inputs.banded_chain(), resolved_dir
    ).wait()
