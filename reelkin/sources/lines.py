"""Read raw input as numbered lines and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelkin.operators.ranking import add_index_from_runs
from reelkin.sources.stored_tables import StoredTable

LINES_SCHEMA = "line_id long, file_name string, line string"
QUARANTINE_SCHEMA = f"{LINES_SCHEMA}, reason string"


class MalformedLineError(ValueError):
    """Raised when a load in strict mode encounters a malformed line."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_id, file_name, line`` from UTF-8 text files or from a Parquet table of lines.

    Text lines are numbered from 1, ordered by file name and position in the file, regardless of
    how Spark splits the files across tasks.
    """
    text_df = spark.read.text(path)
    file_name_row = (
        (path,)
        if path.endswith(".parquet")
        else text_df.select("_metadata.file_name").first()
    )
    if file_name_row and file_name_row[0].endswith(".parquet"):
        return spark.read.schema(LINES_SCHEMA).parquet(path)
    lines_with_offsets = text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("offset"),
        col("value").alias("line"),
    )
    indexed_lines = add_index_from_runs(
        lines_with_offsets, ["file_name", "offset"], "position"
    ).table
    return indexed_lines.select(
        (col("position") + 1).alias("line_id"), "file_name", "line"
    )


def quarantine(malformed_lines: DataFrame, path: str, strict: bool = False) -> None:
    """Write malformed lines to the quarantine table, then raise on the first one if ``strict``.

    Each load overwrites the table, so reruns do not create duplicates.
    """
    table = StoredTable(malformed_lines.sparkSession, path, QUARANTINE_SCHEMA)
    quarantined_lines = table.replace(malformed_lines)
    if strict and (first_line := quarantined_lines.orderBy("line_id").first()):
        raise MalformedLineError(
            f"Line {first_line.line_id} of the delivery is malformed ({first_line.reason}); see {path}."
        )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines quarantined at ``path`` by a batch load or stream, with their ``reason``."""
    return StoredTable(spark, path, QUARANTINE_SCHEMA).read()
