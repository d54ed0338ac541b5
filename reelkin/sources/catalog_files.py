"""Parse the movie catalog from CSV.

A line is well-formed if it has exactly three CSV fields and the first is an integer. Spark's CSV
reader silently repairs stray and unclosed quotes, so each full line is matched by regex instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, regexp_extract, struct, when

from reelkin.functions.parsing import (
    CSV_FIELD_PATTERN,
    INTEGER_PATTERN,
    is_full_match,
    unquote,
)
from reelkin.sources.lines import quarantine, read_lines
from reelkin.sources.rating_files import BAD_NUMBER, BAD_SHAPE

# The header line of a catalog file.
HEADER = "movieId,title,genres"

_THREE_FIELDS_PATTERN = (
    f"({CSV_FIELD_PATTERN}),({CSV_FIELD_PATTERN}),({CSV_FIELD_PATTERN})"
)
_MOVIE_LINE_PATTERN = f'({INTEGER_PATTERN}|"{INTEGER_PATTERN}"),({CSV_FIELD_PATTERN}),({CSV_FIELD_PATTERN})'


def _extract_field(group_index: int) -> Column:
    return regexp_extract("line", _MOVIE_LINE_PATTERN, group_index)


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into ``item_id, title, genres``, keeping each movie's first well-formed line."""
    fields = lines.where(is_full_match(col("line"), _MOVIE_LINE_PATTERN)).select(
        "line_id",
        _extract_field(1).alias("id"),
        _extract_field(2).alias("title"),
        _extract_field(3).alias("genres"),
    )
    item_id = unquote(col("id")).try_cast("long").alias("item_id")
    deduplicated = fields.groupBy(item_id).agg(
        min_by(struct("title", "genres"), "line_id").alias("first")
    )
    return deduplicated.select(
        "item_id",
        unquote(col("first.title")).alias("title"),
        unquote(col("first.genres")).alias("genres"),
    )


def find_malformed_catalog_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines, excluding headers, with a ``reason`` column."""
    line = col("line")
    reason = when(is_full_match(line, _THREE_FIELDS_PATTERN), BAD_NUMBER).otherwise(
        BAD_SHAPE
    )
    return lines.where(
        (line != HEADER) & ~is_full_match(line, _MOVIE_LINE_PATTERN)
    ).withColumn("reason", reason)


def read_catalog(
    spark: SparkSession, path: str, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Read the catalog from CSV files or a table of raw lines, quarantining malformed lines."""
    lines = read_lines(spark, path)
    quarantine(find_malformed_catalog_lines(lines), quarantine_path, strict)
    return parse_catalog_lines(lines)
