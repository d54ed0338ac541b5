"""Parse and validate raw rating files.

A line is well-formed if it has exactly four fields: an integer user ID, an integer item ID, a
decimal rating and a timestamp, which may be any non-empty string. Spark's CSV reader trims numbers
and stops checking the field count once a column is pruned, so lines are read as text and validated
with column expressions. These also work on streaming DataFrames.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    length,
    lit,
    size,
    split,
    substr,
    substring_index,
    when,
)

from reelkin.functions.parsing import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    integer_or_null,
    is_full_match,
)
from reelkin.sources.lines import quarantine, read_lines

BAD_SHAPE = "bad_shape"
BAD_NUMBER = "bad_number"


@dataclass(frozen=True)
class RatingFormat:
    """A rating file's field separator and optional header line to skip."""

    name: str
    separator: str
    header: str | None = None

    def fields(self, line: Column) -> list[Column]:
        """Extract the four fields of a well-formed line.

        Spark re-evaluates a field for every filter on it, so this avoids an expensive ``split``.
        """
        prefixes = [substring_index(line, self.separator, n) for n in (1, 2, 3)]
        last_field = substr(line, length(prefixes[-1]) + len(self.separator) + 1)
        return [
            *(substring_index(prefix, self.separator, -1) for prefix in prefixes),
            last_field,
        ]

    def is_well_formed(self, line: Column) -> Column:
        """Check whether a line is a well-formed rating record."""
        separator = re.escape(self.separator)
        last_field = f"(?!.*{separator}).+"
        return is_full_match(
            line,
            separator.join(
                [INTEGER_PATTERN, INTEGER_PATTERN, DECIMAL_PATTERN, last_field]
            ),
        )

    def defect(self, line: Column) -> Column:
        """Return the reason a line is malformed, or null for well-formed lines and headers."""
        is_valid = self.is_well_formed(line)
        if self.header is not None:
            is_valid |= line == self.header
        fields = split(line, re.escape(self.separator))
        has_all_fields = (size(fields) == 4) & (get(fields, 3) != "")
        return (
            when(is_valid, None).when(has_all_fields, BAD_NUMBER).otherwise(BAD_SHAPE)
        )


# The two supported rating file formats.
TEXT = RatingFormat("text", "::")
CSV = RatingFormat("csv", ",", header="userId,movieId,rating,timestamp")


def parse_rating_lines(lines: DataFrame, rating_format: RatingFormat) -> DataFrame:
    """Parse well-formed lines into ``line_id, user_id, item_id, rating, ts``.

    ``ts`` is null unless the timestamp is an integer. Duplicates and out-of-range ratings are kept.
    """
    line = col("line")
    user_id, item_id, rating, timestamp = rating_format.fields(line)
    return lines.where(rating_format.is_well_formed(line)).select(
        "line_id",
        user_id.try_cast("long").alias("user_id"),
        item_id.try_cast("long").alias("item_id"),
        rating.try_cast("double").alias("rating"),
        integer_or_null(timestamp).alias("ts"),
    )


def find_malformed_rating_lines(
    lines: DataFrame, rating_format: RatingFormat
) -> DataFrame:
    """Return the lines that are neither well-formed nor headers, with a ``reason`` column."""
    return lines.withColumn("reason", rating_format.defect(col("line"))).dropna(
        subset="reason"
    )


def read_ratings(
    spark: SparkSession,
    path: str,
    rating_format: RatingFormat,
    quarantine_path: str,
    strict: bool = False,
) -> DataFrame:
    """Read typed ratings from files or a table of lines, quarantining malformed lines."""
    lines = read_lines(spark, path)
    quarantine(
        find_malformed_rating_lines(lines, rating_format), quarantine_path, strict
    )
    return parse_rating_lines(lines, rating_format)


def build_file_report(lines: DataFrame, rating_format: RatingFormat) -> DataFrame:
    """Report each file's malformed line counts by reason and whether it passes a strict load."""
    reason = col("defect")
    return (
        lines.withColumn("defect", rating_format.defect(col("line")))
        .groupBy(lit(rating_format.name).alias("source"), "file_name")
        .agg(
            count("*").alias("n_lines"),
            count_if(reason == BAD_SHAPE).alias("n_bad_shape"),
            count_if(reason == BAD_NUMBER).alias("n_bad_number"),
            F.min(when(reason.isNotNull(), col("line_id"))).alias("first_bad_line_id"),
            (count(reason) == 0).alias("accepted"),
        )
    )
