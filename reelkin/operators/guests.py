"""Ingest answers from new users (guests), given by title or as a positional list (a sheet)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode

from reelkin.functions.stars import is_valid_answer, is_seen
from reelkin.operators.ratings import keep_max_ratings, drop_zero_ratings


def filter_valid_answers(raw_answers: DataFrame) -> DataFrame:
    """Keep answers that are either "not seen" or within the rating scale."""
    return raw_answers.where(is_valid_answer(col("rating")))


def deduplicate_answers(raw_answers: DataFrame) -> DataFrame:
    """Keep the highest valid answer for each guest and item."""
    return keep_max_ratings(filter_valid_answers(raw_answers), "guest_id")


def get_distinct_guests(raw_answers: DataFrame) -> DataFrame:
    """Return every distinct ``guest_id``, including guests with no valid answers."""
    return raw_answers.select("guest_id").distinct()


def explode_sheet_ratings(sheets: DataFrame) -> DataFrame:
    """Explode sheets into valid ``sheet_id, item_id, rating`` rows; the position is the item id."""
    entries = sheets.select("sheet_id", posexplode("stars").alias("item_id", "rating"))
    return filter_valid_answers(entries).withColumn(
        "item_id", col("item_id").cast("long")
    )


def combine_answers(raw_answers: DataFrame, sheets: DataFrame) -> DataFrame:
    """Union title and sheet answers, adding a ``source`` column and a ``seen`` flag."""
    by_title = deduplicate_answers(raw_answers).select(
        lit("titles").alias("source"), "*"
    )
    by_position = explode_sheet_ratings(sheets).select(
        lit("sheet").alias("source"), "*"
    )
    combined = by_title.unionByName(
        by_position.withColumnRenamed("sheet_id", "guest_id")
    )
    return combined.withColumn("seen", is_seen(col("rating")))


def filter_unseen_items(
    candidates: DataFrame, answers: DataFrame, user_col: str = "guest_id"
) -> DataFrame:
    """Keep the candidates that the user has not rated above 0."""
    return candidates.join(
        drop_zero_ratings(answers), [user_col, "item_id"], "left_anti"
    )
