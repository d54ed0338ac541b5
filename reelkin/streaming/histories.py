"""Rating histories of users or guests, accumulated across micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.ratings import keep_max_ratings
from reelkin.sources.stored_tables import StoredTable


class RatingHistoryStore:
    """Appends each micro-batch of valid ratings to a versioned table.

    Spark's state store would hold each person's ratings as a single unbounded value, whereas a
    table keeps them as separate rows.
    """

    def __init__(self, spark: SparkSession, store_dir: str, person: str):
        schema = f"{person} long, item_id long, rating double"
        sort_keys = [person, "item_id"]
        self._table = StoredTable(
            spark, f"{store_dir}/histories_by_{person}", schema, order=sort_keys
        )
        self._person = person

    def extend(self, valid_ratings: DataFrame) -> DataFrame:
        """Append a batch and return the highest rating to date per item for each person in it."""
        version = self._table.next_version()
        new_ratings = self._table.add(
            keep_max_ratings(valid_ratings, self._person), version
        )
        previous_ratings = self._table.matching(
            new_ratings, [self._person], before=version
        )
        return keep_max_ratings(new_ratings.unionByName(previous_ratings), self._person)
