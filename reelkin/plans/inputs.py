"""Accessors for job input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.bands import assign_bands
from reelkin.operators.chain import build_chain_edges
from reelkin.operators.guests import deduplicate_answers, get_distinct_guests
from reelkin.operators.item_pairs import compute_item_distances
from reelkin.operators.ratings import deduplicate_ratings
from reelkin.sources.tables import SCHEMAS, read_table, stream_table


@dataclass(frozen=True)
class Inputs:
    """Reader for input tables, each stored as a ``<name>.parquet`` file or directory in ``folder``.

    Deduplicated ratings, item distances and the similarity chain are always derived from the
    current rating log.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return read_table(self.spark, self.path(name), SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        """Read a table's files as a streaming DataFrame."""
        return stream_table(self.spark, self.path(name), SCHEMAS[name])

    def ratings(self) -> DataFrame:
        """Return the highest valid rating per user and item."""
        rating_log = self.table("ratings")
        return deduplicate_ratings(rating_log, rating_log.count())

    def guests(self) -> DataFrame:
        """Return the distinct guests in ``guest_ratings``."""
        return get_distinct_guests(self.table("guest_ratings"))

    def answers(self) -> DataFrame:
        """Return the highest valid answer per guest and item in ``guest_ratings``."""
        return deduplicate_answers(self.table("guest_ratings"))

    def titles(self) -> DataFrame:
        """Return the item ID and title of each movie in the catalog."""
        return self.table("movies").select("item_id", "title")

    def item_pairs(self, ratings: DataFrame | None = None) -> DataFrame:
        """Compute pairwise item distances from ``ratings``, defaulting to the stored ratings."""
        return compute_item_distances(self.ratings() if ratings is None else ratings)

    def chain(self) -> DataFrame:
        """Build the edges of the item similarity chain from the pairwise distances."""
        return build_chain_edges(self.item_pairs())

    def banded_chain(self) -> DataFrame:
        """Return the similarity chain with each edge assigned to its nearest preset band."""
        return assign_bands(self.chain(), self.table("preset_bands"))
