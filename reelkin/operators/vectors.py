"""Rating vectors for users and guests.

Item ids are not contiguous, so an item's vector index is its position among the sorted ids. User
and guest vectors share the same item index.
"""

import math

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    map_from_entries,
    sort_array,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import StructField, StructType

from reelkin import settings
from reelkin.functions.hashing import explode_buckets, hash_bucket
from reelkin.functions.stars import NOT_SEEN
from reelkin.functions.vectors import densify
from reelkin.operators.joins import many_to_many_join, spread
from reelkin.operators.ranking import IndexedTable, add_row_index
from reelkin.workspace import materialize


def build_item_index(ratings: DataFrame) -> IndexedTable:
    """Assign an ``item_idx`` to each rated item, along with its ``n_raters`` and ``mean_rating``."""
    items = ratings.groupBy("item_id").agg(
        count("*").alias("n_raters"), avg("rating").alias("mean_rating")
    )
    return _index_items(items)


def item_positions(df: DataFrame) -> IndexedTable:
    """Assign an ``item_idx`` to each distinct ``item_id``, without computing item statistics."""
    return _index_items(df.select("item_id").distinct())


def _index_items(items: DataFrame) -> IndexedTable:
    indexed, size = add_row_index(items, ["item_id"], "item_idx")
    extra_cols = [column for column in items.columns if column != "item_id"]
    return IndexedTable(
        indexed.select("item_id", col("item_idx").cast("int"), *extra_cols), size
    )


def build_sparse_vectors(
    ratings: DataFrame, index: IndexedTable, id_col: str = "user_id"
) -> DataFrame:
    """Collect ratings of indexed items per ``id_col`` as ``n_dims``, sorted ``indices`` and ``stars``."""
    indexed = ratings.join(index.table.select("item_id", "item_idx"), "item_id")
    entries = sort_array(collect_list(struct("item_idx", "rating"))).alias("entries")
    return (
        spread(indexed, id_col)
        .groupBy(id_col)
        .agg(entries)
        .select(
            id_col,
            lit(index.size).alias("n_dims"),
            col("entries.item_idx").alias("indices"),
            col("entries.rating").alias("stars"),
        )
    )


def to_ml_vectors(vectors: DataFrame, id_col: str = "user_id") -> DataFrame:
    """Convert the output of ``build_sparse_vectors`` to a ``features`` column for ``pyspark.ml``.

    The vectors are written in MLlib's sparse vector storage layout and read back as ``VectorUDT``,
    which avoids serializing rows through Python.
    """
    vector_struct = struct(
        lit(0).cast("byte").alias("type"),
        col("n_dims").alias("size"),
        "indices",
        col("stars").alias("values"),
    )
    schema = StructType([vectors.schema[id_col], StructField("features", VectorUDT())])
    return materialize(
        vectors.select(id_col, vector_struct.alias("features")), read_as=schema
    )


def build_dense_guest_vectors(
    guests: DataFrame, answers: DataFrame, index: IndexedTable
) -> DataFrame:
    """Build zero-filled ``features`` per guest; ``n_unknown`` counts answers for unindexed items."""
    indexed = answers.join(index.table.select("item_id", "item_idx"), "item_id", "left")
    is_known = col("item_idx").isNotNull()
    entries = sort_array(collect_list(when(is_known, struct("item_idx", "rating"))))
    n_unknown = count_if(col("item_id").isNotNull() & ~is_known)
    sparse = (
        guests.join(indexed, "guest_id", "left")
        .groupBy("guest_id")
        .agg(entries.alias("entries"), n_unknown.alias("n_unknown"))
        .select("guest_id", "entries.item_idx", "entries.rating", "n_unknown")
    )
    features = densify(col("item_idx"), col("rating"), lit(index.size))
    return sparse.select("guest_id", features.alias("features"), "n_unknown")


def build_dense_rating_matrix(
    users: DataFrame, ratings: DataFrame, items: DataFrame, id_col: str = "user_id"
) -> DataFrame:
    """Return one ``id_col, item_id, rating`` row for every user and item, with 0 where unrated.

    The result has users times items rows, so it is intended for exports; the recommenders use
    sparse data. Items are hashed into buckets of bounded size and each user's ratings are joined
    per bucket, so the dense rows are never shuffled.
    """
    items = materialize(items)
    bucket_size = settings.JOIN_TILE_ROWS.get(items.sparkSession)
    n_buckets = max(1, math.ceil(items.count() / bucket_size))
    bucket = hash_bucket(n_buckets, "item_id").alias("shelf")
    rating_maps = ratings.groupBy(id_col, bucket).agg(
        map_from_entries(collect_list(struct("item_id", "rating"))).alias("rated")
    )
    user_buckets = spread(
        users.select(id_col, explode_buckets(n_buckets).alias("shelf")), id_col, "shelf"
    )
    user_buckets = user_buckets.join(rating_maps, [id_col, "shelf"], "left")
    user_items = many_to_many_join(
        user_buckets, items.select("item_id", bucket), ["shelf"], id_col, "item_id"
    )
    rating = coalesce(try_element_at("rated", "item_id"), lit(NOT_SEEN))
    return user_items.select(id_col, "item_id", rating.alias("rating"))
