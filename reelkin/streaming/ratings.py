"""Tables maintained from a stream of ratings.

Each function stores its table and checkpoint in ``output_dir``. See ``start_foreach_batch`` for
``interval``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, pmod

from reelkin.operators.centers import Centers, assign_users
from reelkin.operators.ratings import RATING_KEY, filter_valid_ratings
from reelkin.sources.rating_files import RatingFormat
from reelkin.sources.rating_store import RatingStore
from reelkin.sources.stored_tables import StoredTable
from reelkin.streaming.histories import RatingHistoryStore
from reelkin.streaming.live_tables import StreamingTable, start_foreach_batch
from reelkin.workspace import materialize

SECONDS_PER_DAY = 86_400


def start_rating_table_stream(
    lines: DataFrame,
    rating_format: RatingFormat,
    output_dir: str,
    interval: str | None = None,
) -> StreamingTable:
    """Maintain each user-item pair's highest rating and line count, quarantining malformed lines.

    If ``output_dir`` already contains a ``RatingStore``, its other pairs are preserved and the
    stream adds nothing to their line counts.
    """
    store = RatingStore(lines.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame) -> None:
        store.add_lines(store.accept(batch_df, rating_format))

    query = start_foreach_batch(
        lines, process_batch, f"{output_dir}/checkpoints/ratings", interval
    )
    return StreamingTable(
        lambda: store.ratings.read().select(*RATING_KEY, "rating", "n_lines"), [query]
    )


def start_item_activity_stream(
    rating_log: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingTable:
    """Maintain each item's rating count and mean per UTC day. Duplicate rows count once.

    Distinct rows are stored sorted by day, and each batch recomputes the item-days it affects.
    """
    spark = rating_log.sparkSession
    key = ["day_start", "item_id"]
    schema = "day_start long, item_id long, user_id long, rating double, ts long"
    ratings_by_day = StoredTable(
        spark, f"{output_dir}/ratings_by_day", schema, order=[*key, "user_id"]
    )
    schema = "item_id long, day_start long, n_ratings long, mean_rating double"
    table = StoredTable(spark, f"{output_dir}/item_activity", schema, key)
    aggregations = count("*").alias("n_ratings"), avg("rating").alias("mean_rating")

    def process_batch(batch_df: DataFrame) -> None:
        distinct_df = materialize(batch_df.distinct())
        ratings_by_day.add_missing(distinct_df)
        table.add(
            ratings_by_day.matching(distinct_df, key).groupBy(*key).agg(*aggregations)
        )

    valid_ratings = filter_valid_ratings(rating_log).dropna(subset="ts")
    valid_ratings = valid_ratings.withColumn(
        "day_start", col("ts") - pmod("ts", SECONDS_PER_DAY)
    )
    query = start_foreach_batch(
        valid_ratings,
        process_batch,
        f"{output_dir}/checkpoints/item_activity",
        interval,
    )
    return StreamingTable(table.read, [query])


def start_user_clusters_stream(
    rating_log: DataFrame,
    centers_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingTable:
    """Maintain each user's nearest cluster center. Each batch reassigns only the users in it."""
    schema = "user_id long, n_items long, cluster_id long, distance double"
    table = StoredTable(
        rating_log.sparkSession, f"{output_dir}/user_clusters", schema, ["user_id"]
    )
    histories = RatingHistoryStore(rating_log.sparkSession, output_dir, "user_id")
    centers = Centers.of(centers_df)

    def process_batch(batch_df: DataFrame) -> None:
        table.add(assign_users(histories.extend(batch_df), centers))

    query = start_foreach_batch(
        filter_valid_ratings(rating_log),
        process_batch,
        f"{output_dir}/checkpoints/user_clusters",
        interval,
    )
    return StreamingTable(table.read, [query])


def start_item_distances_stream(
    rating_log: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingTable:
    """Maintain the distances between all co-rated items, computing only the terms a batch changes.

    If ``output_dir`` already contains a ``RatingStore``, its ratings are included.
    """
    store = RatingStore(rating_log.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame) -> None:
        store.add_log(batch_df)
        store.keep_distances()

    query = start_foreach_batch(
        rating_log, process_batch, f"{output_dir}/checkpoints/item_distances", interval
    )
    return StreamingTable(store.read_distances, [query])
