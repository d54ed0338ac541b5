"""Cleaning, filtering and aggregating stored ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    sort_array,
    struct,
)

from reelkin import settings
from reelkin.functions.stars import NOT_SEEN, is_valid_rating, is_seen
from reelkin.operators.joins import (
    skew_aware_left_join,
    find_hot_keys,
    prefiltered_left_join,
    spread,
)
from reelkin.workspace import materialize

RATING_KEY = ["user_id", "item_id"]

_SAMPLES_PER_PARTITION = 100


def to_ratings_schema(
    df: DataFrame, user_col: str, item_col: str, rating_col: str
) -> DataFrame:
    """Select three columns and rename and cast them to the schema that the operators expect."""
    return df.select(
        col(user_col).cast("long").alias("user_id"),
        col(item_col).cast("long").alias("item_id"),
        col(rating_col).cast("double").alias("rating"),
    )


def filter_valid_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Keep the rows whose rating is valid on the star scale."""
    return raw_ratings.where(is_valid_rating(col("rating")))


def keep_max_ratings(ratings: DataFrame, id_col: str = "user_id") -> DataFrame:
    """Return the highest rating per ``id_col`` and item, dropping rows where either id is null."""
    non_null = ratings.where(f"{id_col} IS NOT NULL AND item_id IS NOT NULL")
    return non_null.groupBy(id_col, "item_id").agg(F.max("rating").alias("rating"))


def deduplicate_ratings(raw_ratings: DataFrame, n_rows: int = 0) -> DataFrame:
    """Deduplicate a rating log, keeping the highest valid rating per user and item.

    Duplicates are rare, so an aggregation task holds nearly all of its input in memory. If the
    log's ``n_rows`` exceed one partition per core, it is first repartitioned to bound task size.
    """
    ratings = filter_valid_ratings(raw_ratings)
    spark = raw_ratings.sparkSession
    if (
        n_rows
        > settings.PARTITION_ROWS.get(spark) * spark.sparkContext.defaultParallelism
    ):
        ratings = _preaggregate_hot_keys(ratings.select(*RATING_KEY, "rating").dropna())
        ratings = spread(ratings, *RATING_KEY, n_rows=n_rows)
    return keep_max_ratings(ratings)


def _preaggregate_hot_keys(ratings: DataFrame) -> DataFrame:
    """Pre-aggregate, before repartitioning, any user-item key that would fill half a partition.

    The choice of hot keys does not affect the final result, so counts are estimated from a sample.
    """
    partition_rows = settings.PARTITION_ROWS.get(ratings.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_PARTITION / partition_rows)
    sample = ratings.sample(fraction, settings.DEFAULT_SEED)
    hot_keys = materialize(
        find_hot_keys(sample, RATING_KEY, above=fraction * partition_rows / 2)
    )
    if hot_keys.isEmpty():
        return ratings
    aggregated = keep_max_ratings(
        ratings.join(broadcast(hot_keys), RATING_KEY, "left_semi")
    )
    return ratings.join(broadcast(hot_keys), RATING_KEY, "left_anti").unionByName(
        aggregated
    )


def deduplicate_ratings_with_ts(raw_ratings: DataFrame) -> DataFrame:
    """Like ``deduplicate_ratings``, plus the rating's latest ``ts`` and the key's valid ``n_rows``."""
    best = F.max(struct("rating", "ts")).alias("best")
    deduped = (
        filter_valid_ratings(raw_ratings)
        .groupBy(*RATING_KEY)
        .agg(best, count("*").alias("n_rows"))
    )
    return deduped.select(*RATING_KEY, "best.rating", "best.ts", "n_rows")


def drop_zero_ratings(ratings: DataFrame) -> DataFrame:
    """Drop zero ratings, which are placeholders for unrated or unseen items."""
    return ratings.where(is_seen(col("rating")))


def detect_rating_changes(
    existing: DataFrame, incoming: DataFrame, prefilter: bool = True
) -> DataFrame:
    """Return the incoming ratings that are new or higher than the existing ones, with ``old_rating``.

    See ``prefiltered_left_join`` for ``prefilter``.
    """
    old_ratings = existing.withColumnRenamed("rating", "old_rating")
    joined = prefiltered_left_join(incoming, old_ratings, RATING_KEY, prefilter)
    return joined.where("old_rating IS NULL OR rating > old_rating")


def merge_ratings(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the output of ``detect_rating_changes``, recording ``old_rating`` and the ``action``."""
    upserted = changes.selectExpr(
        "*", "if(old_rating IS NULL, 'inserted', 'updated') AS action"
    )
    unmatched = existing.join(changes, RATING_KEY, "left_anti")
    unchanged = unmatched.selectExpr("*", "rating AS old_rating", "'kept' AS action")
    return upserted.unionByName(unchanged)


def counts(df: DataFrame, group_cols: Sequence[str], count_col: str) -> DataFrame:
    """Count the rows in each group as ``count_col``."""
    return df.groupBy(*group_cols).agg(count("*").alias(count_col))


def count_item_raters(ratings: DataFrame) -> DataFrame:
    """Count the raters of each rated item as ``n_raters``."""
    return counts(ratings, ["item_id"], "n_raters")


def estimate_item_raters(raw_ratings: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Return each item's valid ``n_rows`` and a HyperLogLog estimate of its distinct ``n_raters``.

    Only fixed-size sketches are shuffled. The standard error is ``1.04 / sqrt(2 ** sketch_bits)``.
    """
    estimate = hll_sketch_estimate(hll_sketch_agg("user_id", sketch_bits))
    n_rows = count("*")
    return (
        filter_valid_ratings(raw_ratings)
        .groupBy("item_id")
        .agg(n_rows.alias("n_rows"), least(estimate, n_rows).alias("n_raters"))
    )


def find_most_rated_item(ratings: DataFrame) -> int | None:
    """Return the item with the most raters (ties: lowest id), or ``None`` if there are no ratings."""
    top_row = count_item_raters(ratings).orderBy(desc("n_raters"), "item_id").first()
    return top_row.item_id if top_row else None


def get_distinct_users(df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``user_id`` values."""
    return df.select("user_id").dropna().distinct()


def filter_ratings_by_item(ratings: DataFrame, item_id: int | None) -> DataFrame:
    """Return all ratings of one item. The predicate is pushed down to the scan."""
    return ratings.where(col("item_id") == lit(item_id))


def filter_ratings_by_user(ratings: DataFrame, user_id: int) -> DataFrame:
    """Return all ratings by one user. The predicate is pushed down to the scan."""
    return ratings.where(col("user_id") == user_id)


def filter_ratings_by_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Return all ratings by the users in ``users``, which may contain duplicates."""
    return ratings.join(get_distinct_users(users), "user_id", "left_semi")


def lookup_ratings(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Left join ``rating`` onto ``requests`` by user and item, filling missing ratings with 0."""
    return skew_aware_left_join(requests, ratings, RATING_KEY).fillna(
        NOT_SEEN, ["rating"]
    )


def build_user_profiles(ratings: DataFrame) -> DataFrame:
    """Build one row per user, with their ``item_ids`` in ascending order and the matching ``stars``."""
    profiles = ratings.groupBy("user_id").agg(
        count("*").alias("n_items"),
        avg("rating").alias("mean_rating"),
        sort_array(collect_list(struct("item_id", "rating"))).alias("rated"),
    )
    array_cols = {"item_ids": col("rated.item_id"), "stars": col("rated.rating")}
    return profiles.withColumns(array_cols).drop("rated")
