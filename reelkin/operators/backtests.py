"""Offline evaluation of recommendations against the movies that users later watched."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    count_distinct,
    least,
    lit,
    log2,
    sequence,
    try_divide,
    zeroifnull,
)

from reelkin.operators.ranking import add_running_total
from reelkin.operators.ratings import (
    RATING_KEY,
    counts,
    keep_max_ratings,
    filter_valid_ratings,
)
from reelkin.workspace import materialize


def split_by_time(
    raw_ratings: DataFrame, train_fraction: float
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated ratings up to a cutoff, and the user-item pairs first rated after it.

    The cutoff is the earliest timestamp that covers ``train_fraction`` of the valid rows with a
    non-null timestamp.
    """
    valid_ratings = filter_valid_ratings(raw_ratings).dropna(subset="ts")
    ts_counts, total = add_running_total(
        counts(valid_ratings, ["ts"], "n_rows"), ["ts"], "n_rows", "n_so_far"
    )
    min_train_rows = math.ceil(Fraction(str(train_fraction)) * total)
    cutoff = lit(
        ts_counts.where(col("n_so_far") >= min_train_rows).agg(F.min("ts")).first()[0]
    )
    train = materialize(keep_max_ratings(valid_ratings.where(col("ts") <= cutoff)))
    test_pairs = valid_ratings.where(col("ts") > cutoff).select(*RATING_KEY).distinct()
    return train, materialize(test_pairs.join(train, RATING_KEY, "left_anti"))


def compute_ranking_metrics(
    recommendations: DataFrame, targets: DataFrame, id_col: str, top_n: int
) -> DataFrame:
    """Return one row of mean ``precision``, ``recall`` and ``ndcg`` over ``n_people`` with targets.

    ``recommendations`` has at most ``top_n`` items per user, ordered by ``rank``. Unfilled
    positions count as misses.
    """

    def discounted_gain(rank: Column) -> Column:
        return 1 / log2(rank + 1)

    ranked_targets = targets.join(
        recommendations.select(id_col, "item_id", "rank"), [id_col, "item_id"], "left"
    )
    user_stats = ranked_targets.groupBy(id_col).agg(
        count("*").alias("n_targets"),
        count("rank").alias("n_hits"),
        zeroifnull(F.sum(discounted_gain(col("rank")))).alias("gain"),
    )
    ideal_ranks = sequence(lit(1), least("n_targets", lit(top_n)))
    ideal_dcg = aggregate(
        ideal_ranks, lit(0.0), lambda acc, rank: acc + discounted_gain(rank)
    )
    return user_stats.agg(
        count("*").alias("n_people"),
        avg(col("n_hits") / top_n).alias("precision"),
        avg(col("n_hits") / col("n_targets")).alias("recall"),
        avg(col("gain") / ideal_dcg).alias("ndcg"),
    )


def with_coverage(
    metrics: DataFrame, recommendations: DataFrame, id_col: str, n_movies: int
) -> DataFrame:
    """Add ``n_served``, the number of users with recommendations, and catalog ``coverage``."""
    n_served, n_recommended_items = recommendations.agg(
        *map(count_distinct, (id_col, "item_id"))
    ).first()
    coverage = try_divide(lit(n_recommended_items), lit(n_movies))
    return metrics.withColumns(
        {"n_served": lit(n_served).cast("long"), "coverage": coverage}
    )
