"""Connected components, used to group items that are connected through common raters.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). They converge quickly even on long paths and never add to the edge
count.
"""

from collections.abc import Callable
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from reelkin.operators.joins import broadcast_or_skew_join
from reelkin.operators.ratings import counts
from reelkin.workspace import materialize_iteration, materialize, release


def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``links`` holds edges from a ``high`` node to a ``low`` node and may contain duplicates.
    """
    links = materialize(
        links.select("high", "low").where(col("high") > col("low")).distinct()
    )
    steps: cycle[Callable[..., DataFrame]] = cycle([_large_star, _small_star])
    while True:
        # Materialize so Spark can broadcast it or split a high-degree node's skewed partition.
        parents = materialize(
            links.groupBy(col("high").alias("node")).agg(
                F.min("low").alias("parent"), count("*").alias("n_links")
            )
        )
        if _is_star_forest(parents):
            release(links)
            return parents.select("node", col("parent").alias("root"))
        links = materialize_iteration(links, next(steps)(links, parents).distinct())
        release(parents)


def item_components(ratings: DataFrame) -> DataFrame:
    """Return each item's ``component_id`` (the component's smallest item) and component size."""
    ratings = materialize(ratings)
    # Linking a user's items to their smallest one gives the same components as linking all pairs.
    min_items = ratings.groupBy("user_id").agg(F.min("item_id").alias("low"))
    links = ratings.join(min_items, "user_id").withColumnRenamed("item_id", "high")
    roots = connected_components(links).withColumnRenamed("node", "item_id")
    labeled = materialize(
        ratings.select("item_id")
        .distinct()
        .join(roots, "item_id", "left")
        .select("item_id", coalesce("root", "item_id").alias("component_id"))
    )
    sizes = counts(labeled, ["component_id"], "n_items")
    return broadcast_or_skew_join(labeled, sizes, ["component_id"]).select(
        *labeled.columns, "n_items"
    )


def _large_star(links: DataFrame, parents: DataFrame) -> DataFrame:
    """Link each node's larger neighbors to its parent, the smallest of its neighbors."""
    with_parent = links.join(parents.withColumnRenamed("node", "low"), "low", "left")
    return with_parent.select("high", coalesce("parent", "low").alias("low"))


def _small_star(links: DataFrame, parents: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbors to its parent."""
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    with_parent = links.join(parents.withColumnRenamed("node", "high"), "high")
    return with_parent.select(child.alias("high"), col("parent").alias("low"))


def _is_star_forest(parents: DataFrame) -> bool:
    """Check that every node has at most one smaller neighbor and every parent is a root."""
    if parents.where(col("n_links") > 1).count():
        return False
    parent_nodes = parents.select(col("parent").alias("node")).distinct()
    return not parent_nodes.join(parents, "node", "left_semi").count()
