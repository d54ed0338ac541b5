"""Operations on the item graph, where items with a common rater have an edge in each direction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
)

from reelkin.operators.item_pairs import PAIR_KEY
from reelkin.operators.ranking import first_per_group, top_k_per_group

DISTANCE_ORDER = ["distance", "dst"]

# Minimum number of common raters for a pair's mean squared difference to be reliable.
MIN_SUPPORT = 5


def _non_key_columns(edges: DataFrame) -> list[str]:
    return [column for column in edges.columns if column not in PAIR_KEY]


def add_reverse_edges(pairs: DataFrame) -> DataFrame:
    """Expand each pair into a forward and a reverse edge in a single pass."""
    exploded = pairs.selectExpr("*", "explode(array(false, true)) AS _mirrored")
    endpoints = "if(_mirrored, dst, src) AS src", "if(_mirrored, src, dst) AS dst"
    return exploded.selectExpr(*endpoints, *_non_key_columns(pairs))


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges as ``src > dst`` and deduplicate them."""
    endpoints = greatest(*PAIR_KEY).alias("src"), least(*PAIR_KEY).alias("dst")
    return edges.select(*endpoints, *_non_key_columns(edges)).distinct()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge exactly once in each direction, regardless of its input direction."""
    return add_reverse_edges(canonicalize_edges(edges))


def filter_edges_by_item(
    edges: DataFrame, item_id: int | None, either_end: bool = False
) -> DataFrame:
    """Return an item's outgoing edges, plus its incoming edges if ``either_end`` is set."""
    is_outgoing, is_incoming = (col(endpoint) == lit(item_id) for endpoint in PAIR_KEY)
    return edges.where(is_outgoing | is_incoming if either_end else is_outgoing)


def exclude_used_edges(edges: DataFrame, used_edges: DataFrame) -> DataFrame:
    """Return the directed edges that are not in ``used_edges``."""
    return edges.join(used_edges, PAIR_KEY, "left_anti")


def build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return each item's ``degree`` and its ``neighbors``, sorted by ascending distance."""
    neighbors = sort_array(collect_list(struct(*DISTANCE_ORDER)))
    # Partial aggregation would not reduce the shuffle size, so shuffle the raw edges.
    return (
        edges.repartition("src")
        .groupBy("src")
        .agg(count("*").alias("degree"), neighbors.alias("neighbors"))
    )


def explode_adjacency_lists(adjacency: DataFrame) -> DataFrame:
    """Explode the output of ``build_adjacency_lists`` back into edges."""
    return adjacency.select("src", inline("neighbors")).select(*PAIR_KEY, "distance")


def find_nearest_items(edges: DataFrame, k: int = 1) -> DataFrame:
    """Return each item's ``k`` shortest edges and their ``rank``; ties go to the lowest ``dst``."""
    return top_k_per_group(edges, ["src"], DISTANCE_ORDER, k)


def find_similar_items(
    pairs: DataFrame, k: int, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Return each item's ``k`` edges with the lowest ``mean_sq_diff`` that meet ``min_support``.

    The raw distance grows with every rater, so ranking by it would favor low-support pairs.
    """
    supported = pairs.where(col("support") >= min_support)
    scored = supported.withColumn("mean_sq_diff", col("distance") / col("support"))
    return top_k_per_group(
        add_reverse_edges(scored), ["src"], ["mean_sq_diff", desc("support"), "dst"], k
    )


def find_min_linked_item(ratings: DataFrame) -> int | None:
    """Return the smallest item id that has an edge, without building the edges."""
    item_ranges = ratings.groupBy("user_id").agg(
        F.min("item_id").alias("first"), F.max("item_id").alias("last")
    )
    return item_ranges.where(col("first") < col("last")).agg(F.min("first")).first()[0]


def get_anchor_edges(pairs: DataFrame, anchor: int | None) -> DataFrame:
    """For the anchor and each of its neighbors, return the shortest edge incident to the anchor."""
    incident_edges = add_reverse_edges(
        filter_edges_by_item(pairs, anchor, either_end=True)
    )
    return first_per_group(incident_edges, ["src"], DISTANCE_ORDER)


def get_seed_edge(pairs: DataFrame, anchor: int | None = None) -> DataFrame:
    """Return the edge into the anchor from its neighbor with the highest id.

    The anchor defaults to the smallest item id that has an edge.
    """
    if anchor is not None:
        incident_edges = add_reverse_edges(
            filter_edges_by_item(pairs, anchor, either_end=True)
        )
        pairs = incident_edges.where(col("dst") == anchor)
    return pairs.orderBy("dst", desc("src")).limit(1)
