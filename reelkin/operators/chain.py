"""The similarity chain: a greedy walk that always takes the shortest unused outgoing edge.

Traversing an edge consumes only that direction, and the chain ends at an item with no unused
outgoing edges. It can include every edge in the graph, so instead of simulating the walk step by
step, its edges are derived from this property:

    Sort the pairs by (distance, smaller item, larger item). A pair is in the chain, in both
    directions, if and only if it is reachable from the start item along pairs in descending order.

Proof sketch: at each item, the sort order matches the order in which edges are chosen, so each item
consumes a prefix of its edges. Every item is exited as often as it is entered, so the chain ends at
the start item, having used all of that item's edges. The same balance forces the reverse of the
highest traversed edge to be traversed, then the reverse of the next highest, and so on. An item
therefore uses exactly its edges up to the highest pair through which it is entered: its *limit*.
"""

import math
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    col,
    concat,
    count,
    desc,
    element_at,
    expr,
    posexplode,
    row_number,
    size,
    struct,
    when,
)

from reelkin import settings
from reelkin.operators.item_graph import (
    add_reverse_edges,
    filter_edges_by_item,
    find_nearest_items,
    get_seed_edge,
)
from reelkin.operators.item_pairs import PAIR_KEY
from reelkin.operators.joins import can_broadcast
from reelkin.small_tables import create_df_from_rows
from reelkin.workspace import materialize_iteration, materialize

CHAIN_SCHEMA = "src long, dst long, is_seed boolean, distance double"

_EDGE_COLUMNS = [*PAIR_KEY, "distance"]
_PAIR_SORT_COLUMNS = ["distance", "dst", "src"]
_IS_TRAVERSED_EXPR = "(src_reached OR dst_reached)"
_STEPS_PER_PLAN = 10


def build_chain_edges(pairs: DataFrame, start: int | None = None) -> DataFrame:
    """Return all edges of the chain from ``start`` (default: the smallest item id with edges).

    An extra row, flagged ``is_seed``, duplicates the edge into ``start`` from its highest neighbor.
    """
    pairs = materialize(pairs)
    seed_edge = get_seed_edge(pairs, start).first()
    unused, max_unused_count = _find_unused_pairs(pairs, seed_edge)
    if can_broadcast(unused, max_unused_count):
        traversed = pairs.join(broadcast(unused), PAIR_KEY, "left_anti")
    else:
        traversed = materialize(pairs.join(unused, PAIR_KEY, "left_anti"))
    # Unlike ``add_reverse_edges``, a union lets item filters be pushed down to the pairs scan.
    bidirectional = traversed.select(*_EDGE_COLUMNS).union(
        traversed.select("dst", "src", "distance")
    )
    edges = bidirectional.selectExpr(*PAIR_KEY, "false AS is_seed", "distance")
    seed_rows = (
        [(seed_edge.src, seed_edge.dst, True, seed_edge.distance)] if seed_edge else []
    )
    return edges.unionByName(
        create_df_from_rows(pairs.sparkSession, seed_rows, CHAIN_SCHEMA)
    )


def find_unused_edges(pairs: DataFrame, start: int | None = None) -> DataFrame:
    """Return the directed edges that the chain from ``start`` does not traverse."""
    pairs = materialize(pairs)
    unused, _ = _find_unused_pairs(pairs, get_seed_edge(pairs, start).first())
    return add_reverse_edges(unused)


def build_similarity_walks(
    edges: DataFrame, max_steps: int, start_items: DataFrame | None = None
) -> DataFrame:
    """Return the chain's first ``max_steps`` steps from each of ``start_items`` (default: all).

    On its n-th visit to an item, a walk takes that item's n-th shortest edge, so one join advances
    all walks by a step. A walk can exit the same item at most once every two steps.
    """
    if max_steps < 1:
        raise ValueError("max_steps must be at least 1.")
    ranked_edges = materialize(
        find_nearest_items(edges.select(*_EDGE_COLUMNS), math.ceil(max_steps / 2))
    )
    ranked_edges = ranked_edges.select(
        col("src").alias("item_id"), "rank", struct(*_EDGE_COLUMNS).alias("edge")
    )
    first_edges = ranked_edges.where(col("rank") == 1)
    if start_items is not None:
        first_edges = first_edges.join(start_items, "item_id", "left_semi")
    walks = first_edges.select(
        col("item_id").alias("start_id"), array("edge").alias("path")
    )

    path, edge = col("path"), col("edge")
    current_item = element_at(path, -1).dst
    visit_count = size(path) - size(array_remove(path.src, current_item)) + 1
    extended_path = when(edge.isNull(), path).otherwise(concat(path, array(edge)))
    for step in range(1, max_steps):
        if step % _STEPS_PER_PLAN == 0:
            walks = materialize(walks)
        with_next_edge = walks.withColumns(
            {"item_id": current_item, "rank": visit_count}
        ).join(ranked_edges, ["item_id", "rank"], "left")
        walks = with_next_edge.select("start_id", extended_path.alias("path"))
    steps = walks.select("start_id", posexplode(path).alias("position", "edge"))
    return steps.select("start_id", (col("position") + 1).alias("step"), "edge.*")


def get_first_visits(walks: DataFrame) -> DataFrame:
    """Return the ``step`` and ``rank`` of each walk's first visit to each item except its start."""
    visits = walks.where("dst != start_id").groupBy(
        "start_id", col("dst").alias("item_id")
    )
    rank = row_number().over(Window.partitionBy("start_id").orderBy("step"))
    return visits.agg(F.min("step").alias("step")).withColumn("rank", rank)


def _find_unused_pairs(
    pairs: DataFrame, seed_edge: Row | None
) -> tuple[DataFrame, int]:
    """Return the pairs not in the chain from ``seed_edge``, and an upper bound on their count.

    Limits only increase, so a pair within the limits of both its items can be pruned. In a rating
    graph, one- and two-hop paths resolve nearly all pairs. The rest are resolved by passes that
    follow paths of any length within each range partition: at worst about one pass per partition.
    """
    limits = _update_limits(
        filter_edges_by_item(
            pairs, seed_edge.dst if seed_edge else None, either_end=True
        )
    )
    flagged = _flag_reached_pairs(pairs, limits)
    while True:
        limits = _update_limits(flagged.where("src_reached != dst_reached"), limits)
        flagged = materialize(
            _flag_reached_pairs(pairs, limits).where(
                "NOT (src_reached AND dst_reached)"
            )
        )
        n_remaining, can_advance = _check_progress(flagged)
        if not can_advance:
            break
        n_partitions = math.ceil(
            n_remaining / settings.TASK_ROWS.get(pairs.sparkSession)
        )
        flagged = materialize_iteration(
            flagged, _propagate_flags_by_range(flagged, n_partitions)
        )
        if n_partitions == 1:
            break
        pairs = flagged.select(*_EDGE_COLUMNS)
    return (
        flagged.where(f"NOT {_IS_TRAVERSED_EXPR}").select(*_EDGE_COLUMNS),
        n_remaining,
    )


def _flag_reached_pairs(pairs: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``src_reached`` and ``dst_reached``: whether the pair is within that endpoint's limit."""
    flag_exprs = []
    for endpoint, other_endpoint in permutations(PAIR_KEY):
        pairs = pairs.join(
            limits.toDF(endpoint, f"{endpoint}_distance", f"{endpoint}_neighbor"),
            endpoint,
            "left",
        )
        tie_break = f"distance = {endpoint}_distance AND {other_endpoint} <= {endpoint}_neighbor"
        flag_exprs.append(
            f"(distance < {endpoint}_distance OR {tie_break}) IS TRUE AS {endpoint}_reached"
        )
    return pairs.selectExpr(*_EDGE_COLUMNS, *flag_exprs)


def _update_limits(traversed: DataFrame, limits: DataFrame | None = None) -> DataFrame:
    """Return each item's limit as ``src, distance, dst``, updated with the ``traversed`` pairs."""
    candidates = add_reverse_edges(traversed.select(*_EDGE_COLUMNS))
    if limits is not None:
        candidates = candidates.unionByName(limits)
    max_edges = candidates.groupBy("src").agg(
        expr("max(struct(distance, dst)) AS edge")
    )
    return materialize(max_edges.select("src", "edge.*"))


def _check_progress(flagged: DataFrame) -> tuple[int, bool]:
    """Return the pair count and whether any item has an unreached edge below a traversed one."""
    max_traversed = f"max(struct(distance, dst)) FILTER (WHERE {_IS_TRAVERSED_EXPR})"
    min_unreached = (
        f"min(struct(distance, dst)) FILTER (WHERE NOT {_IS_TRAVERSED_EXPR})"
    )
    has_gap = expr(f"{min_unreached} < {max_traversed} AS has_gap")
    item_stats = (
        add_reverse_edges(flagged)
        .groupBy("src")
        .agg(count("*").alias("n_edges"), has_gap)
    )
    return item_stats.selectExpr(
        "zeroifnull(sum(n_edges)) DIV 2", "count_if(has_gap) > 0"
    ).first()


def _propagate_flags_by_range(flagged: DataFrame, n_partitions: int) -> DataFrame:
    """Range-partition the pairs and propagate flags through each partition in descending order."""
    sort_order = [desc(column) for column in _PAIR_SORT_COLUMNS]
    partitioned = flagged.repartitionByRange(
        n_partitions, *sort_order
    ).sortWithinPartitions(*sort_order)
    return partitioned.mapInArrow(_propagate_flags_in_partition, flagged.schema)


def _propagate_flags_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Mark both items of each traversed pair as visited, and flag their lower pairs as reached."""
    visited = set()
    for batch in batches:
        src_flags, dst_flags = [], []
        columns = (
            batch.select([*PAIR_KEY, "src_reached", "dst_reached"]).to_pydict().values()
        )
        for src, dst, src_reached, dst_reached in zip(*columns):
            src_flags.append(src_reached or src in visited)
            dst_flags.append(dst_reached or dst in visited)
            if src_flags[-1] or dst_flags[-1]:
                visited.update((src, dst))
        flag_arrays = (pa.array(flags, pa.bool_()) for flags in (src_flags, dst_flags))
        yield pa.record_batch(
            [*batch.select(_EDGE_COLUMNS).columns, *flag_arrays],
            names=batch.schema.names,
        )
