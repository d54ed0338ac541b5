"""Exact top-N item retrieval by dot product, using tiled matrix multiplication.

Queries are hashed into groups and items into blocks, both of bounded size. Each tile multiplies one
group by one block and emits only its top N scores per query, which are then merged. Neither side
is broadcast, and the full score matrix is never materialized.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, desc, greatest, least, lit

from reelkin import settings
from reelkin.functions.hashing import explode_buckets, hash_bucket
from reelkin.functions.vectors import l2_normalize
from reelkin.operators.joins import spread
from reelkin.operators.ranking import top_k_per_group
from reelkin.workspace import materialize

# Queries per matrix multiplication within a tile; small enough for the scores to fit in CPU cache.
_QUERY_BATCH_SIZE = 64

_TILE_KEY = ["group", "block"]


def get_top_items(
    queries: DataFrame, items: DataFrame, excluded: DataFrame, key: str, top_n: int = 10
) -> DataFrame:
    """Return each query's top items as ``key, rank, item_id, score``; ties go to the lowest id.

    ``queries`` and ``items`` need a ``factors`` column. ``excluded`` lists the pairs of ``key`` and
    ``item_id`` to omit.
    """
    queries, items = materialize(queries), materialize(items)
    tile_rows = settings.SCORE_TILE_ROWS.get(queries.sparkSession)
    n_groups, n_blocks = (
        max(1, math.ceil(df.count() / tile_rows)) for df in (queries, items)
    )
    block_id = hash_bucket(n_blocks, "item_id").alias("block")
    by_block = excluded.select(key, "item_id", block_id).repartition(key, "block")
    exclusions = by_block.groupBy(key, "block").agg(
        collect_list("item_id").alias("skipped")
    )
    query_tiles = queries.select(
        key,
        "factors",
        hash_bucket(n_groups, key).alias("group"),
        explode_buckets(n_blocks).alias("block"),
    ).join(exclusions, [key, "block"], "left")
    # The items may be in a single file, so repartition before replicating them to every group.
    all_groups = explode_buckets(n_groups).alias("group")
    item_tiles = spread(items, "item_id").select(
        "item_id", "factors", all_groups, block_id
    )

    def score_tile(query_group: pa.Table, item_block: pa.Table) -> pa.Table:
        k = min(top_n, item_block.num_rows) if query_group.num_rows else 0
        item_block = item_block.sort_by("item_id")
        top_indices = np.empty((query_group.num_rows, k), dtype=np.int64)
        scores = np.empty(top_indices.shape)
        if k:
            query_matrix, item_matrix = (
                pc.list_flatten(table["factors"]).to_numpy().reshape(table.num_rows, -1)
                for table in (query_group, item_block)
            )
            excluded_ids = query_group["skipped"].combine_chunks()
            cols = pc.index_in(
                pc.list_flatten(excluded_ids), item_block["item_id"].combine_chunks()
            )
            mask_rows = (
                pc.list_parent_indices(excluded_ids).filter(cols.is_valid()).to_numpy()
            )
            mask_cols = cols.drop_null().to_numpy()
            for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
                batch_scores = (
                    query_matrix[start : start + _QUERY_BATCH_SIZE] @ item_matrix.T
                )
                rows = np.arange(len(batch_scores))
                mask_slice = slice(
                    *np.searchsorted(mask_rows, [start, start + len(batch_scores)])
                )
                batch_scores[mask_rows[mask_slice] - start, mask_cols[mask_slice]] = (
                    -np.inf
                )
                for rank in range(k):
                    top_indices[start + rows, rank] = best_cols = batch_scores.argmax(
                        axis=1
                    )
                    scores[start + rows, rank] = batch_scores[rows, best_cols]
                    batch_scores[rows, best_cols] = -np.inf
        rows, ranks = np.nonzero(scores > -np.inf)
        return pa.table(
            {
                key: query_group[key].take(rows),
                "rank": (ranks + 1).astype(np.int32),
                "item_id": item_block["item_id"].take(top_indices[rows, ranks]),
                "score": scores[rows, ranks],
            }
        )

    tiles = spread(query_tiles, *_TILE_KEY).groupBy(*_TILE_KEY)
    scored = tiles.cogroup(
        spread(item_tiles, *_TILE_KEY).groupBy(*_TILE_KEY)
    ).applyInArrow(score_tile, f"{key} long, rank int, item_id long, score double")
    return (
        scored
        if n_blocks == 1
        else top_k_per_group(scored, [key], [desc("score"), "item_id"], top_n)
    )


def find_similar_items(items: DataFrame, top_n: int = 10) -> DataFrame:
    """For each item ``src``, return the top other items ``dst`` by cosine ``similarity``."""
    items = materialize(
        items.select("item_id", l2_normalize(col("factors")).alias("factors"))
    )
    queries = items.withColumnRenamed("item_id", "src")
    self_pairs = items.select(col("item_id").alias("src"), "item_id")
    similarity = greatest(lit(-1.0), least(lit(1.0), col("score")))
    return get_top_items(queries, items, self_pairs, "src", top_n).select(
        "src", "rank", col("item_id").alias("dst"), similarity.alias("similarity")
    )
