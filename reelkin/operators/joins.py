"""Skew-aware joins for data where one key holds a large share of the rows.

A many-to-one join against a materialized table is left to Spark, which broadcasts by measured size
and otherwise splits skewed partitions. However, Spark detects skew from input bytes, so it misses
keys whose *output* is large, and it cannot split a join that is fed by an aggregation. The joins
here cover those cases. All of them return exactly the same rows as the equivalent plain join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count, desc, expr, lit

from reelkin import settings
from reelkin.functions.hashing import explode_buckets, hash_bucket
from reelkin.workspace import materialize, get_scan_row_count

# Caps the broadcast list of hot keys. Any key beyond the cap holds under 0.01% of the rows and
# goes through the regular join path.
MAX_HOT_KEYS = 10_000

_SAMPLES_PER_TILE = 16

# Maximum number of ids in a pushed-down IN filter; larger sets use a range filter instead.
_MAX_LISTED_IDS = 1_000


def spread(df: DataFrame, *keys: str, n_rows: int | None = None) -> DataFrame:
    """Repartition by ``keys`` across all cores before a step that multiplies the row count.

    An explicit partition count stops AQE from coalescing partitions that are small only before that
    step. It scales with the ``n_rows`` the step processes, by default ``get_scan_row_count(df)``.
    """
    n_rows = get_scan_row_count(df) if n_rows is None else n_rows
    return df.repartition(settings.get_num_partitions(df.sparkSession, n_rows), *keys)


def can_broadcast(df: DataFrame, n_rows: int) -> bool:
    """Return whether a narrow table of ``n_rows`` rows is within the broadcast threshold."""
    return n_rows <= settings.BROADCAST_ROWS.get(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow table and add a broadcast hint if it is within the row threshold."""
    df = materialize(df)
    return broadcast(df) if can_broadcast(df, get_scan_row_count(df)) else df


def find_hot_keys(df: DataFrame, keys: Sequence[str], above: float = 0) -> DataFrame:
    """Return the most frequent keys with ``n_rows`` over ``above``, with a broadcast hint."""
    key_counts = (
        df.groupBy(*keys).agg(count("*").alias("n_rows")).where(f"n_rows > {above}")
    )
    return broadcast(key_counts.orderBy(desc("n_rows"), *keys).limit(MAX_HOT_KEYS))


def estimate_salt_counts(
    df: DataFrame, keys: Sequence[str], row_id: str, output_col: str
) -> DataFrame:
    """Return the keys that exceed one tile, with the salt count each needs in ``output_col``.

    The salt count does not affect join results, so key sizes are estimated from a sample.
    """
    tile_rows = settings.JOIN_TILE_ROWS.get(df.sparkSession)
    stride = max(1, tile_rows // _SAMPLES_PER_TILE)
    sample = df.where(hash_bucket(stride, *keys, row_id) == 0)
    hot_keys = find_hot_keys(sample, keys, above=tile_rows / stride)
    return hot_keys.select(
        *keys, expr(f"ceil(n_rows * {stride} / {tile_rows}) AS {output_col}")
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Run a many-to-many inner join, salting both sides to split each hot key into a tile grid.

    A key's left rows are hashed to grid rows by ``left_id`` and its right rows to grid columns by
    ``right_id``, so every match falls in exactly one tile.
    """
    on = list(on)
    left_salts = estimate_salt_counts(left, on, left_id, "_height")
    right_salts = estimate_salt_counts(right, on, right_id, "_width")
    height = coalesce("_height", lit(1))
    width = coalesce("_width", lit(1))
    tile_key = [*on, "_row", "_column"]

    def assign_tiles(df: DataFrame, row_salt, col_salt) -> DataFrame:
        with_counts = df.join(left_salts, on, "left").join(right_salts, on, "left")
        salted = with_counts.select(
            *df.columns, row_salt.alias("_row"), col_salt.alias("_column")
        )
        return spread(salted, *tile_key)

    left = assign_tiles(left, hash_bucket(height, left_id), explode_buckets(width))
    right = assign_tiles(right, explode_buckets(height), hash_bucket(width, right_id))
    return left.join(right.hint("merge"), tile_key).drop("_row", "_column")


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Run a many-to-many inner join, broadcasting ``right`` if small, else using ``tiled_join``."""
    right = materialize(right)
    if can_broadcast(right, get_scan_row_count(right)):
        return left.join(broadcast(right), list(on))
    return tiled_join(left, right, on, left_id, right_id)


def skew_aware_left_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join to a lookup table with one row per key, without shuffling rows with a hot key.

    Salting cannot separate identical rows, so the few lookup rows for hot keys are broadcast.
    """
    on = list(on)
    hot_keys = find_hot_keys(df, on, above=settings.JOIN_TILE_ROWS.get(df.sparkSession))
    hot_keys = hot_keys.select(*(col(key).alias(f"_{key}") for key in on))
    is_hot = [col(key).eqNullSafe(col(f"_{key}")) for key in on]
    hot_lookup = broadcast(lookup.join(hot_keys, is_hot, "left_semi"))
    broadcast_joined = df.join(hot_keys, is_hot, "left_semi").join(
        hot_lookup, on, "left"
    )
    merge_joined = df.join(hot_keys, is_hot, "left_anti").join(
        lookup.hint("merge"), on, "left"
    )
    return broadcast_joined.unionByName(merge_joined)


def broadcast_or_skew_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join to a narrow lookup table with one row per key.

    Broadcasts the table if it is small enough, and otherwise uses ``skew_aware_left_join``.
    """
    lookup = materialize(lookup)
    if can_broadcast(lookup, lookup.count()):
        return df.join(broadcast(lookup), list(on), "left")
    return skew_aware_left_join(materialize(df), lookup, on)


def matching(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Semi-join a large table to ``keys_df`` on the ``on`` columns.

    The first join key must be an id; its values are also pushed down to the scan as a filter. If
    the table is Parquet sorted by that id, only the files and pages holding those values are read.
    """
    keys_df, id_col = materialize(keys_df), on[0]
    ids = keys_df.select(id_col).dropna().distinct()
    # Collecting the lowest ids plus the maximum gives either all ids or their range in one scan.
    boundary_ids = (
        ids.orderBy(id_col)
        .limit(_MAX_LISTED_IDS)
        .union(ids.orderBy(desc(id_col)).limit(1))
    )
    id_values = sorted({value for (value,) in boundary_ids.collect()})
    if len(id_values) <= _MAX_LISTED_IDS:
        predicate = f"{id_col} IN ({', '.join(map(str, id_values)) or 'NULL'})"
    else:
        predicate = col(id_col).between(id_values[0], id_values[-1])
    return df.where(predicate).join(keys_df, list(on), "left_semi").select(*df.columns)


def prefiltered_left_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], prefilter: bool = True
) -> DataFrame:
    """Left join to a much larger table, where both sides have one row per key.

    Spark cannot broadcast the left side of a left join, but it can broadcast its keys as a filter.
    With few keys, only the ``matching`` rows of ``right`` are then shuffled. Disable ``prefilter``
    when it would only repeat the join: if ``left`` is large or ``right`` is already filtered.
    """
    if prefilter:
        left = materialize(left)
        right = matching(right, left, on)
    return left.join(right.hint("merge"), list(on), "left")
