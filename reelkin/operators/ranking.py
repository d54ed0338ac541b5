"""Row indexing and ranking without moving a whole DataFrame or group to a single partition."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from reelkin import settings
from reelkin.workspace import materialize, get_scan_row_count

SortOrder = Sequence[Column | str]


class IndexedTable(NamedTuple):
    """A DataFrame whose rows are indexed from 0 to ``size - 1``."""

    table: DataFrame
    size: int


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark trims each group to ``k`` rows per partition before the shuffle, so large groups are safe.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank", rank).where(col("rank") <= k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, group_cols, order, 1).drop("rank")


def _summarize_runs(df: DataFrame, run_cols: Sequence[str], id_col: str) -> DataFrame:
    """Return the ``_length`` and ``_first`` id of each run of consecutive ``id_col`` values."""
    return df.groupBy(*run_cols).agg(
        count("*").alias("_length"), F.min(id_col).alias("_first")
    )


def add_index_from_runs(
    df: DataFrame, run_cols: Sequence[str], output_col: str
) -> IndexedTable:
    """Index rows that are already in ordered runs, such as file splits, without sorting them.

    A run is a contiguous set of rows in one partition with equal ``run_cols``, which also order
    the runs.
    """
    df = materialize(df.withColumn(output_col, monotonically_increasing_id()))
    runs, size = add_running_total(
        _summarize_runs(df, run_cols, output_col), run_cols, "_length", "_end"
    )
    offsets = materialize(
        runs.selectExpr(*run_cols, "_end - _length - _first AS _shift")
    )
    indexed = df.join(offsets, list(run_cols)).withColumn(
        output_col, col(output_col) + col("_shift")
    )
    return IndexedTable(indexed.select(*df.columns), size)


def sort_rows(df: DataFrame, order: SortOrder, n_rows: int = 0) -> DataFrame:
    """Sort globally by range partitioning and then sorting within each partition.

    The partition count scales with ``n_rows``, which defaults to ``get_scan_row_count(df)``.
    """
    n_partitions = settings.get_num_partitions(
        df.sparkSession, n_rows or get_scan_row_count(df)
    )
    if n_partitions > settings.get_parallelism(df.sparkSession):
        partitioned = df.repartitionByRange(n_partitions, *order)
    else:
        partitioned = df.repartitionByRange(*order)
    return partitioned.sortWithinPartitions(*order)


def add_row_index(
    df: DataFrame, order: SortOrder, output_col: str, n_rows: int = 0
) -> IndexedTable:
    """Add a 0-based row index by a total ``order``. ``n_rows`` is a size hint for ``sort_rows``."""
    position_cols = {
        "_range": spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    sorted_df = materialize(sort_rows(df, order, n_rows).withColumns(position_cols))
    offsets, size = {}, 0
    for partition_id, length, first_id in sorted(
        _summarize_runs(sorted_df, ["_range"], output_col).collect()
    ):
        offsets[partition_id], size = size - first_id, size + length
    return IndexedTable(
        sorted_df.withColumn(
            output_col, col(output_col) + _lookup_by_range(offsets)
        ).drop("_range"),
        size,
    )


def add_running_total(
    df: DataFrame, order: SortOrder, value_col: str, output_col: str
) -> tuple[DataFrame, int]:
    """Add a cumulative sum of the integer ``value_col`` by a total ``order``, using range partitions.

    Returns the DataFrame with the sum up to and including each row, and the grand total.
    """
    partitioned = df.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    offsets = {}
    total = 0
    for partition_id, subtotal in sorted(
        partitioned.groupBy("_range").sum(value_col).collect()
    ):
        offsets[partition_id], total = total, total + subtotal
    local_sum = F.sum(value_col).over(Window.partitionBy("_range").orderBy(*order))
    return (
        partitioned.withColumn(output_col, _lookup_by_range(offsets) + local_sum).drop(
            "_range"
        ),
        total,
    )


def _lookup_by_range(values_by_range: dict[int, int]) -> Column:
    """Look up a row's ``_range`` in a literal array; a join would lose Spark's size estimate."""
    values = [
        values_by_range.get(i, 0) for i in range(max(values_by_range, default=0) + 1)
    ]
    return from_json(lit(json.dumps(values)), "array<long>")[col("_range")]


def rank_within_groups(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, output_col: str = "rank"
) -> DataFrame:
    """Add a 1-based rank within each group by a total ``order``. A group may span partitions."""
    indexed = add_row_index(materialize(df), [*group_cols, *order], output_col).table
    group_starts = indexed.groupBy(*group_cols).agg(F.min(output_col).alias("_start"))
    ranked = indexed.join(materialize(group_starts), list(group_cols))
    return ranked.select(
        *df.columns, (col(output_col) - col("_start") + 1).alias(output_col)
    )
