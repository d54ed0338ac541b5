"""Size thresholds for choosing between execution strategies.

Each is a regular Spark config entry, read from the session when an operator runs. Exceeding a
threshold changes how the operator executes, but never its result.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

DEFAULT_SEED = 42


@dataclass(frozen=True)
class Setting:
    """An integer Spark config entry with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum row count for broadcasting a narrow table; larger tables are shuffled.
BROADCAST_ROWS = Setting("spark.reelkin.broadcastRows", 500_000)

# Maximum model values held in memory between training iterations; larger models stay in DataFrames.
MODEL_CELLS = Setting("spark.reelkin.modelCells", 5_000_000)

# Rows per side in one tile of a many-to-many join. Keys with more rows are split across tiles.
JOIN_TILE_ROWS = Setting("spark.reelkin.joinTileRows", 256)

# Users and items per side in one matrix multiplication when scoring latent factors.
SCORE_TILE_ROWS = Setting("spark.reelkin.scoreTileRows", 4_096)

# Rows per task for sequential or in-memory processing.
TASK_ROWS = Setting("spark.reelkin.taskRows", 250_000)

# Rows per task for sorts and aggregations. Larger stages get more tasks rather than larger ones.
PARTITION_ROWS = Setting("spark.reelkin.partitionRows", 1_000_000)

# Maximum files per streaming micro-batch, so that a backlog is processed in resumable steps.
BATCH_FILES = Setting("spark.reelkin.batchFiles", 10_000)


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for a stage that is compute-heavy relative to its input size."""
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    partition_counts = (int(spark.conf.get(key, None) or 0) for key in conf_keys)
    return max(spark.sparkContext.defaultParallelism, *partition_counts)


def get_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for ``n_rows`` rows, with ``get_parallelism`` as the minimum."""
    return max(get_parallelism(spark), -(-n_rows // PARTITION_ROWS.get(spark)))
