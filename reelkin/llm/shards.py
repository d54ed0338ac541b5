"""Range-partition a corpus by document id into shards of roughly equal text size.

Unlike Spark's sampled range partitioning, the boundaries depend only on the documents, so per-shard
results are independent of the table's physical layout. The exception is an id whose rows exceed one
shard: they may be indistinguishable, so they are salted across several shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length

from reelkin.llm.documents import select_id_and_text
from reelkin.operators.ranking import add_running_total
from reelkin.workspace import materialize

SHARD_BYTES = 4 << 20

# Caps the broadcast shard boundaries at 16 MB. Beyond 8 TB of input, the shard size grows instead.
MAX_SHARDS = 1 << 21

# Per-row memory overhead, excluding the text.
_ROW_BYTES = 16

# Sentinel that sorts null ids first.
NULL_ID = -(1 << 63)


def compute_shard_bounds(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> np.ndarray:
    """Return each shard's largest ``doc_id`` in ascending order. One id may bound several shards."""
    rows = select_id_and_text(docs).withColumn(
        "doc_id", coalesce("doc_id", lit(NULL_ID))
    )
    sizes = rows.groupBy("doc_id").agg(
        F.sum(octet_length("text") + _ROW_BYTES).alias("size"),
        count("*").alias("n_rows"),
    )
    sizes, total = add_running_total(materialize(sizes), ["doc_id"], "size", "reached")
    step = max(shard_bytes, -(-total // MAX_SHARDS))
    n_bounds_sql = f"greatest(reached div {step} - (reached - size) div {step}, int(reached = {total}))"
    bounds = (
        sizes.selectExpr("doc_id", f"least({n_bounds_sql}, n_rows) AS n")
        .where("n > 0")
        .toArrow()
    )
    return np.sort(np.repeat(bounds["doc_id"].to_numpy(), bounds["n"].to_numpy()))


def has_split_ids(bounds: np.ndarray) -> bool:
    """Return whether the rows of any id span multiple shards."""
    return bool((bounds[1:] == bounds[:-1]).any())


def assign_shards(
    bounds: np.ndarray, doc_ids: pa.Array, salts: np.ndarray | int = 0
) -> np.ndarray:
    """Return each row's zero-based shard index. The salt selects among shards bounded by its id."""
    ids = doc_ids.fill_null(NULL_ID).to_numpy()
    first_shard = np.searchsorted(bounds, ids)
    return first_shard + salts % np.maximum(
        np.searchsorted(bounds, ids, "right") - first_shard, 1
    )
