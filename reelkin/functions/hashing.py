"""Deterministic pseudo-random values derived by hashing a row's columns.

Unlike ``rand``, these do not depend on partitioning or row order, so a task that is retried after
executor loss produces the same results.
"""

from pyspark.sql import Column
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

_DOUBLE_PRECISION = 2**53


def hash_bucket(n_buckets: Column | int, *cols: Column | str) -> Column:
    """Hash the columns to a uniformly distributed bucket from 0 to ``n_buckets - 1``."""
    return pmod(xxhash64(*cols), lit(n_buckets))


def hash_fraction(*cols: Column | str) -> Column:
    """Hash the columns to a uniformly distributed number in [0, 1)."""
    return hash_bucket(_DOUBLE_PRECISION, *cols) / _DOUBLE_PRECISION


def explode_buckets(n_buckets: Column | int) -> Column:
    """Replicate a row once for each possible ``hash_bucket`` value."""
    return explode(sequence(lit(0).cast("long"), lit(n_buckets) - 1))
