"""Intermediate tables and default output directories, in storage shared by all executors.

DataFrames that are reused, or carried between iterations, are materialized as Parquet under
``spark.checkpoint.dir``. This truncates the lineage, survives executor loss, and gives the
optimizer accurate size statistics for choosing a join strategy.
"""

import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelkin.concurrency import run_concurrently
from reelkin.filesystem import TemporaryDirectory

_application_scratch: dict[tuple[str, str], TemporaryDirectory] = {}
_scoped_scratch: ContextVar[TemporaryDirectory | None] = ContextVar(
    "scratch", default=None
)
_plain_scans: weakref.WeakSet[DataFrame] = weakref.WeakSet()
_cleanup_callbacks: weakref.WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    weakref.WeakKeyDictionary()
)
_row_counts: weakref.WeakKeyDictionary[DataFrame, int] = weakref.WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelkin-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the checkpoint directory."""
    return (
        output_dir or f"{get_checkpoint_dir(spark)}/reelkin-output-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this scope on exit. Meant for long-running applications."""
    scratch_dir = TemporaryDirectory(spark, get_checkpoint_dir(spark))
    token = _scoped_scratch.set(scratch_dir)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        scratch_dir.remove()


def _get_scratch_dir(spark: SparkSession) -> TemporaryDirectory:
    if scoped_dir := _scoped_scratch.get():
        return scoped_dir
    parent_dir = get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, parent_dir)
    if key not in _application_scratch:
        _application_scratch[key] = TemporaryDirectory(spark, parent_dir)
    return _application_scratch[key]


def scan_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read Parquet written by this library. ``materialize`` will not rewrite the result."""
    table = spark.read.schema(schema).parquet(*paths)
    _plain_scans.add(table)
    return table


def materialize(
    table: DataFrame, read_as: StructType | None = None, **options
) -> DataFrame:
    """Compute ``table`` once and return a scan of the result, optionally with schema ``read_as``.

    ``options`` are passed to the Parquet writer.
    """
    if table in _plain_scans and read_as is None:
        return table
    spark = table.sparkSession
    path, cleanup = _get_scratch_dir(spark).new_subfolder()
    table.write.options(**options).parquet(path)
    materialized_df = scan_parquet(spark, read_as or table.schema, path)
    _cleanup_callbacks[materialized_df] = cleanup
    return materialized_df


def get_scan_row_count(table: DataFrame) -> int:
    """Return the row count of a ``scan_parquet`` result, which is cheap, or 0 for any other table."""
    if table in _plain_scans and table not in _row_counts:
        _row_counts[table] = table.count()
    return _row_counts.get(table, 0)


def release(*tables: DataFrame) -> None:
    """Delete the files of tables that the caller created with ``materialize`` and no longer needs."""
    for table in tables:
        _cleanup_callbacks.pop(table)()


def materialize_iteration(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize an iteration's result, then release the previous iteration's result."""
    next_df = materialize(next_df)
    release(previous_df)
    return next_df


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize independent tables concurrently."""
    return run_concurrently(
        tables[0].sparkSession, [partial(materialize, table) for table in tables]
    )
