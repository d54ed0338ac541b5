"""Write job results."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelkin import filesystem, settings
from reelkin.concurrency import run_concurrently
from reelkin.sources.tables import FORMAT_OPTIONS, infer_format
from reelkin.workspace import scan_parquet

logger = logging.getLogger(__name__)


def require_outputs_absent(spark: SparkSession, output_dir: str, *names: str) -> None:
    """Fail fast, before any expensive work, if any of the named outputs already exists."""
    for name in names:
        if filesystem.glob(spark, filesystem.escape_glob(f"{output_dir}/{name}")):
            raise FileExistsError(
                f"{output_dir}/{name} exists, and results are never overwritten."
            )


def write_results(
    table: DataFrame,
    path: str,
    file_format: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a table to a new directory and return a DataFrame that reads it back.

    Raises if the directory already exists: results are never overwritten.
    """
    spark = table.sparkSession
    file_format = file_format or infer_format(path)
    options = FORMAT_OPTIONS[file_format]
    writer = table.write.options(**options)
    if (
        options.get("multiLine")
        and int(spark.conf.get("spark.sql.files.maxRecordsPerFile")) <= 0
    ):
        # Cap the file size: multiline files are not splittable, so one task reads each whole file.
        writer = writer.option("maxRecordsPerFile", settings.TASK_ROWS.get(spark))
    writer.save(path, file_format, partitionBy=list(partition_by))
    logger.info("Wrote %s", path)
    if file_format == "parquet" and not partition_by:
        return scan_parquet(spark, table.schema, path)
    return spark.read.load(path, file_format, table.schema, **options).select(
        *table.columns
    )


def write_tables(output_dir: str, **tables: DataFrame) -> list[DataFrame]:
    """Write independent tables concurrently with ``write_results``, each to ``output_dir/<name>``."""
    write_tasks = [
        partial(write_results, table, f"{output_dir}/{name}")
        for name, table in tables.items()
    ]
    return run_concurrently(next(iter(tables.values())).sparkSession, write_tasks)


def write_report(spark: SparkSession, path: str, **metrics: float | str | None) -> None:
    """Log a job's metrics and write them to a new directory as a single JSON record."""
    logger.info("%s: %s", path, metrics)
    columns = (lit(value).alias(name) for name, value in metrics.items())
    spark.range(1, numPartitions=1).select(*columns).write.json(
        path, ignoreNullFields=False
    )
