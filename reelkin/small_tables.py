"""Helpers for moving small, bounded tables between Spark and the driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrays_zip, lit
from pyspark.sql.types import ArrayType, StructType


def collect_with_limit(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a job configuration table, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"At most {limit} {description} are supported.")
    return rows


def create_df_from_columns(
    spark: SparkSession, columns: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from columns, using Arrow so that Spark has size statistics for it."""
    struct_type = StructType.fromDDL(schema)
    if not columns or not len(columns[0]):
        return spark.createDataFrame([], struct_type).limit(0)
    return spark.createDataFrame(
        pa.table(list(columns), names=struct_type.names), struct_type
    )


def create_df_from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from rows."""
    return create_df_from_columns(spark, list(zip(*rows)), schema)


def to_array_literal(rows: Sequence[Sequence], schema: StructType | str) -> Column:
    """Convert rows to a literal array of structs, available to every task without a join."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = (
        lit([row[i] for row in rows]).cast(ArrayType(field.dataType)).alias(field.name)
        for i, field in enumerate(struct_type)
    )
    return arrays_zip(*columns)
