"""Column expressions and joins shared by all document operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    split,
    struct,
    translate,
    xxhash64,
)

WHITESPACE = " \t\n\v\f\r"


def clean_text(column: Column | str = "text") -> Column:
    """Replace invalid UTF-8 sequences and convert null to an empty string."""
    return coalesce(make_valid_utf8(column), lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the cleaned ``text`` and any extra columns."""
    return docs.select(
        col("doc_id").cast("long"), clean_text().alias("text"), *extra_cols
    )


def document_key() -> Column:
    """Return a join key that distinguishes documents even when ids are null or duplicated."""
    doc_id = col("doc_id").cast("long")
    digest = xxhash64(clean_text())
    return struct(doc_id.alias("doc_id"), digest.alias("digest"))


def row_salt() -> Column:
    """Return a per-row salt for distributing rows, including duplicates, across tasks.

    The salt depends on row order, so materialize it before shuffling on it. Otherwise a retried
    task could send a row to a different partition than the original attempt did.
    """
    return xxhash64(monotonically_increasing_id())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``document_key`` against ``excluded_keys.key``, keeping all columns."""
    key_name = unique_column_name(docs, "key")
    keys = excluded_keys.select(col("key").alias(key_name))
    return docs.join(keys, document_key() == col(key_name), "left_anti")


def split_lowercase_words(text: Column, separators: str) -> Column:
    """Lowercase ASCII letters and split on any character in ``separators``, dropping empty words."""
    spaces = " " * len(separators)
    normalized = translate(
        text, string.ascii_uppercase + separators, string.ascii_lowercase + spaces
    )
    return array_remove(split(normalized, " "), "")
