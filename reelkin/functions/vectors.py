"""Arithmetic on vectors stored as array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    coalesce,
    concat,
    expr,
    flatten,
    get,
    lit,
    sqrt,
    transform,
    try_divide,
    zip_with,
)


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(a: Column, b: Column) -> Column:
    """Return the dot product of two arrays, or null if either is null or their lengths differ."""
    return array_sum(zip_with(a, b, lambda x, y: x * y))


def unrolled_dot(a: str, b: str, size: int) -> Column:
    """Return the dot product of two columns of known ``size``, unrolled to enable codegen."""
    return expr(" + ".join(f"{a}[{i}] * {b}[{i}]" for i in range(size)))


def outer(a: Column, b: Column) -> Column:
    """Return the outer product of two arrays, flattened in row-major order."""
    return flatten(transform(a, lambda x: transform(b, lambda y: x * y)))


def l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit L2 norm. A zero vector is returned unchanged."""
    norm = sqrt(dot(vector, vector))
    return transform(vector, lambda x: coalesce(try_divide(x, norm), lit(0.0)))


def densify(indices: Column, values: Column, size: Column) -> Column:
    """Convert a sparse vector with ascending ``indices`` to a dense array of length ``size``."""

    def zeros_before(end: Column, position: Column) -> Column:
        prev_index = coalesce(get(indices, position - 1), lit(-1))
        return array_repeat(lit(0.0), end - prev_index - 1)

    runs = transform(
        values, lambda value, i: array_append(zeros_before(indices[i], i), value)
    )
    return concat(flatten(runs), zeros_before(size, F.size(indices)))
