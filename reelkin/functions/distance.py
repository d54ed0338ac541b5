"""Distance functions for scalars and dense vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import sqrt, zip_with

from reelkin.functions.vectors import array_sum


def squared_diff(a: Column, b: Column) -> Column:
    """Return the square of ``a - b``."""
    diff = a - b
    return diff * diff


def abs_distance(a: Column, b: Column | float) -> Column:
    """Return the absolute difference between two numbers."""
    return F.abs(a - b)


def euclidean(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two arrays, or null if their lengths differ."""
    return sqrt(array_sum(zip_with(a, b, squared_diff)))
