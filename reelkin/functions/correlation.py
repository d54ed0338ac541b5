"""Pearson correlation computed from sums that Spark can partially aggregate before a shuffle.

``F.corr`` fails on a constant column under ANSI mode, and its last digits depend on row order. Sums
of star ratings are exact, so equal correlations compare equal and ties break deterministically
under any partitioning.

``moment_aggregates`` produces the columns that the other functions in this module read.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

CORRELATION_DECIMALS = 9

_SUM_EXPRESSIONS = {
    "sum_x": "{x}",
    "sum_y": "{y}",
    "sum_xx": "{x} * {x}",
    "sum_yy": "{y} * {y}",
    "sum_xy": "{x} * {y}",
}
_COVARIANCE_EXPR = "n * sum_xy - sum_x * sum_y"
_VARIANCE_PRODUCT_EXPR = "(n * sum_xx - sum_x * sum_x) * (n * sum_yy - sum_y * sum_y)"


def moment_aggregates(x: str, y: str) -> list[Column]:
    """Return the count ``n`` and the sum, min and max aggregates for two non-null columns."""
    aggregates = {
        "n": "count(*)",
        **{
            name: f"sum({term.format(x=x, y=y)})"
            for name, term in _SUM_EXPRESSIONS.items()
        },
        "min_x": f"min({x})",
        "max_x": f"max({x})",
        "min_y": f"min({y})",
        "max_y": f"max({y})",
    }
    return [expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()]


def add_observation(x: str, y: str) -> dict[str, Column]:
    """Update the ``moment_aggregates`` columns with one observation, unless ``y`` is null."""
    updates = {
        "n": "n + 1",
        **{
            name: f"{name} + {term.format(x=x, y=y)}"
            for name, term in _SUM_EXPRESSIONS.items()
        },
        "min_x": f"least(min_x, {x})",
        "max_x": f"greatest(max_x, {x})",
        "min_y": f"least(min_y, {y})",
        "max_y": f"greatest(max_y, {y})",
    }
    return {
        name: expr(f"if({y} IS NULL, {name}, {update})")
        for name, update in updates.items()
    }


def is_correlation_defined() -> Column:
    """Check whether the correlation is defined, which requires both columns to be non-constant.

    Compares min and max because rounding error can give a constant such as 3.3 a nonzero variance.
    """
    return expr(f"min_x < max_x AND min_y < max_y AND {_VARIANCE_PRODUCT_EXPR} > 0")


def pearson() -> Column:
    """Return the correlation in [-1, 1] to nine decimals; valid if ``is_correlation_defined``."""
    ratio = f"try_divide({_COVARIANCE_EXPR}, sqrt({_VARIANCE_PRODUCT_EXPR}))"
    return expr(f"round(greatest(-1, least(1, {ratio})), {CORRELATION_DECIMALS})")
