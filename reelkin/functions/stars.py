"""Bounds and validation for the star rating scale."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, when

# Stored ratings range from 0.5 to 5 stars. A guest answers 0 for a movie they have not seen.
NOT_SEEN = 0.0
MIN_STARS = 0.5
MAX_STARS = 5.0


def is_valid_rating(stars: Column) -> Column:
    """Check whether a stored user's rating is within the scale. Null and NaN are not valid."""
    return stars.between(MIN_STARS, MAX_STARS)


def is_valid_answer(stars: Column) -> Column:
    """Check whether a guest's answer is between ``NOT_SEEN`` and ``MAX_STARS``, inclusive."""
    return stars.between(NOT_SEEN, MAX_STARS)


def is_seen(stars: Column) -> Column:
    """Check whether a valid rating or answer indicates that the user has seen the movie."""
    return stars > NOT_SEEN


def clip_to_scale(stars: Column) -> Column:
    """Clip a value to the range of the rating scale, preserving nulls."""
    clipped = least(greatest(stars, lit(MIN_STARS)), lit(MAX_STARS))
    return when(stars.isNotNull(), clipped)
