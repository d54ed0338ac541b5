"""Patterns and expressions for parsing the fields of input files."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, nullif, replace, when

# Eighteen digits always fit in a 64-bit integer. Whitespace is not trimmed.
INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"
DECIMAL_PATTERN = rf"{INTEGER_PATTERN}(?:\.[0-9]+)?"

# A quoted field with inner quotes doubled, or an unquoted field without commas or quotes. The
# possessive quantifiers keep matching linear in the field length and avoid a JVM stack overflow.
CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire ``text`` matches ``pattern``."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def integer_or_null(text: Column) -> Column:
    """Parse ``text`` as an integer, returning null if it is malformed."""
    return when(is_full_match(text, INTEGER_PATTERN), text.try_cast("long"))


def unquote(field: Column) -> Column:
    """Unquote and unescape a field matching ``CSV_FIELD_PATTERN``, returning null if empty."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unescaped).otherwise(field), lit(""))
