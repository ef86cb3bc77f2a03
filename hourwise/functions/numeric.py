"""Parsing of landed reading text into numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole decimal number: optional sign, digits, optional fraction, optional
# exponent. Thousands separators, words and a Unicode minus do not match.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"


def trimmed(text: Column) -> Column:
    """Text without surrounding white space."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def finite_or_null(x: Column) -> Column:
    """NaN and infinities become NULL, so `avg` and comparisons behave."""
    return F.when(is_finite(x), x)


def parse_reading(text: Column) -> Column:
    """The reading as a finite double, or NULL when the text is not a valid number."""
    t = trimmed(text)
    # Most texts are plain numbers, which need no trimming.
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double")).when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return finite_or_null(value)


def is_junk(text: Column) -> Column:
    """Non-NULL text that does not parse to a finite number."""
    return text.isNotNull() & parse_reading(text).isNull()
