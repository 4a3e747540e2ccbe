"""Measure parsing and rounding.

Samples carry their measures as text. A text is a number when, after
trimming white space, it is an optional sign, digits with an optional
fraction (or a point and digits), and an optional exponent. Anything else
(words, ``nan``, ``inf``, comma decimals, inner spaces) is not a number,
and neither is a value that overflows to infinity. The parse stays inside
Spark's generated code: a regular expression guards ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decimal number with optional white space (space, tab, line feed, vertical
# tab, form feed, carriage return) around it: sign, digits with optional
# fraction or a bare fraction, optional exponent. Anchored on the whole text.
NUMBER_PATTERN = (
    r"\A[ \t\n\x0B\f\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*\z"
)

_INF = float("inf")


def parse_number(text: Column) -> Column:
    """Text to a finite double, or NULL when the text is not a number.

    The pattern decides what is a number; Spark's cast (which trims white
    space) gives the nearest double; overflow to infinity gives NULL.
    """
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(_INF)), value)


def measure_value(column: Column, data_type) -> Column:
    """A measure as a finite double whether it arrives as text or as a number."""
    if isinstance(data_type, T.StringType):
        return parse_number(column)
    value = column.cast("double")
    return F.when(F.abs(value) < F.lit(_INF), value)


def to_float32(value: Column) -> Column:
    """Double to the nearest 32-bit float; NULL beyond the float range."""
    narrowed = value.cast("float")
    return F.when(F.abs(narrowed) < F.lit(_INF).cast("float"), narrowed)


def round_half_up(value: Column, places: int = 2) -> Column:
    """Round half up (away from zero) to ``places`` decimals.

    On a double Spark rounds the shortest decimal text that reads back as
    the value, so 5534.735 becomes 5534.74. On a float it rounds the exact
    value and returns a float.
    """
    return F.round(value, places)
