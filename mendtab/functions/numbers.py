"""Numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
# No thousands separators, decimal commas or units.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def is_integer_text(c: Column) -> Column:
    return c.rlike(INTEGER_PATTERN)


def is_decimal_text(c: Column) -> Column:
    return c.rlike(DECIMAL_PATTERN)


def text_to_long(c: Column) -> Column:
    return F.when(is_integer_text(c), c.try_cast("bigint"))


def text_to_double(c: Column) -> Column:
    return F.when(is_decimal_text(c), c.try_cast("double"))
