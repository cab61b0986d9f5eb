"""What counts as a missing value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that a CSV reader treats as a missing value (the pandas default NA tokens), compared exactly.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def is_text(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))


def is_fractional(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def is_numeric_type(dtype: T.DataType) -> bool:
    return is_integral(dtype) or is_fractional(dtype) or isinstance(dtype, T.DecimalType)


def is_date_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType))


def present(col: Column | str, dtype: T.DataType, tokens: bool = True) -> Column:
    """The value where it is present, NULL where it is missing.

    Missing is NULL, NaN for floating columns, and (with ``tokens``) text equal to one of the
    missing tokens.
    """
    c = F.col(col) if isinstance(col, str) else col
    if is_fractional(dtype):
        return F.when(~F.isnan(c), c)
    if tokens and is_text(dtype):
        return F.when(~c.isin(MISSING_TOKENS), c)
    return c


def nan_to_null(col: Column | str, dtype: T.DataType) -> Column:
    """NULL for NaN in floating columns; other values unchanged."""
    return present(col, dtype, tokens=False)


def is_missing(col: Column | str, dtype: T.DataType, tokens: bool = True) -> Column:
    return present(col, dtype, tokens).isNull()
