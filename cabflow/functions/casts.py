"""Strict casts from raw text.

ANSI casts raise on text that is not a number, so a single bad value fails
the run rather than turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int_rounded(c: str | Column) -> Column:
    """Integer from text; decimal text rounds half up ('1.0' -> 1, '2.5' -> 3)."""
    return _col(c).cast(T.DecimalType(38, 0)).cast(T.IntegerType())


def to_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Decimal from text, rounding extra digits half up."""
    return _col(c).cast(T.DecimalType(precision, scale))


def cast_to(c: str | Column, data_type: T.DataType) -> Column:
    """Cast a raw column to its typed form (integers go through a decimal)."""
    if isinstance(data_type, T.IntegerType):
        return to_int_rounded(c)
    return _col(c).cast(data_type)
