"""Trip measures and report arithmetic, in exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_duration_minutes(pickup: str | Column, dropoff: str | Column) -> Column:
    """Minute boundaries crossed from pickup to dropoff (10:00:50 -> 10:01:10 is 1).

    Both ends are truncated to the minute before the difference is taken, so
    the result can be zero or negative.
    """
    p = F.date_trunc("minute", _col(pickup))
    d = F.date_trunc("minute", _col(dropoff))
    return F.timestamp_diff("MINUTE", p, d).cast(T.LongType())


def trip_speed(distance: str | Column, minutes: str | Column) -> Column:
    """distance x 60 / minutes, rounded half up to 2 decimals; NULL unless minutes > 0."""
    x = _col(distance)
    m = _col(minutes)
    exact = (x * F.lit(60)) / m.cast(T.DecimalType(20, 0))
    return F.when(m > 0, F.round(exact, 2).cast(T.DecimalType(18, 2)))


def growth_rate(current: str | Column, previous: str | Column) -> Column:
    """Percent change to 2 decimals (half up); NULL when previous is NULL or 0."""
    cur = _col(current).cast(T.DecimalType(20, 0))
    prev = _col(previous).cast(T.DecimalType(20, 0))
    exact = ((cur - prev) * F.lit(100)) / prev
    return F.when(prev != 0, F.round(exact, 2).cast(T.DecimalType(18, 2)))
