"""Calendar attributes of a date: keys, ISO week and week bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pickup_date(ts: str | Column) -> Column:
    return _col(ts).cast(T.DateType())


def date_key(d: str | Column) -> Column:
    """yyyymmdd as an integer, from the calendar year."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast(T.IntegerType())


def iso_year(d: str | Column) -> Column:
    """ISO week-based year: 2016-01-01 belongs to 2015."""
    return F.extract(F.lit("YEAROFWEEK"), _col(d)).cast(T.IntegerType())


def iso_week(d: str | Column) -> Column:
    """ISO week number, 1 to 53."""
    return F.weekofyear(_col(d)).cast(T.IntegerType())


def iso_day_of_week(d: str | Column) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return (F.weekday(_col(d)) + 1).cast(T.IntegerType())


def week_start(d: str | Column) -> Column:
    """Monday of the ISO week."""
    d = _col(d)
    return F.date_sub(d, F.weekday(d))


def week_end(d: str | Column) -> Column:
    """Sunday of the ISO week."""
    d = _col(d)
    return F.date_add(d, F.lit(6) - F.weekday(d))
