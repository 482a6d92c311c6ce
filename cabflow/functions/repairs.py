"""Repair rules for trip records.

Every rule reads the *unrepaired* typed values, so the rules can be applied
side by side in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import schemas as S


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def default_vendor(vendor: str | Column, default: int = S.DEFAULT_VENDOR) -> Column:
    """A missing vendor code becomes the default; zero and unknown codes stay."""
    return F.coalesce(_col(vendor), F.lit(default))


def travel_minutes(distance: str | Column, mph: int = S.ASSUMED_MPH) -> Column:
    """Whole minutes to cover ``distance`` at ``mph``: distance x 60 / mph, rounded half up."""
    d = _col(distance).cast(T.DecimalType(20, 6))
    return F.round(d * F.lit(60) / F.lit(mph), 0).cast(T.IntegerType())


def _minutes(n: Column) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), n)


def repair_pickup(
    pickup: str | Column,
    dropoff: str | Column,
    distance: str | Column,
    mph: int = S.ASSUMED_MPH,
    sentinel=S.SENTINEL_TIME,
) -> Column:
    """Missing or impossible pickup: back-calculate from dropoff, else the sentinel."""
    p, d, x = _col(pickup), _col(dropoff), _col(distance)
    estimate = d - _minutes(travel_minutes(x, mph))
    return (
        F.when((p.isNull() | (p > d)) & d.isNotNull() & x.isNotNull(), estimate)
        .when(p.isNull(), F.lit(sentinel).cast(T.TimestampNTZType()))
        .otherwise(p)
    )


def repair_dropoff(
    pickup: str | Column,
    dropoff: str | Column,
    distance: str | Column,
    mph: int = S.ASSUMED_MPH,
    sentinel=S.SENTINEL_TIME,
) -> Column:
    """Missing dropoff: estimate from pickup, else the sentinel. Early dropoffs stay."""
    p, d, x = _col(pickup), _col(dropoff), _col(distance)
    estimate = p + _minutes(travel_minutes(x, mph))
    return (
        F.when(d.isNull() & p.isNotNull() & x.isNotNull(), estimate)
        .when(d.isNull(), F.lit(sentinel).cast(T.TimestampNTZType()))
        .otherwise(d)
    )


def haversine(
    lat1: str | Column,
    lon1: str | Column,
    lat2: str | Column,
    lon2: str | Column,
    diameter: float = S.EARTH_DIAMETER_KM,
) -> Column:
    """Great-circle distance: diameter x asin(sqrt(h)), h clamped to [0, 1]."""
    a1, o1, a2, o2 = (F.radians(_col(c).cast(T.DoubleType())) for c in (lat1, lon1, lat2, lon2))
    h = (F.lit(1.0) - F.cos(a2 - a1)) / 2 + F.cos(a1) * F.cos(a2) * (F.lit(1.0) - F.cos(o2 - o1)) / 2
    # Rounding can leave [0, 1] by a hair; a NULL coordinate stays NULL.
    h = F.when(h < 0, F.lit(0.0)).when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(diameter) * F.asin(F.sqrt(h))


def distance_estimable(
    distance: str | Column,
    pickup_lon: str | Column,
    pickup_lat: str | Column,
    dropoff_lon: str | Column,
    dropoff_lat: str | Column,
) -> Column:
    """Zero distance between two known, non-zero points that differ in both
    latitude and longitude: the case the great-circle estimate replaces."""
    x = _col(distance)
    lo1, la1, lo2, la2 = (_col(c) for c in (pickup_lon, pickup_lat, dropoff_lon, dropoff_lat))
    zero = F.lit(0)
    return (
        (x == zero)
        & (la1 != la2)
        & (lo1 != lo2)
        & (la1 != zero)
        & (la2 != zero)
        & (lo1 != zero)
        & (lo2 != zero)
    )


def repair_distance(
    distance: str | Column,
    pickup_lon: str | Column,
    pickup_lat: str | Column,
    dropoff_lon: str | Column,
    dropoff_lat: str | Column,
    diameter: float = S.EARTH_DIAMETER_KM,
) -> Column:
    """Zero distance between two distinct, known points becomes the great-circle
    distance (6 decimals); a missing distance becomes -1; anything else stays.

    With the default diameter the estimate is in kilometres, as the cleaning
    rules have always produced it; pass ``EARTH_DIAMETER_MI`` for miles.
    """
    x = _col(distance)
    lo1, la1, lo2, la2 = (_col(c) for c in (pickup_lon, pickup_lat, dropoff_lon, dropoff_lat))
    estimable = distance_estimable(x, lo1, la1, lo2, la2)
    estimate = F.round(haversine(la1, lo1, la2, lo2, diameter), 6)
    return (
        F.when(estimable, estimate.cast(S.CLEAN_DISTANCE))
        .when(x.isNull(), F.lit(S.MISSING_DISTANCE).cast(S.CLEAN_DISTANCE))
        .otherwise(x.cast(S.CLEAN_DISTANCE))
    )
