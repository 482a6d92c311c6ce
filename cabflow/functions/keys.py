"""Hashed surrogate keys.

A key is the lower-case hex MD5 of its parts joined by '|'. Timestamps print
as 'yyyy-MM-dd HH:mm:ss.SSS' and coordinates with exactly 15 decimals, so the
same trip hashes to the same key wherever it is computed. A NULL part makes
the whole key NULL (``concat`` propagates NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import schemas as S

KEY_SEPARATOR = "|"
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSS"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_text(c: Column, data_type: T.DataType | None = None) -> Column:
    """Canonical text of one key part."""
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(c, TIMESTAMP_TEXT)
    if isinstance(data_type, T.DecimalType):
        return c.cast(T.DecimalType(data_type.precision, data_type.scale)).cast(T.StringType())
    return c.cast(T.StringType())


def surrogate_key(*parts: Column) -> Column:
    """MD5 of the parts' text joined by '|'; NULL if any part is NULL."""
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(KEY_SEPARATOR))
        pieces.append(p)
    return F.md5(F.concat(*pieces))


def trip_key(
    vendor: str | Column = "vendor_id",
    pickup: str | Column = "tpep_pickup_datetime",
    lon: str | Column = "pickup_longitude",
    lat: str | Column = "pickup_latitude",
) -> Column:
    """``trip_id``: hash of the natural key."""
    return surrogate_key(
        key_text(_col(vendor)),
        key_text(_col(pickup), T.TimestampNTZType()),
        key_text(_col(lon), S.COORD),
        key_text(_col(lat), S.COORD),
    )


def location_key(
    pickup_lon: str | Column = "pickup_longitude",
    pickup_lat: str | Column = "pickup_latitude",
    dropoff_lon: str | Column = "dropoff_longitude",
    dropoff_lat: str | Column = "dropoff_latitude",
) -> Column:
    """``location_id``: hash of the route's four coordinates."""
    return surrogate_key(*(key_text(_col(c), S.COORD) for c in (pickup_lon, pickup_lat, dropoff_lon, dropoff_lat)))
