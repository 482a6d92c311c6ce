"""Typing, repair, filtering and deduplication of raw trip rows.

The staging build is: cast -> repair (all rules read unrepaired values, in
one projection) -> drop rows without a pickup or dropoff point -> keep the
latest version of each trip by natural key.

Expressions that don't depend on the data are built once and used again, since a
stream cleans many small loads and building them takes longer than a small load does.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow import schemas as S
from cabflow.functions.casts import cast_to
from cabflow.functions.repairs import default_vendor, repair_distance, repair_dropoff, repair_pickup
from cabflow.operators.common import latest_per_key, scalar


@functools.cache
def typed_columns() -> tuple[Column, ...]:
    return tuple(cast_to(F.col(src), t).alias(name) for name, src, t in S.TYPED_COLUMNS)


def cast_trips(raw: DataFrame) -> DataFrame:
    """Type the raw text columns strictly, renaming ``vendorid`` and ``ratecodeid``.

    Integers accept decimal text and round it half up; money and distance
    become decimal(10,2), coordinates decimal(18,15). Text that is not a
    number fails the job.
    """
    return raw.select(*typed_columns())


def stamped(raw: DataFrame) -> DataFrame:
    """Rows that carry a load stamp."""
    return raw.filter(F.col(S.LOAD_STAMP).isNotNull())


def mean_passengers(column: str = "passenger_count") -> Column:
    """Aggregate: mean of values > 0, half up to 1 decimal (NULL if none).

    Computed as an exact decimal sum over a count, so the rounding never
    sees a binary floating-point value.
    """
    c = F.col(column).cast(S.CLEAN_PASSENGERS)
    positive = F.when(c > 0, c)
    return F.round(F.sum(positive) / F.count(positive), 1).cast(S.CLEAN_PASSENGERS)


def positive_mean(df: DataFrame, column: str = "passenger_count") -> DataFrame:
    """One row, ``mean_passengers``: the mean of positive values."""
    return df.agg(mean_passengers(column).alias("mean_passengers"))


def passenger_mean(history: DataFrame | None, incoming: DataFrame, column: str = "passenger_count"):
    """The imputation mean: from the history when it has a positive count,
    otherwise from the incoming typed rows."""
    if history is not None:
        value = scalar(positive_mean(history, column))
        if value is not None:
            return value
    return scalar(positive_mean(incoming, column))


def impute_passengers(c: str | Column, mean) -> Column:
    """Zero passengers become ``mean``; NULL and other counts stay."""
    c = F.col(c) if isinstance(c, str) else c
    m = F.lit(mean).cast(S.CLEAN_PASSENGERS)
    return F.when(c == 0, m).otherwise(c.cast(S.CLEAN_PASSENGERS))


@functools.cache
def repaired_columns(mph: int, diameter: float) -> dict[str, Column]:
    """All trip columns after the vendor, time and distance rules, by name."""
    p, d, x = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"), F.col("trip_distance")
    repaired = {
        "vendor_id": default_vendor("vendor_id"),
        "tpep_pickup_datetime": repair_pickup(p, d, x, mph),
        "tpep_dropoff_datetime": repair_dropoff(p, d, x, mph),
        "trip_distance": repair_distance(
            x, "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude", diameter
        ),
    }
    return {c: repaired.get(c, F.col(c)).alias(c) for c in S.TRIP_COLUMNS}


def repair_trips(
    typed: DataFrame,
    mean_passengers,
    mph: int = S.ASSUMED_MPH,
    diameter: float = S.EARTH_DIAMETER_KM,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Apply the vendor, time, distance and passenger rules side by side.

    ``keep`` names extra columns carried through unchanged.
    """
    passengers = impute_passengers("passenger_count", mean_passengers).alias("passenger_count")
    columns = repaired_columns(mph, diameter) | {"passenger_count": passengers}
    return typed.select(*columns.values(), *keep)


def missing_point(lon: str, lat: str) -> Column:
    """Longitude and latitude are both NULL or 0."""
    zero = F.lit(0).cast(S.COORD)
    return (F.coalesce(F.col(lon), zero) == zero) & (F.coalesce(F.col(lat), zero) == zero)


@functools.cache
def missing_pickup_point() -> Column:
    return missing_point("pickup_longitude", "pickup_latitude")


@functools.cache
def missing_dropoff_point() -> Column:
    return missing_point("dropoff_longitude", "dropoff_latitude")


def drop_missing_pickup(trips: DataFrame) -> DataFrame:
    """Drop trips whose pickup longitude and latitude are both NULL or 0."""
    return trips.filter(~missing_pickup_point())


def drop_missing_dropoff(trips: DataFrame) -> DataFrame:
    """Drop trips whose dropoff longitude and latitude are both NULL or 0."""
    return trips.filter(~missing_dropoff_point())


def empty_trip() -> Column:
    """Vendor, both times and the pickup point all missing (or zero)."""
    zero = F.lit(0)
    return (
        (F.coalesce(F.col("vendor_id"), zero) == zero)
        & F.col("tpep_pickup_datetime").isNull()
        & F.col("tpep_dropoff_datetime").isNull()
        & missing_pickup_point()
    )


def drop_empty_trips(trips: DataFrame) -> DataFrame:
    """Drop trips with no vendor, no times and no pickup point."""
    return trips.filter(~empty_trip())


@functools.cache
def version_order() -> tuple[Column, ...]:
    """Which version of a trip wins: latest stamp, highest total, then the other
    columns ascending with NULLs last, so the choice never depends on row order."""
    rest = [c for c in S.TRIP_COLUMNS if c not in S.NATURAL_KEY and c not in (S.LOAD_STAMP, "total_amount")]
    return (
        F.col(S.LOAD_STAMP).desc_nulls_last(),
        F.col("total_amount").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in rest],
    )


def dedupe_latest(trips: DataFrame) -> DataFrame:
    """One row per natural key (NULLs equal): the winning version."""
    return latest_per_key(trips, S.NATURAL_KEY, version_order())


def clean_trips(
    typed: DataFrame,
    mean_passengers,
    mph: int = S.ASSUMED_MPH,
    diameter: float = S.EARTH_DIAMETER_KM,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Repair, filter and deduplicate typed trips."""
    repaired = repair_trips(typed, mean_passengers, mph, diameter, keep)
    # The empty-trip rule is not applied here: once the time repairs have run
    # neither time is NULL, so it cannot fire, and the pickup-point rule
    # already removes every row it would.
    kept = drop_missing_dropoff(drop_missing_pickup(repaired))
    return dedupe_latest(kept)


def build_staging(raw: DataFrame, history: DataFrame | None = None, **rules) -> DataFrame:
    """Staging trips from the stamped raw rows.

    ``history`` is the existing staging table; its positive passenger counts
    give the imputation mean. Without history the mean comes from the
    incoming typed rows before any filter.
    """
    typed = cast_trips(stamped(raw))
    mean = passenger_mean(history, typed)
    return clean_trips(typed, mean, **rules)
