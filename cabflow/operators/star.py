"""Star schema builders: four dimensions and the trip fact.

Each builder derives its rows from cleaned trips (staging or core). Keys are
computed from trip columns, so the fact never joins a dimension to get them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import schemas as S
from cabflow.functions.calendar import date_key, iso_week, iso_year, pickup_date, week_end, week_start
from cabflow.functions.keys import location_key, trip_key
from cabflow.functions.measures import trip_duration_minutes, trip_speed
from cabflow.functions.names import payment_type_name, vendor_name

DIM_KEYS = {
    S.DIM_DATE: "date_id",
    S.DIM_LOCATION: "location_id",
    S.DIM_PAYMENT_TYPE: "payment_type_id",
    S.DIM_VENDOR: "vendor_id",
}


def calendar_columns(date_col: str = "date") -> list:
    """Calendar attributes of a date column, in dimension order after ``date``."""
    d = F.col(date_col)
    return [
        iso_year(d).alias("year"),
        F.month(d).cast(T.IntegerType()).alias("month"),
        iso_week(d).alias("week"),
        F.dayofmonth(d).cast(T.IntegerType()).alias("day"),
        week_start(d).alias("week_start_date"),
        week_end(d).alias("week_end_date"),
    ]


def dim_date(trips: DataFrame) -> DataFrame:
    """One row per pickup date seen, sentinel dates included, with ISO week
    attributes and the latest load stamp among that date's trips."""
    per_day = trips.groupBy(pickup_date("tpep_pickup_datetime").alias("date")).agg(
        F.max(S.LOAD_STAMP).alias("updated_ts")
    )
    return per_day.select(
        date_key("date").alias("date_id"),
        F.col("date"),
        *calendar_columns("date"),
        F.col("updated_ts"),
    )


def dim_location(trips: DataFrame) -> DataFrame:
    """One row per route (hash of the four coordinates; NULL is one value).

    Trips are reduced to one row per distinct coordinate set with its latest stamp (a
    partial aggregate, so a hot route costs one row per map task). All sets that lack a
    coordinate share the NULL id and form one group: the latest wins, ties by
    coordinates ascending with NULLs last.
    """
    complete = F.lit(True)
    for c in S.COORDINATES:
        complete = complete & F.col(c).isNotNull()
    latest_first = F.struct(
        F.col(S.LOAD_STAMP).isNull().alias("unstamped"),
        (-F.unix_micros(F.col(S.LOAD_STAMP).cast("timestamp"))).alias("age"),
        *[field for c in S.COORDINATES for field in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))],
    )
    routes = trips.groupBy(*[F.when(complete, F.col(c)).alias(f"route_{c}") for c in S.COORDINATES]).agg(
        F.max(S.LOAD_STAMP).alias("updated_ts"), F.min(F.when(~complete, latest_first)).alias("partial")
    )
    best = routes.select(*[F.coalesce(f"route_{c}", f"partial.{c}").alias(c) for c in S.COORDINATES], "updated_ts")
    return best.select(location_key().alias("location_id"), *S.COORDINATES, "updated_ts")


def dim_payment_type(trips: DataFrame) -> DataFrame:
    """Payment codes seen (NULL is one code), named, with their latest stamp."""
    return (
        trips.groupBy(F.col("payment_type").alias("payment_type_id"))
        .agg(F.max(S.LOAD_STAMP).alias("updated_ts"))
        .select("payment_type_id", payment_type_name("payment_type_id").alias("payment_type_name"), "updated_ts")
    )


def dim_vendor(trips: DataFrame) -> DataFrame:
    """Vendor codes seen, named, with their latest stamp."""
    return (
        trips.groupBy("vendor_id")
        .agg(F.max(S.LOAD_STAMP).alias("updated_ts"))
        .select("vendor_id", vendor_name("vendor_id").alias("vendor_name"), "updated_ts")
    )


FACT_COLUMNS = [
    "trip_id",
    "vendor_id",
    "payment_type_id",
    "date_id",
    "location_id",
    "passenger_count",
    "trip_distance",
    "ratecode_id",
    "store_and_fwd_flag",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "trip_duration_minutes",
    "trip_speed_mph",
    "updated_ts",
]


def fact_trips(trips: DataFrame) -> DataFrame:
    """One fact row per trip: hashed keys, date key, measures, duration and speed.

    A narrow projection of the trips; it shuffles nothing.
    """
    with_duration = trips.withColumn(
        "trip_duration_minutes", trip_duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    )
    return with_duration.select(
        trip_key().alias("trip_id"),
        F.col("vendor_id"),
        F.col("payment_type").alias("payment_type_id"),
        date_key(pickup_date("tpep_pickup_datetime")).alias("date_id"),
        location_key().alias("location_id"),
        "passenger_count",
        "trip_distance",
        "ratecode_id",
        "store_and_fwd_flag",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "total_amount",
        "trip_duration_minutes",
        trip_speed("trip_distance", "trip_duration_minutes").alias("trip_speed_mph"),
        F.col(S.LOAD_STAMP).alias("updated_ts"),
    )
