"""Jobs over the raw trips table: typing, single repair rules and raw profiles.

Each takes ``(spark, data_dir)`` and reads ``taxi_trips_raw`` from that folder.
Parameters with defaults (load time, mark) are keyword arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import schemas as S
from cabflow.functions.calendar import date_key, iso_week, iso_year, pickup_date, week_end, week_start
from cabflow.functions.casts import to_int_rounded
from cabflow.functions.names import payment_type_name, vendor_name
from cabflow.functions.repairs import default_vendor, haversine, repair_distance, repair_dropoff, repair_pickup
from cabflow.operators import cleaning, incremental
from cabflow.session import configure
from cabflow.sources import landing
from cabflow.sources.tables import read_raw

DEFAULT_NOW = dt.datetime(2016, 3, 6, 0, 0, 0)
DEFAULT_MARK = dt.datetime(2016, 2, 1, 0, 0, 0)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_raw(spark, data_dir)


def cast_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row typed strictly, with the two id columns renamed."""
    return cleaning.cast_trips(_raw(spark, data_dir))


def raw_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows of the raw table, repeated and unstamped rows included."""
    return _raw(spark, data_dir).agg(F.count(F.lit(1)).alias("row_count"))


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest load stamp in the raw table (NULL when nothing is stamped)."""
    return _raw(spark, data_dir).agg(F.max(S.LOAD_STAMP).alias("mark"))


def rows_after_mark(spark: SparkSession, data_dir: str, mark=DEFAULT_MARK) -> DataFrame:
    """Raw rows stamped strictly after ``mark`` (every stamped row when None)."""
    return incremental.rows_after_mark(_raw(spark, data_dir), mark)


def stamp_load_time(spark: SparkSession, data_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Raw rows with unstamped ones given the load time ``now``."""
    return landing.stamp_load_time(_raw(spark, data_dir), now)


def normalize_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with the CSV null tokens in text columns turned into NULL."""
    return landing.normalize_null_tokens(_raw(spark, data_dir))


def default_vendor_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed vendor code of each raw row and the code after the default rule."""
    code = to_int_rounded("vendorid")
    return _raw(spark, data_dir).select(
        "source_file", code.alias("vendor_code"), default_vendor(code).alias("vendor_id")
    )


def repair_pickup_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup time of each raw row before and after the pickup repair rule."""
    x = F.col("trip_distance").cast(S.MONEY)
    p, d = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return _raw(spark, data_dir).select(p, d, x.alias("trip_distance"), repair_pickup(p, d, x).alias("repaired_pickup"))


def repair_dropoff_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropoff time of each raw row before and after the dropoff repair rule."""
    x = F.col("trip_distance").cast(S.MONEY)
    p, d = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return _raw(spark, data_dir).select(p, d, x.alias("trip_distance"), repair_dropoff(p, d, x).alias("repaired_dropoff"))


def _distance_repair(spark: SparkSession, data_dir: str, diameter: float) -> DataFrame:
    typed = _raw(spark, data_dir).select(
        F.col("trip_distance").cast(S.MONEY).alias("trip_distance"),
        *[F.col(c).cast(S.COORD).alias(c) for c in S.COORDINATES],
    )
    return typed.withColumn(
        "repaired_distance",
        repair_distance("trip_distance", *S.COORDINATES, diameter=diameter),
    )


def repair_trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each raw row before and after the distance rule (kilometre estimate)."""
    return _distance_repair(spark, data_dir, S.EARTH_DIAMETER_KM)


def repair_distance_in_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distance rule with the great-circle estimate in miles."""
    return _distance_repair(spark, data_dir, S.EARTH_DIAMETER_MI)


def haversine_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance in kilometres between each raw trip's two points."""
    typed = _raw(spark, data_dir).select(*[F.col(c).cast(S.COORD).alias(c) for c in S.COORDINATES])
    return typed.withColumn(
        "distance_km",
        haversine("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"),
    )


def mean_positive_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of positive passenger counts over all raw rows, half up to 1 decimal."""
    counts = _raw(spark, data_dir).select(to_int_rounded("passenger_count").alias("passenger_count"))
    return cleaning.positive_mean(counts)


def impute_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's count and the count after zero counts take the mean."""
    counts = _raw(spark, data_dir).select(to_int_rounded("passenger_count").alias("passenger_count"))
    mean = cleaning.passenger_mean(None, counts)
    return counts.select("passenger_count", cleaning.impute_passengers("passenger_count", mean).alias("imputed_passenger_count"))


def drop_empty_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows without those lacking vendor, both times and pickup point."""
    return cleaning.drop_empty_trips(cleaning.cast_trips(_raw(spark, data_dir)))


def drop_missing_pickup_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows without those whose pickup point is missing or zero."""
    return cleaning.drop_missing_pickup(cleaning.cast_trips(_raw(spark, data_dir)))


def drop_missing_dropoff_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows without those whose dropoff point is missing or zero."""
    return cleaning.drop_missing_dropoff(cleaning.cast_trips(_raw(spark, data_dir)))


def dedupe_latest_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning typed version of each trip among stamped raw rows."""
    return cleaning.dedupe_latest(cleaning.cast_trips(cleaning.stamped(_raw(spark, data_dir))))


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar keys and ISO week attributes of every raw pickup date."""
    dates = (
        _raw(spark, data_dir)
        .filter(F.col("tpep_pickup_datetime").isNotNull())
        .select(pickup_date("tpep_pickup_datetime").alias("date"))
        .distinct()
    )
    return dates.select(
        "date",
        date_key("date").alias("date_id"),
        iso_year("date").alias("iso_year"),
        F.month("date").cast(T.IntegerType()).alias("month"),
        F.dayofmonth("date").cast(T.IntegerType()).alias("day"),
        iso_week("date").alias("iso_week"),
        week_start("date").alias("week_start_date"),
        week_end("date").alias("week_end_date"),
    )


def payment_type_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment code in raw, named, with its row count."""
    return (
        _raw(spark, data_dir)
        .groupBy(to_int_rounded("payment_type").alias("payment_type_id"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select("payment_type_id", payment_type_name("payment_type_id").alias("payment_type_name"), "trips")
    )


def vendor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vendor code in raw (missing as vendor 1), named, with its row count."""
    return (
        _raw(spark, data_dir)
        .groupBy(default_vendor(to_int_rounded("vendorid")).alias("vendor_id"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select("vendor_id", vendor_name("vendor_id").alias("vendor_name"), "trips")
    )


def check_unique_trip_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys held by more than one stamped, typed raw row."""
    typed = cleaning.cast_trips(cleaning.stamped(_raw(spark, data_dir)))
    return typed.groupBy(*S.NATURAL_KEY).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def repeated_rows(rows: DataFrame) -> DataFrame:
    """Rows that occur more than once, with their number of ``copies``.

    Hashes are counted first, so tasks hold whole rows only where a hash repeats.
    """
    hashed = rows.withColumn("row_hash", F.xxhash64(*rows.columns))
    again = hashed.groupBy("row_hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("row_hash")
    candidates = hashed.join(again, "row_hash", "left_semi")
    return candidates.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")


def exact_duplicate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows repeated in every column (NULL equal to NULL) and how often."""
    return repeated_rows(_raw(spark, data_dir)).select(
        "source_file", "vendorid", "tpep_pickup_datetime", "pickup_longitude", "pickup_latitude", S.LOAD_STAMP, "copies"
    )
