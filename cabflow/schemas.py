"""Column names, types and business constants shared by all operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# The 19 text columns of a landing CSV export, in the raw table's order.
RAW_CSV_COLUMNS = [
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "ratecodeid",
    "store_and_fwd_flag",
    "dropoff_longitude",
    "dropoff_latitude",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
]

RAW_TIME_COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "created_timestamp"]
SOURCE_COLUMNS = ["source_file", "source_file_size", "source_file_modified"]
RAW_COLUMNS = RAW_CSV_COLUMNS + ["created_timestamp"] + SOURCE_COLUMNS


def _raw_type(name: str) -> T.DataType:
    if name in RAW_TIME_COLUMNS or name == "source_file_modified":
        return T.TimestampNTZType()
    if name == "source_file_size":
        return T.LongType()
    return T.StringType()


RAW_SCHEMA = T.StructType([T.StructField(c, _raw_type(c), True) for c in RAW_COLUMNS])

MONEY = T.DecimalType(10, 2)
COORD = T.DecimalType(18, 15)
CLEAN_DISTANCE = T.DecimalType(14, 6)
CLEAN_PASSENGERS = T.DecimalType(11, 1)

# Typed trip columns in staging order: (name, raw source column, type after the cast).
TYPED_COLUMNS = [
    ("vendor_id", "vendorid", T.IntegerType()),
    ("tpep_pickup_datetime", "tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", "tpep_dropoff_datetime", T.TimestampNTZType()),
    ("trip_distance", "trip_distance", MONEY),
    ("passenger_count", "passenger_count", T.IntegerType()),
    ("pickup_longitude", "pickup_longitude", COORD),
    ("pickup_latitude", "pickup_latitude", COORD),
    ("dropoff_longitude", "dropoff_longitude", COORD),
    ("dropoff_latitude", "dropoff_latitude", COORD),
    ("ratecode_id", "ratecodeid", T.IntegerType()),
    ("store_and_fwd_flag", "store_and_fwd_flag", T.StringType()),
    ("payment_type", "payment_type", T.IntegerType()),
    ("fare_amount", "fare_amount", MONEY),
    ("extra", "extra", MONEY),
    ("mta_tax", "mta_tax", MONEY),
    ("tip_amount", "tip_amount", MONEY),
    ("tolls_amount", "tolls_amount", MONEY),
    ("improvement_surcharge", "improvement_surcharge", MONEY),
    ("total_amount", "total_amount", MONEY),
    ("created_timestamp", "created_timestamp", T.TimestampNTZType()),
]
TRIP_COLUMNS = [name for name, _, _ in TYPED_COLUMNS]

# Cleaned trips: repaired distances and estimated passenger counts need more places.
_CLEANED = {"trip_distance": CLEAN_DISTANCE, "passenger_count": CLEAN_PASSENGERS}
TRIP_SCHEMA = T.StructType([T.StructField(name, _CLEANED.get(name, kind)) for name, _, kind in TYPED_COLUMNS])

NATURAL_KEY = ["vendor_id", "tpep_pickup_datetime", "pickup_longitude", "pickup_latitude"]
COORDINATES = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
CHARGE_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge"]

LOAD_STAMP = "created_timestamp"

# Business constants of the cleaning rules.
DEFAULT_VENDOR = 1
ASSUMED_MPH = 12
SENTINEL_TIME = dt.datetime(1900, 1, 1, 0, 0, 0)
MISSING_DISTANCE = -1
EARTH_DIAMETER_KM = 12742.0
EARTH_DIAMETER_MI = 7917.5
NULL_TOKENS = ["", "\\N", "NULL", "null"]
ACCEPTED_VENDORS = [1, 2]
PASSENGER_RANGE = (0, 9)

# Display names of vendor and payment codes.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc."}
VENDOR_UNKNOWN = "Unknown"
PAYMENT_TYPE_NAMES = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute", 5: "Unknown"}
PAYMENT_OTHER = "Other"

# Table names of the star schema and its sources.
RAW_TABLE = "taxi_trips_raw"
STAGING_TABLE = "stg_taxi_trips_consistent"
CORE_TABLE = "taxi_trips_consistent"
DIM_DATE = "dim_date"
DIM_LOCATION = "dim_location"
DIM_PAYMENT_TYPE = "dim_payment_type"
DIM_VENDOR = "dim_vendor"
FACT_TRIPS = "fact_taxi_trips"
GROWTH_VIEW = "trip_volume_growth_analysis"
