"""Builders of small raw-trip rows for tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cabflow import schemas as S

LOAD_1 = dt.datetime(2016, 2, 1, 0, 0, 0)

# The base trip: 15 minutes, 3 miles, loaded at LOAD_1 (made-up values).
BASE = {
    "vendorid": "1",
    "tpep_pickup_datetime": dt.datetime(2016, 1, 4, 10, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2016, 1, 4, 10, 15, 0),
    "passenger_count": "2",
    "trip_distance": "3.00",
    "pickup_longitude": "-73.99",
    "pickup_latitude": "40.75",
    "ratecodeid": "1",
    "store_and_fwd_flag": "N",
    "dropoff_longitude": "-73.98",
    "dropoff_latitude": "40.76",
    "payment_type": "1",
    "fare_amount": "12.00",
    "extra": "0.50",
    "mta_tax": "0.50",
    "tip_amount": "2.00",
    "tolls_amount": "0.00",
    "improvement_surcharge": "0.30",
    "total_amount": "15.30",
    "created_timestamp": LOAD_1,
    "source_file": "landing/test/base.csv",
    "source_file_size": 100,
    "source_file_modified": dt.datetime(2016, 1, 31, 0, 0, 0),
}


def row(**changes) -> dict:
    r = dict(BASE)
    r.update(changes)
    return r


def raw_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in S.RAW_COLUMNS) for r in rows], S.RAW_SCHEMA)
