"""The trip rules called from SQL, against the staging build and rows worked out by hand."""

import datetime as dt
import math

from cabflow import schemas as S
from cabflow.operators import cleaning
from cabflow.operators.sql_rules import register_rules
from cabflow.plans.trip_reports import CLEAN_TRACKED_TRIPS
from cabflow.sources.tables import read_raw

STAGED_IN_SQL = """
SELECT default_vendor(vendor_id) AS vendor_id,
       repair_pickup(tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance) AS tpep_pickup_datetime,
       repair_dropoff(tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance) AS tpep_dropoff_datetime,
       repair_distance(trip_distance, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude) AS trip_distance,
       impute_passengers(passenger_count, 1.7) AS passenger_count
FROM {typed}
"""


def test_rules_give_the_values_of_the_staging_build(spark, sf01):
    assert "ends_before_start" in register_rules(spark)
    typed = cleaning.cast_trips(read_raw(spark, sf01))
    from_sql = spark.sql(STAGED_IN_SQL, typed=typed)
    repaired = cleaning.repair_trips(typed, 1.7).select(*from_sql.columns)
    assert from_sql.schema.simpleString() == repaired.schema.simpleString()
    assert from_sql.exceptAll(repaired).isEmpty() and repaired.exceptAll(from_sql).isEmpty()


def test_checks_by_name(spark):
    register_rules(spark)
    checks = "is_missing(null), is_missing(1), is_zero(0), is_zero(null), is_unknown_vendor(3), is_unknown_vendor(2), is_odd_passenger_count(9.5)"
    assert tuple(spark.sql(f"SELECT {checks}").first()) == (True, False, True, False, True, False, True)


def test_another_trip_table(spark):
    """Trips are made up for the test."""
    at = lambda minute: dt.datetime(2016, 1, 4, 10, minute)
    here, there, nan = (-73.99, 40.75), (-73.98, 40.76), float("nan")
    rows = [
        (1, at(0), at(30), 5.0, *here, *there),
        (2, None, at(30), 2.0, *here, *there),
        (3, at(30), None, nan, *here, *there),
        (4, at(0), at(10), 0.0, *here, *there),
        (5, at(0), at(10), 1.0, nan, 0.0, *there),
        (6, at(0), at(10), 1.0, -73.99, None, *there),
        (7, at(10), at(0), 0.2, *here, *there),
    ]
    names = ["trip_no", "pickup_datetime", "dropoff_datetime", "trip_distance", *S.COORDINATES]
    types = ["bigint", "timestamp_ntz", "timestamp_ntz", *["double"] * 5]
    register_rules(spark)
    trips = spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in zip(names, types)))
    found = {r.trip_no: tuple(r)[1:] for r in spark.sql(CLEAN_TRACKED_TRIPS, trips=trips).collect()}
    north, east = math.radians(0.01), math.radians(0.01)
    h = math.sin(north / 2) ** 2 + math.cos(math.radians(40.75)) * math.cos(math.radians(40.76)) * math.sin(east / 2) ** 2
    assert found == {
        1: (at(0), at(30), 5.0, 30, 10.0, True),
        2: (at(20), at(30), 2.0, 10, 12.0, True),
        3: (at(30), S.SENTINEL_TIME, -1.0, found[3][3], None, False),
        4: (at(0), at(10), round(12742 * math.asin(math.sqrt(h)), 6), 10, 8.37, True),
        6: (at(0), at(10), 1.0, 10, 6.0, False),
        7: (dt.datetime(2016, 1, 4, 9, 59), at(0), 0.2, 1, 12.0, True),
    }
