"""Repair, filter and dedupe rules on single made-up trips."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException, NumberFormatException
from pyspark.sql import functions as F

from cabflow.operators import cleaning, star
from tests.rows import LOAD_1, raw_df, row

T = dt.datetime
SENTINEL = T(1900, 1, 1)


def staged_one(spark, **changes):
    rows = cleaning.build_staging(raw_df(spark, row(**changes))).collect()
    assert len(rows) <= 1
    return rows[0] if rows else None


def fact_one(spark, **changes):
    trips = cleaning.build_staging(raw_df(spark, row(**changes)))
    rows = star.fact_trips(trips).collect()
    return rows[0] if rows else None


def test_base_row_keys_duration_speed(spark):
    f = fact_one(spark)
    assert f.trip_duration_minutes == 15
    assert f.trip_speed_mph == Decimal("12.00")
    assert f.date_id == 20160104
    assert f.trip_id == "ce90b4a4e7363a27001946ee99cc1725"
    assert f.location_id == "d88412db4da26159755c9379315707eb"


def test_missing_vendor_becomes_one(spark):
    assert staged_one(spark, vendorid=None).vendor_id == 1


def test_unknown_vendor_and_payment_are_kept_and_named(spark):
    trips = cleaning.build_staging(raw_df(spark, row(vendorid="3", payment_type="6")))
    assert star.dim_vendor(trips).first().vendor_name == "Unknown"
    assert star.dim_payment_type(trips).first().payment_type_name == "Other"


@pytest.mark.parametrize("pickup", [None, T(2016, 1, 4, 10, 30)])
def test_pickup_back_calculated(spark, pickup):
    assert staged_one(spark, tpep_pickup_datetime=pickup).tpep_pickup_datetime == T(2016, 1, 4, 10, 0)


def test_late_pickup_without_distance_stays(spark):
    s = staged_one(spark, tpep_pickup_datetime=T(2016, 1, 4, 10, 30), trip_distance=None)
    assert s.tpep_pickup_datetime == T(2016, 1, 4, 10, 30)
    assert s.trip_distance == Decimal("-1")
    f = fact_one(spark, tpep_pickup_datetime=T(2016, 1, 4, 10, 30), trip_distance=None)
    assert f.trip_duration_minutes == -15
    assert f.trip_speed_mph is None


def test_missing_pickup_and_distance_gives_sentinel(spark):
    f = fact_one(spark, tpep_pickup_datetime=None, trip_distance=None)
    assert f.trip_duration_minutes == 61_014_855
    assert f.trip_speed_mph == Decimal("0.00")


def test_dropoff_estimated(spark):
    assert staged_one(spark, tpep_dropoff_datetime=None).tpep_dropoff_datetime == T(2016, 1, 4, 10, 15)


def test_dropoff_estimate_rounds_half_up(spark):
    s = staged_one(spark, tpep_dropoff_datetime=None, trip_distance="0.55")
    assert s.tpep_dropoff_datetime == T(2016, 1, 4, 10, 3)
    f = fact_one(spark, tpep_dropoff_datetime=None, trip_distance="0.55")
    assert f.trip_speed_mph == Decimal("11.00")


def test_missing_dropoff_and_distance_gives_sentinel(spark):
    s = staged_one(spark, tpep_dropoff_datetime=None, trip_distance=None)
    assert s.tpep_dropoff_datetime == SENTINEL
    assert fact_one(spark, tpep_dropoff_datetime=None, trip_distance=None).trip_speed_mph is None


def test_both_times_missing(spark):
    f = fact_one(spark, tpep_pickup_datetime=None, tpep_dropoff_datetime=None)
    assert f.date_id == 19000101
    assert f.trip_duration_minutes == 0
    assert f.trip_speed_mph is None


def test_minute_boundaries(spark):
    f = fact_one(spark, tpep_pickup_datetime=T(2016, 1, 4, 10, 0, 50), tpep_dropoff_datetime=T(2016, 1, 4, 10, 1, 10))
    assert f.trip_duration_minutes == 1
    assert f.trip_speed_mph == Decimal("180.00")


def test_zero_distance_estimated_in_km_and_miles(spark):
    assert staged_one(spark, trip_distance="0").trip_distance == Decimal("1.394962")
    assert fact_one(spark, trip_distance="0").trip_speed_mph == Decimal("5.58")
    from cabflow.schemas import EARTH_DIAMETER_MI

    typed = cleaning.cast_trips(raw_df(spark, row(trip_distance="0")))
    miles = cleaning.clean_trips(typed, None, diameter=EARTH_DIAMETER_MI).first()
    # 7917.5 x asin(sqrt(h)) for the same points
    assert miles.trip_distance == Decimal("0.866788")


def test_zero_distance_same_latitude_stays_zero(spark):
    assert staged_one(spark, trip_distance="0", dropoff_latitude="40.75").trip_distance == Decimal("0")


def test_zero_distance_with_missing_dropoff_time(spark):
    s = staged_one(spark, trip_distance="0", tpep_dropoff_datetime=None)
    assert s.tpep_dropoff_datetime == s.tpep_pickup_datetime
    assert s.trip_distance == Decimal("1.394962")


def test_missing_distance(spark):
    assert staged_one(spark, trip_distance=None).trip_distance == Decimal("-1")
    assert fact_one(spark, trip_distance=None).trip_speed_mph == Decimal("-4.00")


def test_bad_numeric_text_fails_the_run(spark):
    with pytest.raises(NumberFormatException):
        staged_one(spark, trip_distance="abc")


def test_zero_passengers_take_history_mean(spark):
    history = spark.createDataFrame([(1,), (2,), (2,)], "passenger_count int")
    typed = cleaning.cast_trips(raw_df(spark, row(passenger_count="0")))
    mean = cleaning.passenger_mean(history, typed)
    assert cleaning.clean_trips(typed, mean).first().passenger_count == Decimal("1.7")


def test_missing_passengers_stay_missing(spark):
    assert staged_one(spark, passenger_count=None).passenger_count is None


@pytest.mark.parametrize(
    "changes",
    [
        {"pickup_longitude": "0", "pickup_latitude": "0"},
        {"dropoff_longitude": None, "dropoff_latitude": None},
    ],
)
def test_missing_points_are_dropped(spark, changes):
    assert staged_one(spark, **changes) is None


def test_single_bad_coordinate_survives(spark):
    assert staged_one(spark, pickup_longitude="0") is not None


def test_missing_coordinate_gives_null_keys(spark):
    f = fact_one(spark, pickup_longitude=None)
    assert f.trip_id is None and f.location_id is None


def test_latest_version_wins_and_ties_take_highest_total(spark):
    later = LOAD_1 + dt.timedelta(days=3)
    raw = raw_df(
        spark,
        row(),
        row(tip_amount="3.00", total_amount="16.30", created_timestamp=later),
        row(tip_amount="4.00", total_amount="17.30", created_timestamp=later),
        row(tip_amount="4.00", total_amount="17.30", created_timestamp=later),
    )
    out = cleaning.build_staging(raw).collect()
    assert len(out) == 1
    assert out[0].total_amount == Decimal("17.30")
    assert out[0].created_timestamp == later


def test_unstamped_rows_are_not_staged(spark):
    assert cleaning.build_staging(raw_df(spark, row(created_timestamp=None))).count() == 0


def test_empty_trip_rule(spark):
    typed = cleaning.cast_trips(
        raw_df(spark, row(vendorid=None, tpep_pickup_datetime=None, tpep_dropoff_datetime=None, pickup_longitude="0", pickup_latitude=None), row())
    )
    assert cleaning.drop_empty_trips(typed).count() == 1


def test_decimal_text_casts_round_half_up(spark):
    typed = cleaning.cast_trips(raw_df(spark, row(passenger_count="1.0", ratecodeid="2.5")))
    r = typed.select("passenger_count", "ratecode_id").first()
    assert (r.passenger_count, r.ratecode_id) == (1, 3)


def test_sentinel_keys_collapse(spark):
    a = row(tpep_pickup_datetime=None, trip_distance=None, tip_amount="1.00", total_amount="14.30")
    b = row(tpep_pickup_datetime=None, trip_distance=None)
    out = cleaning.build_staging(raw_df(spark, a, b))
    assert out.count() == 1
    assert out.select(F.col("tpep_pickup_datetime")).first()[0] == SENTINEL


def test_further_loads_build_no_rule_anew(spark, monkeypatch):
    typed = cleaning.cast_trips(raw_df(spark, row(passenger_count="0")))
    cleaning.clean_trips(typed, 1)
    monkeypatch.setattr(cleaning, "repair_distance", None)
    assert [float(r.passenger_count) for r in cleaning.clean_trips(typed, 3).collect()] == [3.0]
