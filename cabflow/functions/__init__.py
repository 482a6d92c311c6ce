"""Column-level expressions: casts, repairs, keys, calendar and measures."""

from cabflow.functions.calendar import date_key, iso_week, iso_year, pickup_date, week_end, week_start
from cabflow.functions.casts import to_decimal, to_int_rounded
from cabflow.functions.keys import location_key, surrogate_key, trip_key
from cabflow.functions.measures import growth_rate, trip_duration_minutes, trip_speed
from cabflow.functions.repairs import (
    default_vendor,
    haversine,
    repair_distance,
    repair_dropoff,
    repair_pickup,
    travel_minutes,
)

__all__ = [
    "date_key",
    "default_vendor",
    "growth_rate",
    "haversine",
    "iso_week",
    "iso_year",
    "location_key",
    "pickup_date",
    "repair_distance",
    "repair_dropoff",
    "repair_pickup",
    "surrogate_key",
    "to_decimal",
    "to_int_rounded",
    "travel_minutes",
    "trip_duration_minutes",
    "trip_key",
    "trip_speed",
    "week_end",
    "week_start",
]
