"""Week-over-week trip growth over the star schema or straight from cleaned trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow import schemas as S
from cabflow.functions.calendar import date_key, pickup_date
from cabflow.functions.measures import growth_rate
from cabflow.operators.star import calendar_columns

GROWTH_COLUMNS = [
    "year_num",
    "month_num",
    "week_num",
    "week_start_date",
    "week_end_date",
    "total_trips",
    "wow_growth_rate",
]


def daily_trip_counts(fact: DataFrame) -> DataFrame:
    """Trips with a non-NULL ``trip_id`` per ``date_id``.

    A partial aggregate: each map task sends one row per date it holds, so the
    calendar join after it sees one row per day instead of one per trip.
    """
    return fact.groupBy("date_id").agg(F.count("trip_id").alias("trips"))


def _calendar_side(dim_date: DataFrame) -> DataFrame:
    # The fact side arrives already reduced to one row per day, so both join
    # sides are small; adaptive execution turns the join into a broadcast from
    # the measured sizes, without a hint that would trust an unbounded table.
    return dim_date.select("date_id", "date", "year", "month", "week", "week_start_date", "week_end_date")


def weekly_trip_counts(fact: DataFrame, dim_date: DataFrame, split_months: bool = True) -> DataFrame:
    """Trips per ISO week (and calendar month when ``split_months``), with the
    earliest date of each group for ordering. Trips whose date has no calendar
    row fall into one group with NULL attributes."""
    daily = daily_trip_counts(fact).join(_calendar_side(dim_date), "date_id", "left")
    return _weekly(daily, split_months)


def daily_counts_with_calendar(trips: DataFrame) -> DataFrame:
    """Per pickup date of cleaned trips: trips with a trip key, and the calendar
    attributes of the date, from a single aggregation of the trips.

    When the fact and the calendar dimension are both derived from the same
    trips, this equals the fact's daily counts joined to the calendar.
    """
    keyed = F.lit(True)
    for c in S.NATURAL_KEY:
        keyed = keyed & F.col(c).isNotNull()
    daily = trips.groupBy(pickup_date("tpep_pickup_datetime").alias("date")).agg(F.count_if(keyed).alias("trips"))
    return daily.select(date_key("date").alias("date_id"), "date", *calendar_columns("date"), "trips")


def _weekly(daily: DataFrame, split_months: bool) -> DataFrame:
    groups = [F.col("year").alias("year_num")]
    if split_months:
        groups.append(F.col("month").alias("month_num"))
    groups += [F.col("week").alias("week_num"), F.col("week_start_date"), F.col("week_end_date")]
    return daily.groupBy(*groups).agg(
        F.coalesce(F.sum("trips"), F.lit(0)).cast("bigint").alias("total_trips"),
        F.min("date").alias("first_date"),
    )


def growth_from_weekly(weekly: DataFrame, split_months: bool = True) -> DataFrame:
    """Previous row's trips and the growth rate, in report order (the window
    sees one row per week and month, so one partition is enough)."""
    order = [
        F.col("year_num").asc_nulls_last(),
        F.col("week_num").asc_nulls_last(),
        F.col("first_date").asc_nulls_last(),
    ]
    if split_months:
        order.append(F.col("month_num").asc_nulls_last())
    w = Window.orderBy(*order)
    with_prev = weekly.withColumn("prev_week_trips", F.lag("total_trips").over(w))
    out = with_prev.withColumn("wow_growth_rate", growth_rate("total_trips", "prev_week_trips")).orderBy(*order)
    cols = [c for c in GROWTH_COLUMNS if split_months or c != "month_num"]
    return out.select(*cols)


def trip_volume_growth_from_trips(trips: DataFrame, split_months: bool = True) -> DataFrame:
    """The weekly growth report straight from cleaned trips, in one pass over them."""
    return growth_from_weekly(_weekly(daily_counts_with_calendar(trips), split_months), split_months)


def trip_volume_growth(fact: DataFrame, dim_date: DataFrame, split_months: bool = True) -> DataFrame:
    """Weekly trips with week-over-week growth in percent.

    Rows are ordered by ISO year, ISO week and the group's earliest date, NULLs
    last; growth compares each row with the previous row in that order, so a
    missing week is skipped over rather than filled. The window runs after the
    aggregation, over one row per week (and month), so its single partition
    stays small whatever the trip volume.
    """
    return growth_from_weekly(weekly_trip_counts(fact, dim_date, split_months), split_months)
