"""Weekly growth report on made-up trips per day."""

import datetime as dt
from decimal import Decimal

from cabflow.operators import cleaning, reports, star
from tests.rows import raw_df, row

DAYS = [(dt.date(2015, 12, 21), 10), (dt.date(2015, 12, 31), 15), (dt.date(2016, 1, 1), 6), (dt.date(2016, 1, 4), 9), (dt.date(2016, 1, 18), 3)]


def trips(spark):
    rows = []
    for day, n in DAYS:
        for i in range(n):
            start = dt.datetime.combine(day, dt.time(8, 0)) + dt.timedelta(minutes=i)
            rows.append(row(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=10)))
    return cleaning.build_staging(raw_df(spark, *rows))


def test_weekly_growth_split_by_month(spark):
    t = trips(spark)
    out = [tuple(r) for r in reports.trip_volume_growth(star.fact_trips(t), star.dim_date(t)).collect()]
    assert out == [
        (2015, 12, 52, dt.date(2015, 12, 21), dt.date(2015, 12, 27), 10, None),
        (2015, 12, 53, dt.date(2015, 12, 28), dt.date(2016, 1, 3), 15, Decimal("50.00")),
        (2015, 1, 53, dt.date(2015, 12, 28), dt.date(2016, 1, 3), 6, Decimal("-60.00")),
        (2016, 1, 1, dt.date(2016, 1, 4), dt.date(2016, 1, 10), 9, Decimal("50.00")),
        (2016, 1, 3, dt.date(2016, 1, 18), dt.date(2016, 1, 24), 3, Decimal("-66.67")),
    ]


def test_weekly_growth_unsplit(spark):
    t = trips(spark)
    out = reports.trip_volume_growth(star.fact_trips(t), star.dim_date(t), split_months=False).collect()
    assert [r.total_trips for r in out] == [10, 21, 9, 3]
    assert [r.wow_growth_rate for r in out] == [None, Decimal("110.00"), Decimal("-57.14"), Decimal("-66.67")]


def test_calendar_attributes(spark):
    t = trips(spark)
    d = {r.date: r for r in star.dim_date(t).collect()}[dt.date(2016, 1, 1)]
    assert (d.date_id, d.year, d.month, d.week, d.day) == (20160101, 2015, 1, 53, 1)
    assert (d.week_start_date, d.week_end_date) == (dt.date(2015, 12, 28), dt.date(2016, 1, 3))
