"""Flows between areas and trips under way, against plain Python over the same trips."""

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

from cabflow.operators import cleaning, flows
from cabflow.plans.publish_jobs import publish_anonymous_flows
from cabflow.plans.star_jobs import staged_trips
from cabflow.plans.trip_reports import peak_trips_in_progress
from cabflow.schemas import COORDINATES, SENTINEL_TIME
from tests.rows import raw_df, row

STARTS = {1: dict(minute=0, second=0), 2: dict(hour=0, minute=0, second=0), 3: dict(day=1, hour=0, minute=0, second=0)}


def flows_in_python(trips):
    left = [t for t in trips if t.tpep_pickup_datetime != SENTINEL_TIME and all(t[c] for c in COORDINATES)]
    found = set()
    for level, size in ((1, Decimal("0.01")), (2, Decimal("0.05")), (3, Decimal("0.1"))):
        groups = defaultdict(list)
        for t in left:
            corners = tuple(math.floor(t[c] / size) * size for c in ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"))
            groups[(t.tpep_pickup_datetime.replace(**STARTS[level]), *corners)].append(t)
        found |= {(level, *key, len(g), sum(t.total_amount or 0 for t in g)) for key, g in groups.items() if len(g) >= 10}
        left = [t for g in groups.values() if len(g) < 10 for t in g]
    return found


def peaks_in_python(trips):
    none = SENTINEL_TIME
    spans = [(t.tpep_pickup_datetime, t.tpep_dropoff_datetime) for t in trips]
    spans = [(p, d) for p, d in spans if p != none and d != none and d > p]
    found = {}
    for day in {p.date() for p, _ in spans}:
        midnight = dt.datetime.combine(day, dt.time())
        near = [(p, d) for p, d in spans if p < midnight + dt.timedelta(days=1) and d > midnight]
        counts = {m: sum(p <= m < d for p, d in near) for m in {midnight} | {p for p, _ in near if p >= midnight}}
        most = max(counts.values())
        found[day] = (sum(p.date() == day for p, _ in near), most, min(m for m, n in counts.items() if n == most))
    return found


def test_flows_of_all_trips(spark, sf01):
    trips = staged_trips(spark, sf01).collect()
    rows = publish_anonymous_flows(spark, sf01).collect()
    assert {tuple(r) for r in rows} == flows_in_python(trips)
    assert len(rows) == len({tuple(r)[:6] for r in rows}) and min(r.trips for r in rows) >= 10


def test_peaks_of_all_trips(spark, sf01):
    trips = staged_trips(spark, sf01).collect()
    found = {r.pickup_date: (r.trips_started, r.peak_trips, r.peak_from) for r in peak_trips_in_progress(spark, sf01).collect()}
    assert found == peaks_in_python(trips)


def test_trips_past_midnight_and_one_after_the_other(spark):
    """Times are made up for the test."""
    at = lambda day, hour: dt.datetime(2016, 1, day, hour)
    spans = [(at(1, 22), at(4, 3)), (at(2, 8), at(2, 9)), (at(2, 9), at(2, 10)), (at(4, 3), at(4, 4)), (at(5, 3), at(5, 3))]
    trips = cleaning.build_staging(raw_df(spark, *[row(tpep_pickup_datetime=p, tpep_dropoff_datetime=d) for p, d in spans]))
    found = {r.pickup_date.day: (r.trips_started, r.peak_trips, r.peak_from) for r in flows.peak_trips(trips).collect()}
    assert found == {1: (1, 1, at(1, 22)), 2: (2, 2, at(2, 8)), 4: (1, 1, at(4, 0))}
    assert flows.peak_trips(trips.limit(0)).count() == 0
    assert flows.anonymous_flows(flows.finest_groups(trips)).count() == 0
