"""Approximate, sampled and learned results checked against exact computations."""

import math
from collections import Counter

from pyspark.sql import functions as F

from cabflow.operators import analytics, learning, star
from cabflow.plans import star_jobs, trip_reports


def test_distinct_routes_within_five_percent(spark, sf01):
    trips = star_jobs.write_staging(spark, sf01)
    fact, dim_date = star.fact_trips(trips), star.dim_date(trips)
    approx = {(r.year_num, r.week_num): r.routes_approx for r in analytics.approx_distinct_routes(fact, dim_date).collect()}
    exact_df = fact.join(dim_date, "date_id").groupBy("year", "week").agg(F.countDistinct("location_id").alias("n"))
    exact = {(r.year, r.week): r.n for r in exact_df.collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, k


def test_quantiles_are_observed_values_near_the_exact_rank(spark, sf01):
    trips = star_jobs.write_staging(spark, sf01)
    fact = star.fact_trips(trips).filter(F.col("trip_distance") >= 0)
    result = analytics.approx_quantiles(fact).collect()
    values = {}
    for r in fact.select("vendor_id", "fare_amount", "trip_distance", "trip_speed_mph").collect():
        for m in analytics.QUANTILE_MEASURES:
            if r[m] is not None:
                values.setdefault((r.vendor_id, m), []).append(float(r[m]))
    assert {(r.vendor_id, r.measure) for r in result} == set(values)
    for r in result:
        xs = sorted(values[(r.vendor_id, r.measure)])
        n = len(xs)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            assert got in xs
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n), (r.vendor_id, r.measure, q)


def test_sample_is_reproducible_and_near_one_percent(spark, sf01):
    a = trip_reports.sample_trips_by_vendor(spark, sf01)
    b = trip_reports.sample_trips_by_vendor(spark, sf01)
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))
    staged = star_jobs.staged_trips(spark, sf01)
    per_vendor = {r.vendor_id: r["count"] for r in staged.groupBy("vendor_id").count().collect()}
    kept = {r.vendor_id: r["count"] for r in a.groupBy("vendor_id").count().collect()}
    for v, n in per_vendor.items():
        assert abs(kept.get(v, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    assert a.join(staged, ["vendor_id", "tpep_pickup_datetime", "pickup_longitude", "pickup_latitude"], "left_anti").count() == 0


def test_hotspots_cover_every_valid_pickup(spark, sf01):
    clusters = trip_reports.pickup_hotspot_clusters(spark, sf01, k=5).collect()
    staged = star_jobs.staged_trips(spark, sf01)
    valid = staged.filter((F.col("pickup_longitude") != 0) & (F.col("pickup_latitude") != 0)).count()
    assert len(clusters) == 5
    assert sum(r.trips for r in clusters) == valid
    assert all(-180 <= r.center_longitude <= 180 and -90 <= r.center_latitude <= 90 for r in clusters)


def test_learned_durations_beat_the_fixed_speed_on_held_out_trips(spark, sf01):
    err = learning.duration_holdout_error(star_jobs.write_staging(spark, sf01)).first()
    assert err.test_trips > 100
    assert err.model_mae < err.fixed_speed_mae
