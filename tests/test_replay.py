"""Staging rebuilt load by load: the passenger mean of each load and the final rows, worked out by hand."""

import datetime as dt
import os
from decimal import Decimal

from cabflow.operators import cleaning, replay
from cabflow.plans import pipeline
from tests.rows import LOAD_1, raw_df, row
from tests.test_plans import plan_text

LOAD_2 = LOAD_1 + dt.timedelta(days=3)


def test_replay_takes_each_mean_from_the_loads_before(spark, workdir):
    at = lambda hour: {"tpep_pickup_datetime": dt.datetime(2016, 1, 4, hour), "tpep_dropoff_datetime": dt.datetime(2016, 1, 4, hour, 15)}
    raw = raw_df(
        spark,
        row(passenger_count="1", **at(1)),
        row(passenger_count="2", **at(2)),
        row(passenger_count="0", **at(3)),
        row(passenger_count="0", created_timestamp=LOAD_2, **at(2)),
        row(passenger_count="5", created_timestamp=LOAD_2, **at(4)),
    )
    staged, log = pipeline.replay_loads(spark, raw, os.path.join(workdir, "replay"))
    assert log == [(LOAD_1, Decimal("1.5"), 1), (LOAD_2, Decimal("1.5"), 1)]
    counts = {r.tpep_pickup_datetime.hour: r.passenger_count for r in staged.collect()}
    assert counts == {1: Decimal("1.0"), 2: Decimal("1.5"), 3: Decimal("1.5"), 4: Decimal("5.0")}


def jobs_of_replay(spark, raw, folder):
    context = spark.sparkContext
    context.setJobGroup(folder, "replay")
    try:
        staged, log = pipeline.replay_loads(spark, raw, folder)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    return len(context.statusTracker().getJobIdsForGroup(folder)), staged, log


def test_more_loads_take_no_more_jobs(spark, workdir):
    at = lambda i: {"tpep_pickup_datetime": dt.datetime(2016, 1, 4, i), "created_timestamp": LOAD_1 + dt.timedelta(days=i)}
    few, _, _ = jobs_of_replay(spark, raw_df(spark, *[row(**at(i)) for i in range(2)]), os.path.join(workdir, "few"))
    many, staged, log = jobs_of_replay(spark, raw_df(spark, *[row(**at(i)) for i in range(9)]), os.path.join(workdir, "many"))
    assert len(log) == staged.count() == 9
    assert many <= few + 2


def test_the_mean_decides_between_versions_that_differ_in_passengers_first(spark, workdir):
    at = {"tpep_pickup_datetime": dt.datetime(2016, 1, 4, 5)}
    later = {"created_timestamp": LOAD_2}
    for known, mean, kept in (("2", "3.0", "2.0"), ("4", "3.0", "3.0")):
        raw = raw_df(spark, row(passenger_count="3"), row(passenger_count="0", **later, **at), row(passenger_count=known, **later, **at))
        staged, log = pipeline.replay_loads(spark, raw, os.path.join(workdir, known))
        assert log[1] == (LOAD_2, Decimal(mean), int(kept == mean))
        assert {r.passenger_count for r in staged.filter("hour(tpep_pickup_datetime) = 5").collect()} == {Decimal(kept)}


def test_versions_of_a_load_are_found_without_aggregating_values(spark):
    typed = cleaning.cast_trips(raw_df(spark, row(), row(vendorid="2")))
    assert "SortAggregate" not in plan_text(replay.versions_by_load(typed))
