"""Trips as flows: between areas over time, and under way at the same moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import schemas as S
from cabflow.functions.calendar import pickup_date

LEAST_TRIPS = 10

# Levels of detail, finest first: hundredths of a degree per area, and the period.
# Every area and period lies within one of the next level.
LEVELS = [(1, "hour"), (5, "day"), (10, "month")]


def has_known_points() -> Column:
    """All four coordinates are neither NULL nor 0."""
    known = F.lit(True)
    for c in S.COORDINATES:
        known = known & F.coalesce(F.col(c) != 0, F.lit(False))
    return known


def regroup(groups: DataFrame, hundredths: int, period: str) -> DataFrame:
    """Merge groups whose areas and periods fall together at a coarser level."""
    areas = [(F.floor(F.col(c) / hundredths) * hundredths).cast("long").alias(c) for c in S.COORDINATES]
    start = F.date_trunc(period, "period_start").cast(T.TimestampNTZType()).alias("period_start")
    return groups.groupBy(start, *areas).agg(F.sum("trips").alias("trips"), F.sum("total_amount").cast("decimal(20,2)").alias("total_amount"))


def finest_groups(trips: DataFrame) -> DataFrame:
    """Trips with known points and times per pickup area, dropoff area and hour; areas in hundredths of a degree."""
    usable = trips.filter(has_known_points() & (F.col("tpep_pickup_datetime") != F.lit(S.SENTINEL_TIME).cast(T.TimestampNTZType())))
    single = usable.select(
        F.col("tpep_pickup_datetime").alias("period_start"),
        *[F.floor(F.col(c) * 100).alias(c) for c in S.COORDINATES],
        F.lit(1).cast("long").alias("trips"),
        F.coalesce("total_amount", F.lit(0)).cast("decimal(20,2)").alias("total_amount"),
    )
    return regroup(single, *LEVELS[0])


def anonymous_flows(finest: DataFrame, least: int = LEAST_TRIPS) -> DataFrame:
    """Flows of at least ``least`` trips each, at the finest level that allows it.

    A group that is too small is merged with others of its kind at the next level;
    what is too small at the last level is withheld. As levels nest, only group rows
    are merged and the trips are read once.
    """
    published, left = None, finest
    for level, (hundredths, period) in enumerate(LEVELS, start=1):
        groups = left if level == 1 else regroup(left, hundredths, period)
        enough = groups.filter(F.col("trips") >= least).select(
            F.lit(level).alias("level"),
            "period_start",
            *[(F.col(c) / F.lit(100).cast("decimal(3,0)")).cast("decimal(5,2)").alias(c) for c in S.COORDINATES],
            "trips",
            "total_amount",
        )
        published = enough if published is None else published.unionByName(enough)
        left = groups.filter(F.col("trips") < least)
    return published


def peak_trips(trips: DataFrame) -> DataFrame:
    """Per date with a pickup, the most trips under way at once and since when.

    A trip counts from its pickup up to, not including, its dropoff; trips with a
    missing time or without a positive length don't count. Starts and ends are first
    summed per moment, so a day holds no more rows than moments; what is under way
    at midnight comes from the sums of the earlier days, one row each.
    """
    p, d = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    none = F.lit(S.SENTINEL_TIME).cast(T.TimestampNTZType())
    real = trips.filter((p != none) & (d != none) & (d > p))
    midnight = pickup_date(p).cast(T.TimestampNTZType())
    event = lambda at, change, started: F.struct(at.alias("at"), F.lit(change).alias("change"), F.lit(started).alias("started"))
    events = real.select(F.inline(F.array(event(p, 1, 1), event(d, -1, 0), event(midnight, 0, 0))))
    moments = events.groupBy("at").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    moments = moments.withColumn("pickup_date", pickup_date("at"))
    days = moments.groupBy("pickup_date").agg(F.sum("change").alias("day_change"), F.sum("started").alias("trips_started"))
    earlier = Window.orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("carried", F.coalesce(F.sum("day_change").over(earlier), F.lit(0)))
    so_far = Window.partitionBy("pickup_date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    levels = moments.select("pickup_date", "at", F.sum("change").over(so_far).alias("level"))
    # Of equal levels the earliest moment wins.
    highest = levels.groupBy("pickup_date").agg(F.max("level").alias("level"), F.min_by("at", F.struct(-F.col("level"), "at")).alias("peak_from"))
    started = days.filter("trips_started > 0")
    return started.join(highest, "pickup_date").select(
        "pickup_date", "trips_started", (F.col("carried") + F.col("level")).alias("peak_trips"), "peak_from"
    )
