"""Load-level audits and trip version history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import schemas as S
from cabflow.functions.repairs import default_vendor, distance_estimable, repair_dropoff, repair_pickup
from cabflow.operators import cleaning
from cabflow.operators.common import latest_per_key


def load_batch_audit(typed: DataFrame, staged: DataFrame) -> DataFrame:
    """Per load stamp: typed rows, rows dropped for a missing pickup or dropoff
    point, staged trips carrying the stamp, and the rest (superseded versions
    and duplicates)."""
    dropped = cleaning.missing_pickup_point() | cleaning.missing_dropoff_point()
    per_load = typed.groupBy(S.LOAD_STAMP).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(dropped).alias("dropped_points"),
    )
    kept = staged.groupBy(S.LOAD_STAMP).agg(F.count(F.lit(1)).alias("kept"))
    joined = per_load.join(kept, S.LOAD_STAMP, "left").withColumn("kept", F.coalesce("kept", F.lit(0)).cast(T.LongType()))
    return joined.select(
        S.LOAD_STAMP,
        "raw_rows",
        "dropped_points",
        "kept",
        (F.col("raw_rows") - F.col("dropped_points") - F.col("kept")).alias("superseded"),
    )


def rule_conditions() -> dict[str, F.Column]:
    """When each cleaning rule fires, judged on unrepaired typed values."""
    p, d, x = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"), F.col("trip_distance")
    pickup_estimated = (p.isNull() | (p > d)) & d.isNotNull() & x.isNotNull()
    dropoff_estimated = d.isNull() & p.isNotNull() & x.isNotNull()
    return {
        "vendor_default": F.col("vendor_id").isNull(),
        "pickup_estimated": pickup_estimated,
        "pickup_sentinel": ~pickup_estimated & p.isNull(),
        "dropoff_estimated": dropoff_estimated,
        "dropoff_sentinel": ~dropoff_estimated & d.isNull(),
        "distance_estimated": distance_estimable(x, *S.COORDINATES),
        "distance_missing": x.isNull(),
        "passengers_imputed": F.col("passenger_count") == 0,
        "drop_pickup_point": cleaning.missing_pickup_point(),
        "drop_dropoff_point": cleaning.missing_dropoff_point(),
    }


def repair_rule_impact(typed: DataFrame) -> DataFrame:
    """How many rows each cleaning rule changes or removes; one aggregate pass."""
    rules = rule_conditions()
    counts = typed.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])
    entries = ", ".join(f"'{name}', `{name}`" for name in rules)
    return counts.selectExpr(f"stack({len(rules)}, {entries}) AS (rule, affected)")


def keyed_versions(typed: DataFrame) -> DataFrame:
    """Typed rows with the vendor default and time repairs applied, so their
    natural keys are the keys staging uses."""
    p, d, x = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"), F.col("trip_distance")
    return typed.select(
        *[
            (
                default_vendor("vendor_id") if c == "vendor_id"
                else repair_pickup(p, d, x) if c == "tpep_pickup_datetime"
                else repair_dropoff(p, d, x) if c == "tpep_dropoff_datetime"
                else F.col(c)
            ).alias(c)
            for c in S.TRIP_COLUMNS
        ]
    )


def trip_correction_history(typed: DataFrame) -> DataFrame:
    """Trips loaded at more than one stamp: number of versions and the highest
    total at the earliest and at the latest stamp.

    Two partial aggregates: first per (trip, stamp), then per trip, so a trip
    with many copies never gathers its rows in one task.
    """
    per_stamp = keyed_versions(typed).groupBy(*S.NATURAL_KEY, S.LOAD_STAMP).agg(F.max("total_amount").alias("total"))
    per_trip = per_stamp.groupBy(*S.NATURAL_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("total", S.LOAD_STAMP).alias("first_total"),
        F.max_by("total", S.LOAD_STAMP).alias("last_total"),
    )
    return per_trip.filter(F.col("versions") > 1)


def trip_version_history(typed: DataFrame, mean_passengers) -> DataFrame:
    """Every loaded version of each trip with its validity interval.

    One version is kept per (trip, stamp) by the staging tie order; valid_to is
    the next version's stamp, NULL for the current one. The window is
    partitioned by trip, and a trip has at most one row per load.
    """
    repaired = cleaning.repair_trips(typed, mean_passengers)
    per_stamp = latest_per_key(repaired, [*S.NATURAL_KEY, S.LOAD_STAMP], cleaning.version_order())
    w = Window.partitionBy(*S.NATURAL_KEY).orderBy(S.LOAD_STAMP)
    nxt = F.lead(S.LOAD_STAMP).over(w)
    return per_stamp.select(
        *S.TRIP_COLUMNS,
        F.col(S.LOAD_STAMP).alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def late_arriving_trips(
    staged: DataFrame,
    first_day: dt.date = dt.date(2015, 12, 1),
    last_day: dt.date = dt.date(2016, 3, 31),
    late_days: int = 7,
) -> DataFrame:
    """Per load stamp: trips with a plausible pickup date, those picked up more
    than ``late_days`` before the stamp, and the largest lag in whole days."""
    p, stamp = F.col("tpep_pickup_datetime"), F.col(S.LOAD_STAMP)
    day = p.cast(T.DateType())
    plausible = staged.filter((day >= F.lit(first_day)) & (day <= F.lit(last_day)))
    late = p < stamp - F.make_dt_interval(F.lit(late_days))
    return plausible.groupBy(S.LOAD_STAMP).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(late).alias("late_trips"),
        F.max(F.timestamp_diff("DAY", p, stamp)).cast(T.IntegerType()).alias("max_lag_days"),
    )
