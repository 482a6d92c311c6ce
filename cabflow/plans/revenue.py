"""Weekly trips and revenue, kept up to date from what each load changes.

Two tables are stored: the current total of every trip, by month of pickup, and
one row per load and week. A new load is compared with the trips of its own months
only, and adds rows for the weeks it touches; no stored weekly row changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow import schemas as S
from cabflow.functions.calendar import iso_week, iso_year, pickup_date
from cabflow.operators import cleaning
from cabflow.operators.common import latest_per_key
from cabflow.plans.pipeline import materialize, month_of
from cabflow.plans.warehouse import month_names
from cabflow.sources.versions import TableLog

TRIP_TOTALS = "trip_totals"
WEEKLY_REVENUE = "weekly_revenue"
MARK = "revenue_mark"
WEEK = ["year_num", "week_num"]
RESULT_SCHEMA = (
    "created_timestamp timestamp_ntz, year_num int, week_num int, new_trips bigint, corrected_trips bigint, "
    "revenue_change decimal(20,2), trips_to_date bigint, revenue_to_date decimal(20,2)"
)
TRIP_TOTAL_COLUMNS = [*S.NATURAL_KEY, S.LOAD_STAMP, "total_amount"]


def trips_by_load(raw: DataFrame) -> DataFrame:
    """The total that each load gives each of its trips; of repeated rows in a load the usual one wins."""
    # The passenger mean plays no part in keys or totals.
    repaired = cleaning.repair_trips(cleaning.cast_trips(raw), None)
    kept = cleaning.drop_missing_dropoff(cleaning.drop_missing_pickup(repaired))
    winners = latest_per_key(kept, [*S.NATURAL_KEY, S.LOAD_STAMP], cleaning.version_order())
    return winners.select(*S.NATURAL_KEY, S.LOAD_STAMP, F.coalesce("total_amount", F.lit(0)).cast(S.MONEY).alias("total_amount"))


def update_weekly_revenue(log: TableLog, raw: DataFrame) -> int:
    """Take in all loads stamped after the last one taken; returns the number of weekly rows added.

    Loads count in the order of their stamps, so several new ones can be taken in
    one call. The tables count once the log is committed, which this does.
    """
    mark = log.notes.get(MARK)
    new = F.col(S.LOAD_STAMP).isNotNull() if mark is None else F.col(S.LOAD_STAMP) > F.lit(mark).cast("timestamp_ntz")
    incoming, n = materialize(log.spark, trips_by_load(raw.filter(new)), "revenue_increment")
    if not n:
        return 0
    months = month_names(incoming, month_of())
    known = log.read(TRIP_TOTALS, months)
    versions = incoming.withColumn("stored", F.lit(False))
    if known is not None:
        versions = versions.unionByName(known.select(*TRIP_TOTAL_COLUMNS).withColumn("stored", F.lit(True)))

    in_turn = Window.partitionBy(*S.NATURAL_KEY).orderBy(S.LOAD_STAMP)
    before = F.lag("total_amount").over(in_turn)
    day = pickup_date("tpep_pickup_datetime")
    changes = versions.select(
        S.LOAD_STAMP,
        "stored",
        iso_year(day).alias("year_num"),
        iso_week(day).alias("week_num"),
        before.isNull().alias("is_new"),
        (F.col("total_amount") - F.coalesce(before, F.lit(0))).alias("change"),
    )
    per_week = changes.filter("NOT stored").groupBy(S.LOAD_STAMP, *WEEK).agg(
        F.count_if("is_new").alias("new_trips"),
        F.count_if(~F.col("is_new")).alias("corrected_trips"),
        F.sum("change").cast("decimal(20,2)").alias("revenue_change"),
    )
    so_far = Window.partitionBy(*WEEK).orderBy(S.LOAD_STAMP).rowsBetween(Window.unboundedPreceding, 0)
    rows = per_week.withColumn("trips_to_date", F.sum("new_trips").over(so_far)).withColumn("revenue_to_date", F.sum("revenue_change").over(so_far))
    stored = log.read(WEEKLY_REVENUE)
    if stored is not None:
        last = stored.groupBy(*WEEK).agg(F.max_by(F.struct("trips_to_date", "revenue_to_date"), S.LOAD_STAMP).alias("last"))
        rows = rows.join(last, WEEK, "left")
        for c in ("trips_to_date", "revenue_to_date"):
            rows = rows.withColumn(c, F.col(c) + F.coalesce(F.col(f"last.{c}"), F.lit(0)))
    added = log.add(
        WEEKLY_REVENUE,
        rows.select(
            S.LOAD_STAMP,
            *WEEK,
            "new_trips",
            "corrected_trips",
            "revenue_change",
            "trips_to_date",
            F.col("revenue_to_date").cast("decimal(20,2)").alias("revenue_to_date"),
        ),
    )
    latest = latest_per_key(versions.select(*TRIP_TOTAL_COLUMNS), S.NATURAL_KEY, [F.col(S.LOAD_STAMP).desc()])
    log.replace_months(TRIP_TOTALS, latest, month_of(), months)
    log.notes[MARK] = incoming.agg(F.max(S.LOAD_STAMP).cast("string")).first()[0]
    log.commit()
    return added.count()
