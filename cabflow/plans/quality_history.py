"""The declared data-quality checks after every load, kept up from what each load changes.

Three tables are stored: what is wrong with the current version of every trip, by
month of pickup; how many trips with each fault a load brought or took away; and one
row per load and check. A new load is compared with the trips of its own months only.

Staging holds a trip once, and each dimension groups the trips by its key. So keys
can't repeat, every fact finds its dimension rows, and those checks have no failures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow import schemas as S
from cabflow.operators import cleaning, quality
from cabflow.operators.common import latest_per_key, scalar
from cabflow.plans.pipeline import materialize, month_of
from cabflow.plans.warehouse import month_names
from cabflow.sources.versions import TableLog

TRIP_FAULTS = "trip_faults"
FAULT_CHANGES = "fault_changes"
PASSENGER_SUMS = "passenger_sums"
QUALITY_BY_LOAD = "quality_by_load"
MARK = "quality_mark"
RESULT_SCHEMA = (
    "created_timestamp timestamp_ntz, table_name string, check_name string, column_name string, "
    "failures bigint, change bigint, passed boolean"
)
CHECK = ["table_name", "check_name", "column_name"]
ESTIMATED = "estimated"
NO_ROUTE_KEY = "no_route_key"


def trip_faults() -> Column:
    """What is wrong with a trip: each failed check with the value that counts for it.

    A trip that lacks a coordinate has no route key. All such trips share one row of
    the route dimension, which shows the latest of them, so their load and
    coordinates are noted.
    """
    route = F.struct(*[x for c in S.COORDINATES for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])

    def fault(broken: Column, name: str, value: Column | None = None, place: Column | None = None) -> Column:
        value = F.lit(None) if value is None else value
        since = F.lit(None) if place is None else F.col(S.LOAD_STAMP)
        place = F.when(F.lit(False), route) if place is None else place
        return F.when(
            broken,
            F.struct(
                F.lit(name).alias("fault"),
                value.cast("string").alias("value"),
                since.cast("timestamp_ntz").alias("since"),
                place.alias("route"),
            ),
        )

    faults = []
    for check in quality.declared_checks():
        broken = check.row_violation()
        if check.table == S.STAGING_TABLE and broken is not None:
            known = ~F.col(ESTIMATED) if check.kind == "between" else F.lit(True)
            faults.append(fault(broken & known, f"{check.kind} {check.column_name}"))
    lacks_coordinate = F.greatest(*[F.col(c).isNull() for c in S.COORDINATES])
    faults += [
        fault(F.col(ESTIMATED), ESTIMATED),
        fault(quality.accepted_vendor_violation(), "accepted_values vendor_id", F.col("vendor_id")),
        fault(lacks_coordinate, NO_ROUTE_KEY, place=route),
    ]
    return F.array_compact(F.array(*faults))


def faults_by_load(typed: DataFrame, mean) -> DataFrame:
    """The faults of each trip in each load that holds it; of repeated rows in a load the usual one wins.

    ``mean`` stands for zero passengers where versions of one load differ in nothing
    before the passengers.
    """
    marked = typed.withColumn(ESTIMATED, F.coalesce(F.col("passenger_count") == 0, F.lit(False)))
    repaired = cleaning.repair_trips(marked, mean, keep=(ESTIMATED,))
    # Dealt by trip before the sort, so a task sorts its share of the trips and not all that it has read.
    kept = cleaning.drop_missing_dropoff(cleaning.drop_missing_pickup(repaired)).repartition(*S.NATURAL_KEY)
    winners = latest_per_key(kept, [*S.NATURAL_KEY, S.LOAD_STAMP], cleaning.version_order())
    return winners.select(*S.NATURAL_KEY, S.LOAD_STAMP, trip_faults().alias("faults"))


def changed_faults(versions: DataFrame) -> DataFrame:
    """Per load and fault, the trips that have it now less those that had it before."""
    before = F.lag("faults").over(Window.partitionBy(*S.NATURAL_KEY).orderBy(S.LOAD_STAMP))
    new = versions.withColumn("before", before).filter("NOT stored")
    signed = lambda faults, sign: F.transform(faults, lambda f: F.struct(f.alias("of"), F.lit(sign).alias("change")))
    both = F.concat(signed(F.col("faults"), 1), signed(F.coalesce("before", F.array()), -1))
    each = new.select(S.LOAD_STAMP, F.explode(both).alias("one")).select(S.LOAD_STAMP, "one.of.*", "one.change")
    return each.groupBy(S.LOAD_STAMP, "fault", "value", "since", "route").agg(F.sum("change").alias("change")).filter("change <> 0")


def failures_after(loads: DataFrame, changes: DataFrame) -> DataFrame:
    """Failures of each check that fails after each of ``loads`` (load, mean_passengers)."""
    so_far = changes.filter("route IS NULL").join(F.broadcast(loads), F.col(S.LOAD_STAMP) <= F.col("load"))
    trips = so_far.groupBy("load", "mean_passengers", "fault", "value").agg(F.sum("change").alias("trips")).filter("trips > 0")
    # Estimated passengers are out of range together, when their mean is.
    counted = trips.filter((F.col("fault") != ESTIMATED) | quality.passenger_range_violation("mean_passengers")).select(
        "load",
        F.when(F.col("fault") == ESTIMATED, "between passenger_count").otherwise(F.col("fault")).alias("fault"),
        F.when(F.col("value").isNull(), F.col("trips")).otherwise(1).alias("n"),
    )
    of_trips = counted.groupBy("load", "fault").agg(F.sum("n").alias("failures"))
    tables = F.array(F.lit(S.STAGING_TABLE), F.lit(S.CORE_TABLE))
    name = F.split("fault", " ", 2)
    found = of_trips.select("load", F.explode(tables).alias("table_name"), name[0].alias("check_name"), name[1].alias("column_name"), "failures")
    unpaid = of_trips.filter("fault = 'not_null payment_type'").select(
        "load", F.lit(S.DIM_PAYMENT_TYPE).alias("table_name"), F.lit("not_null").alias("check_name"), F.lit("payment_type_id").alias("column_name"), F.lit(1).alias("failures")
    )

    # Trips of one load and route only ever leave: once none is left, the last change tells when.
    spans = changes.filter("route IS NOT NULL").groupBy("since", "route").agg(
        F.when(F.sum("change") == 0, F.max(S.LOAD_STAMP)).alias("until")
    )
    there = (F.col("since") <= F.col("load")) & (F.col("until").isNull() | (F.col("load") < F.col("until")))
    first = spans.join(F.broadcast(loads), there).groupBy("load", "since").agg(F.min("route").alias("route"))
    shown = first.groupBy("load").agg(F.max_by("route", "since").alias("route"))
    missing = F.array_compact(F.array(*[F.when(F.col(f"route.no_{c}"), F.lit(c)) for c in S.COORDINATES]))
    routes = shown.select(
        "load", F.lit(S.DIM_LOCATION).alias("table_name"), F.lit("not_null").alias("check_name"), F.explode(missing).alias("column_name"), F.lit(1).alias("failures")
    )
    return found.unionByName(unpaid).unionByName(routes)


def every_check(loads: DataFrame) -> DataFrame:
    """One row per load and declared check."""
    declared = [
        F.struct(F.lit(c.table).alias("table_name"), F.lit(c.kind).alias("check_name"), F.lit(c.column_name).alias("column_name"))
        for c in quality.declared_checks()
    ]
    return loads.select("load", F.explode(F.array(*declared)).alias("check")).select("load", "check.*")


def passenger_means(log: TableLog, typed: DataFrame) -> DataFrame:
    """Note the positive passenger counts of new loads; the mean after each load, all earlier ones included."""
    count = F.col("passenger_count").cast(S.CLEAN_PASSENGERS)
    positive = F.when(count > 0, count)
    log.add(PASSENGER_SUMS, typed.groupBy(S.LOAD_STAMP).agg(F.sum(positive).alias("passengers"), F.count(positive).alias("trips")))
    # One row per load, so a single partition is enough.
    so_far = Window.orderBy(S.LOAD_STAMP).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("passengers").over(so_far).cast("decimal(21,1)")
    n = F.sum("trips").over(so_far)
    mean = F.when(n > 0, F.round(total / F.when(n > 0, n), 1).cast(S.CLEAN_PASSENGERS))
    return log.read(PASSENGER_SUMS).select(F.col(S.LOAD_STAMP).alias("load"), mean.alias("mean_passengers"))


def update_quality_history(log: TableLog, raw: DataFrame) -> int:
    """Check the tables after each load stamped after the last one taken; returns the number of loads.

    The failures are those of a fresh build over all rows loaded until then. Stored
    rows of earlier loads stay as they are. Commits the log.
    """
    mark = log.notes.get(MARK)
    after = None if mark is None else F.lit(mark).cast("timestamp_ntz")
    new = F.col(S.LOAD_STAMP).isNotNull() if mark is None else F.col(S.LOAD_STAMP) > after
    typed = cleaning.cast_trips(raw.filter(new))
    latest = scalar(typed.agg(F.max(S.LOAD_STAMP).cast("string")))
    if latest is None:
        return 0
    means = passenger_means(log, typed)
    loads, n = materialize(log.spark, means if mark is None else means.filter(F.col("load") > after), "loads")
    mean = scalar(loads.agg(F.max_by("mean_passengers", "load")))

    incoming, _ = materialize(log.spark, faults_by_load(typed, mean), "faults")
    months = month_names(incoming, month_of())
    versions = incoming.withColumn("stored", F.lit(False))
    known = log.read(TRIP_FAULTS, months)
    if known is not None:
        versions = versions.unionByName(known.select(*incoming.columns).withColumn("stored", F.lit(True)))
    log.add(FAULT_CHANGES, changed_faults(versions))
    current = latest_per_key(versions.select(*incoming.columns), S.NATURAL_KEY, [F.col(S.LOAD_STAMP).desc()])
    log.replace_months(TRIP_FAULTS, current, month_of(), months)

    found = failures_after(loads, log.read(FAULT_CHANGES))
    results = every_check(loads).join(found, ["load", *CHECK], "left").select(
        F.col("load").alias(S.LOAD_STAMP), *CHECK, F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures")
    )
    stored = log.read(QUALITY_BY_LOAD)
    if stored is not None:
        results = results.unionByName(stored.filter(F.col(S.LOAD_STAMP) == after).select(*results.columns))
    before = F.lag("failures", 1, 0).over(Window.partitionBy(*CHECK).orderBy(S.LOAD_STAMP))
    rows = results.withColumn("change", F.col("failures") - before).withColumn("passed", F.col("failures") == 0)
    log.add(QUALITY_BY_LOAD, rows if mark is None else rows.filter(F.col(S.LOAD_STAMP) > after))
    log.notes[MARK] = latest
    log.commit()
    return n
