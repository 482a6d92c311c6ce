"""Staging as it grows load by load, worked out for all loads at once.

A load changes the trips it holds and the mean that stands for zero passengers in
later loads. So the versions of all trips are built in one pass with that mean
left open, small sums per load give the means in order, and the means then fill
the versions. No load reads the table that the loads before it left.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cabflow import schemas as S
from cabflow.operators import cleaning
from cabflow.operators.common import latest_per_key

COUNT = "passenger_count"
OTHERS = [c for c in S.TRIP_COLUMNS if c not in S.NATURAL_KEY and c not in (S.LOAD_STAMP, "total_amount")]


def ranked(passengers: Column, column=F.col) -> Column:
    """A version of a trip as a value that is lowest for the version that wins within a load.

    The order is that of ``cleaning.version_order``: highest total, then the other
    columns ascending, NULLs last.
    """
    total = column("total_amount")
    fields = [total.isNull().alias("no_total"), (-total).cast(S.MONEY).alias("less_total")]
    for c in OTHERS:
        value = passengers if c == COUNT else column(c)
        fields += [value.isNull().alias(f"no_{c}"), value.alias(c)]
    return F.struct(*fields)


def with_passengers(version: str, passengers: Column) -> Column:
    """A ranked version with other passengers; NULL if there is no such version."""
    total = -F.col(f"{version}.less_total")
    column = lambda c: total if c == "total_amount" else F.col(f"{version}.{c}")
    return F.when(F.col(version).isNotNull(), ranked(passengers.cast(S.CLEAN_PASSENGERS), column))


def estimate_wins(passengers: Column) -> Column:
    """Whether the version with zero passengers wins in its load if they are estimated as ``passengers``."""
    wins = with_passengers("estimated", passengers) <= F.col("known")
    return F.col("estimated").isNotNull() & (F.col("known").isNull() | wins)


def versions_by_load(typed: DataFrame) -> DataFrame:
    """One row per trip and load that holds it: its best version with known passengers,
    its best one with zero passengers, and the next load that holds the trip.

    The rows are dealt by trip and sorted once, for all windows alike. Versions are
    compared column by column, and only the best ones are put together as values.
    """
    zero = F.coalesce(F.col(COUNT) == 0, F.lit(False))
    repaired = cleaning.repair_trips(typed.withColumn("zero", zero), None, keep=("zero",))
    kept = cleaning.drop_missing_dropoff(cleaning.drop_missing_pickup(repaired)).repartition(*S.NATURAL_KEY)
    winners = latest_per_key(kept, [*S.NATURAL_KEY, S.LOAD_STAMP, "zero"], cleaning.version_order())
    version = winners.select(*S.NATURAL_KEY, S.LOAD_STAMP, "zero", ranked(F.col(COUNT)).alias("version"))
    # Of the at most two versions in a load, the one with known passengers comes first.
    of_load = Window.partitionBy(*S.NATURAL_KEY, S.LOAD_STAMP).orderBy("zero")
    both = version.withColumn("place", F.row_number().over(of_load)).withColumn("second", F.lead("version").over(of_load))
    best = both.filter("place = 1").select(
        *S.NATURAL_KEY,
        S.LOAD_STAMP,
        F.when(~F.col("zero"), F.col("version")).alias("known"),
        F.when(F.col("zero"), F.col("version")).otherwise(F.col("second")).alias("estimated"),
    )
    following = F.lead(S.LOAD_STAMP).over(Window.partitionBy(*S.NATURAL_KEY).orderBy(S.LOAD_STAMP))
    rival, least = F.col(f"known.{COUNT}"), F.lit(Decimal("-9999999999.9"))
    return best.select(
        "*",
        following.alias("until"),
        rival.alias("passengers"),
        estimate_wins(least).alias("below"),
        estimate_wins(rival).alias("equal"),
        estimate_wins(F.lit(None).cast(S.CLEAN_PASSENGERS)).alias("above"),
    )


def passenger_changes(versions: DataFrame) -> DataFrame:
    """Per load, how many trips with which passengers it brings to staging or takes from it.

    Where an estimate may win, ``since`` is the load whose mean it takes; it wins
    ``below``, at a mean ``equal`` to or ``above`` the known passengers.
    """
    since = F.when(F.col("below"), F.col(S.LOAD_STAMP))
    event = lambda at, change: F.struct(at.alias("at"), F.lit(change).alias("change"))
    both = F.array(event(F.col(S.LOAD_STAMP), 1), event(F.col("until"), -1))
    what = ["passengers", "below", "equal", "above"]
    each = versions.select(since.alias("since"), *what, F.explode(both).alias("event")).select("since", *what, "event.*")
    changes = each.filter("at IS NOT NULL").groupBy("at", "since", *what).agg(F.sum("change").alias("change"))
    return changes.filter("change <> 0").orderBy("at")


def mean_of(total: Decimal, n: int) -> Decimal | None:
    """Mean with one decimal, half up; None of nothing."""
    with localcontext() as exact:
        exact.prec = 60
        return (total / n).quantize(Decimal("0.1"), ROUND_HALF_UP) if n else None


def means_in_order(loads: Iterable[Row], changes: Iterable[Row]) -> list[tuple]:
    """Per load, in order: its stamp, the mean that stands for its zero passengers, and how many trips take it.

    ``loads`` has the positive passenger counts (``total`` and ``n``) of each load's own
    rows, which give the mean while staging has none.
    """
    changes, log, means = iter(changes), [], {}
    total, n = Decimal(0), 0
    change = next(changes, None)
    for load in loads:
        stamp = load[S.LOAD_STAMP]
        mean = means[stamp] = mean_of(total, n) if n else mean_of(load.total, load.n)
        estimates = 0
        while change is not None and change["at"] == stamp:
            value, of = change.passengers, means.get(change.since)
            if change.since is not None:
                # NULL comes last, after every number.
                order = lambda x: (x is None, x or 0)
                wins = change.equal if of == value else change.below if order(of) < order(value) else change.above
                value = of if wins else value
                estimates += change.change if wins and change.since == stamp else 0
            if value is not None and value > 0:
                total, n = total + value * change.change, n + change.change
            change = next(changes, None)
        log.append((stamp, mean, estimates))
    return log


def latest_trips(versions: DataFrame, means: DataFrame) -> DataFrame:
    """Staging after the last load; ``means`` has the passenger mean (``mean_before``) of each load."""
    current = versions.filter("until IS NULL").join(F.broadcast(means), S.LOAD_STAMP)
    won = current.withColumn("won", F.least("known", with_passengers("estimated", F.col("mean_before"))))
    values = {"total_amount": -F.col("won.less_total")} | {c: F.col(f"won.{c}") for c in OTHERS}
    return won.select(*[values.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in S.TRIP_SCHEMA])
