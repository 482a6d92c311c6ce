"""Reports over the star schema and the cleaned trips.

Every report aggregates the fact before it meets a dimension: the fact is
reduced by a partial aggregate to one row per (date, attribute) and only
then joined to the small calendar or payment dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import schemas as S
from cabflow.functions.calendar import iso_day_of_week

MONEY_TOTAL = T.DecimalType(20, 2)


def _calendar(dim_date: DataFrame, *cols: str) -> DataFrame:
    # Joined after the fact is reduced per day; adaptive execution broadcasts
    # it from its measured size.
    return dim_date.select("date_id", *cols)


def weekly_trips_by_vendor(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Trips (non-NULL trip_id) per ISO week and vendor with the vendor's share of the week."""
    daily = fact.groupBy("date_id", "vendor_id").agg(F.count("trip_id").alias("trips"))
    weekly = (
        daily.join(_calendar(dim_date, "year", "week"), "date_id")
        .groupBy(F.col("year").alias("year_num"), F.col("week").alias("week_num"), "vendor_id")
        .agg(F.sum("trips").cast(T.LongType()).alias("trips"))
    )
    week_total = F.sum("trips").over(Window.partitionBy("year_num", "week_num"))
    return weekly.withColumn("share", F.try_divide(F.col("trips").cast(T.DoubleType()), week_total.cast(T.DoubleType())))


def payment_mix_by_week(fact: DataFrame, dim_date: DataFrame, dim_payment_type: DataFrame) -> DataFrame:
    """Trips, fares and tips per ISO week and payment type name."""
    daily = fact.groupBy("date_id", "payment_type_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare_total"),
        F.sum("tip_amount").alias("tip_total"),
    )
    # Small in practice; adaptive execution broadcasts it from its measured size.
    names = dim_payment_type.select(F.col("payment_type_id").alias("pt_id"), "payment_type_name")
    joined = daily.join(_calendar(dim_date, "year", "week"), "date_id").join(
        names, F.col("payment_type_id").eqNullSafe(F.col("pt_id")), "left"
    )
    return joined.groupBy(F.col("year").alias("year_num"), F.col("week").alias("week_num"), "payment_type_name").agg(
        F.sum("trips").cast(T.LongType()).alias("trips"),
        F.sum("fare_total").cast(MONEY_TOTAL).alias("fare_total"),
        F.sum("tip_total").cast(MONEY_TOTAL).alias("tip_total"),
    )


def top_routes(fact: DataFrame, dim_location: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest routes with their coordinates; rank 1 is the busiest,
    ties by location_id. The limit is the report itself: Spark keeps a
    per-task top-n before the single final merge."""
    counts = fact.filter(F.col("location_id").isNotNull()).groupBy("location_id").agg(F.count(F.lit(1)).alias("trips"))
    top = counts.orderBy(F.col("trips").desc(), F.col("location_id").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("trips").desc(), F.col("location_id").asc())).cast(T.IntegerType()))
    # ``n`` rows: broadcast them against the route dimension.
    joined = dim_location.join(F.broadcast(ranked), "location_id")
    return joined.select("rank", "location_id", "trips", *S.COORDINATES).orderBy("rank")


def hourly_pickup_profile(trips: DataFrame) -> DataFrame:
    """Trips per ISO day of week and hour, with the mean non-negative distance.
    Sentinel pickups are left out."""
    p = F.col("tpep_pickup_datetime")
    real = trips.filter(p != F.lit(S.SENTINEL_TIME).cast(T.TimestampNTZType()))
    d = F.when(F.col("trip_distance") >= 0, F.col("trip_distance"))
    return real.groupBy(iso_day_of_week(p).alias("iso_dow"), F.hour(p).cast(T.IntegerType()).alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        # exact decimal sum, one division: no intermediate rounding of the mean
        F.try_divide(F.sum(d).cast(T.DoubleType()), F.count(d).cast(T.DoubleType())).alias("avg_distance"),
    )


def tip_share_by_payment_type(fact: DataFrame) -> DataFrame:
    """Tips as a share of fares per payment type, over trips with a positive fare."""
    paid = fact.filter(F.col("fare_amount") > 0)
    return paid.groupBy("payment_type_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.try_divide(F.sum("tip_amount").cast(T.DoubleType()), F.sum("fare_amount").cast(T.DoubleType())).alias("tip_share"),
    )


def daily_trip_revenue(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Trips, money totals and mean speed per pickup date."""
    daily = fact.groupBy("date_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare_total"),
        F.sum("tip_amount").alias("tip_total"),
        F.sum("total_amount").alias("total_amount_total"),
        F.sum("trip_speed_mph").alias("speed_sum"),
        F.count("trip_speed_mph").alias("speed_n"),
    )
    joined = daily.join(_calendar(dim_date, "date"), "date_id")
    return joined.groupBy("date").agg(
        F.sum("trips").cast(T.LongType()).alias("trips"),
        F.sum("fare_total").cast(MONEY_TOTAL).alias("fare_total"),
        F.sum("tip_total").cast(MONEY_TOTAL).alias("tip_total"),
        F.sum("total_amount_total").cast(MONEY_TOTAL).alias("total_amount_total"),
        F.try_divide(F.sum("speed_sum").cast(T.DoubleType()), F.sum("speed_n").cast(T.DoubleType())).alias("avg_speed"),
    )


def approx_distinct_routes(fact: DataFrame, dim_date: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct routes per ISO week (relative std. error ``rsd``).

    Sketches merge map-side, so a week's routes are never gathered in one place.
    """
    joined = fact.select("date_id", "location_id").join(_calendar(dim_date, "year", "week"), "date_id")
    return joined.groupBy(F.col("year").alias("year_num"), F.col("week").alias("week_num")).agg(
        F.approx_count_distinct("location_id", rsd).alias("routes_approx")
    )


QUANTILE_MEASURES = ["fare_amount", "trip_distance", "trip_speed_mph"]


def approx_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p25, p50, p75 and p99 of fare, distance and speed per vendor,
    over trips with a non-negative distance. Rank error is at most n/accuracy."""
    entries = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in QUANTILE_MEASURES)
    long = fact.filter(F.col("trip_distance") >= 0).selectExpr(
        "vendor_id", f"stack({len(QUANTILE_MEASURES)}, {entries}) AS (measure, value)"
    )
    q = F.percentile_approx(F.col("value"), [0.25, 0.5, 0.75, 0.99], accuracy)
    agg = long.filter(F.col("value").isNotNull()).groupBy("vendor_id", "measure").agg(q.alias("q"))
    return agg.select(
        "vendor_id",
        "measure",
        *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])],
    )


def sample_trips(trips: DataFrame, fraction: float = 0.01, seed: int = 42, strata: str = "vendor_id") -> DataFrame:
    """Keep each trip independently with probability ``fraction``.

    The draw is a hash of the trip's natural key and the seed, so the sample
    depends only on the data and the seed, never on partitioning or retries.
    Every stratum is sampled at the same rate.
    """
    buckets = 1 << 30
    draw = F.pmod(F.xxhash64(*[F.col(c) for c in S.NATURAL_KEY], F.lit(seed)), F.lit(buckets))
    kept = trips.filter(draw < F.lit(int(fraction * buckets)))
    cols = [strata] + [c for c in S.NATURAL_KEY if c != strata]
    return kept.select(*S.NATURAL_KEY) if strata in S.NATURAL_KEY else kept.select(*cols)


def fare_total_mismatch(trips: DataFrame) -> DataFrame:
    """Trips whose total differs from the sum of the charge columns (exact)."""
    computed = None
    for c in S.CHARGE_COLUMNS:
        computed = F.col(c) if computed is None else computed + F.col(c)
    with_sum = trips.withColumn("computed_total", computed.cast(T.DecimalType(14, 2)))
    complete = F.lit(True)
    for c in [*S.CHARGE_COLUMNS, "total_amount"]:
        complete = complete & F.col(c).isNotNull()
    return with_sum.filter(complete & (F.col("total_amount") != F.col("computed_total"))).select(
        *S.NATURAL_KEY, "total_amount", "computed_total"
    )
