"""Report jobs over the cleaned trips and the star schema derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow import schemas as S
from cabflow.functions.keys import location_key, trip_key
from cabflow.functions.measures import trip_duration_minutes, trip_speed
from cabflow.operators import analytics, cleaning, flows, history, star
from cabflow.operators.sql_rules import register_rules
from cabflow.plans.star_jobs import staged_trips, write_staging
from cabflow.session import configure
from cabflow.sources.tables import read_raw, read_table


def _typed_stamped(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return cleaning.cast_trips(cleaning.stamped(read_raw(spark, data_dir)))


def trip_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed trip and route keys of every staged trip."""
    return staged_trips(spark, data_dir).select(*S.NATURAL_KEY, trip_key().alias("trip_id"), location_key().alias("location_id"))


def trip_duration_and_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration in minute boundaries and average speed of every staged trip."""
    trips = staged_trips(spark, data_dir).withColumn(
        "trip_duration_minutes", trip_duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    )
    return trips.select(
        *S.NATURAL_KEY, "trip_duration_minutes", trip_speed("trip_distance", "trip_duration_minutes").alias("trip_speed_mph")
    )


def weekly_trips_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per ISO week and vendor with each vendor's share."""
    trips = write_staging(spark, data_dir)
    return analytics.weekly_trips_by_vendor(star.fact_trips(trips), star.dim_date(trips))


def payment_mix_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and money per ISO week and payment type."""
    trips = write_staging(spark, data_dir)
    return analytics.payment_mix_by_week(star.fact_trips(trips), star.dim_date(trips), star.dim_payment_type(trips))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 busiest routes."""
    trips = write_staging(spark, data_dir)
    return analytics.top_routes(star.fact_trips(trips), star.dim_location(trips))


def hourly_pickup_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips by ISO weekday and hour of pickup with the mean distance."""
    return analytics.hourly_pickup_profile(staged_trips(spark, data_dir))


def tip_share_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip share of fares per payment type."""
    return analytics.tip_share_by_payment_type(star.fact_trips(staged_trips(spark, data_dir)))


def daily_trip_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and money per pickup date."""
    trips = write_staging(spark, data_dir)
    return analytics.daily_trip_revenue(star.fact_trips(trips), star.dim_date(trips))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct routes per ISO week."""
    trips = write_staging(spark, data_dir)
    return analytics.approx_distinct_routes(star.fact_trips(trips), star.dim_date(trips))


def approx_fare_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of fare, distance and speed per vendor."""
    return analytics.approx_quantiles(star.fact_trips(staged_trips(spark, data_dir)))


def sample_trips_by_vendor(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About one percent of the staged trips of every vendor, reproducible by seed."""
    return analytics.sample_trips(staged_trips(spark, data_dir), fraction, seed)


def fare_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips whose total is not the sum of its charges."""
    return analytics.fare_total_mismatch(staged_trips(spark, data_dir))


def load_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load: raw rows, rows dropped by point rules, trips kept and superseded rows."""
    typed = _typed_stamped(spark, data_dir)
    mean = cleaning.passenger_mean(None, typed)
    return history.load_batch_audit(typed, cleaning.clean_trips(typed, mean))


def repair_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stamped raw rows each cleaning rule affects."""
    return history.repair_rule_impact(_typed_stamped(spark, data_dir))


def trip_correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips re-sent in later loads with their first and last totals."""
    return history.trip_correction_history(_typed_stamped(spark, data_dir))


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded version of each trip with validity intervals."""
    typed = _typed_stamped(spark, data_dir)
    return history.trip_version_history(typed, cleaning.passenger_mean(None, typed))


def late_arriving_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load: trips, trips loaded more than a week after pickup, largest lag."""
    return history.late_arriving_trips(staged_trips(spark, data_dir))


def pickup_hotspot_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """k pickup hotspots (k-means over pickup points) with centres and trip counts."""
    from cabflow.operators.learning import pickup_hotspots

    return pickup_hotspots(spark, write_staging(spark, data_dir), k=k)


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Durations from learned pace (per route, hour of day, overall) for raw trips
    missing a time, beside the 12 mph estimate."""
    from cabflow.operators.learning import predict_missing_durations

    staged = write_staging(spark, data_dir)
    return predict_missing_durations(staged, _typed_stamped(spark, data_dir))


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the most trips under way at the same moment, for fleet planning."""
    return flows.peak_trips(staged_trips(spark, data_dir))


# The rules are called by the names that ``register_rules`` gives them.
CLEAN_TRACKED_TRIPS = """
WITH typed AS (
  SELECT trip_no, CAST(pickup_datetime AS TIMESTAMP_NTZ) AS started, CAST(dropoff_datetime AS TIMESTAMP_NTZ) AS ended,
         CAST(nanvl(trip_distance, NULL) AS DECIMAL(10,2)) AS miles,
         CAST(nanvl(pickup_longitude, NULL) AS DECIMAL(18,15)) AS from_lon, CAST(nanvl(pickup_latitude, NULL) AS DECIMAL(18,15)) AS from_lat,
         CAST(nanvl(dropoff_longitude, NULL) AS DECIMAL(18,15)) AS to_lon, CAST(nanvl(dropoff_latitude, NULL) AS DECIMAL(18,15)) AS to_lat
  FROM {trips}
), repaired AS (
  SELECT *, repair_pickup(started, ended, miles) AS pickup_datetime, repair_dropoff(started, ended, miles) AS dropoff_datetime,
         repair_distance(miles, from_lon, from_lat, to_lon, to_lat) AS distance
  FROM typed
  WHERE NOT missing_point(from_lon, from_lat) AND NOT missing_point(to_lon, to_lat)
), timed AS (
  SELECT *, trip_minutes(pickup_datetime, dropoff_datetime) AS trip_duration_minutes FROM repaired
)
SELECT trip_no, pickup_datetime, dropoff_datetime, CAST(distance AS DOUBLE) AS trip_distance, trip_duration_minutes,
       CAST(trip_speed(distance, trip_duration_minutes) AS DOUBLE) AS trip_speed_mph,
       NOT (is_missing(from_lon) OR is_missing(from_lat) OR is_missing(to_lon) OR is_missing(to_lat)
            OR is_zero(from_lon) OR is_zero(from_lat) OR is_zero(to_lon) OR is_zero(to_lat)
            OR ends_before_start(pickup_datetime, dropoff_datetime)) AS passes_checks
FROM timed
"""


def clean_tracked_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of tracked vehicles, cleaned and checked in SQL by the same rules as the raw trips."""
    register_rules(spark)
    return spark.sql(CLEAN_TRACKED_TRIPS, trips=read_table(spark, data_dir, "tracked_trips"))
