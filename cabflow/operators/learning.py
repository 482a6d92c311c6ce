"""Models learned from the cleaned trips: k-means hotspots (Spark ML) and trip pace."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import schemas as S
from cabflow.functions.measures import trip_duration_minutes


def _valid_pickups(trips: DataFrame) -> DataFrame:
    lon, lat = F.col("pickup_longitude"), F.col("pickup_latitude")
    return trips.filter(lon.isNotNull() & lat.isNotNull() & (lon != 0) & (lat != 0))


# A task goes over its points again in every iteration, so it gets no more than this.
POINTS_PER_TASK = 1_000_000


def spread_points(points: DataFrame, most: int = POINTS_PER_TASK) -> DataFrame:
    """Points in at least as many partitions as give each about ``most`` of them."""
    needed = -(-points.count() // most)
    return points.repartition(needed) if needed > points.rdd.getNumPartitions() else points


def pickup_hotspots(spark: SparkSession, trips: DataFrame, k: int = 8, seed: int = 7, tol: float = 1e-7, max_iter: int = 100) -> DataFrame:
    """k-means clusters of pickup points: centre and trips per cluster.

    Spark's k-means|| initialisation and Lloyd iterations run distributed;
    iteration stops when no centre moves more than ``tol`` (or ``max_iter``).
    Only the k centres come back to the driver.
    """
    points = _valid_pickups(trips).select(
        F.col("pickup_longitude").cast(T.DoubleType()).alias("lon"),
        F.col("pickup_latitude").cast(T.DoubleType()).alias("lat"),
    )
    features = VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(spread_points(points))
    model = KMeans(k=k, seed=seed, tol=tol, maxIter=max_iter, featuresCol="features", predictionCol="cluster_id").fit(features)
    counts = model.transform(features).groupBy("cluster_id").agg(F.count(F.lit(1)).alias("trips"))
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster_id int, center_longitude double, center_latitude double",
    )
    return centres.join(counts, "cluster_id", "left").select(
        "cluster_id", "center_longitude", "center_latitude", F.coalesce("trips", F.lit(0)).alias("trips")
    ).orderBy("cluster_id")


def training_trips(staged: DataFrame) -> DataFrame:
    """Trips with real times and a positive distance and duration (under a day)."""
    sentinel = F.lit(S.SENTINEL_TIME).cast(T.TimestampNTZType())
    with_minutes = staged.withColumn(
        "trip_duration_minutes", trip_duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    )
    return with_minutes.filter(
        (F.col("tpep_pickup_datetime") != sentinel)
        & (F.col("tpep_dropoff_datetime") != sentinel)
        & (F.col("trip_distance") > 0)
        & (F.col("trip_duration_minutes") > 0)
        & (F.col("trip_duration_minutes") < 24 * 60)
    ).withColumn("pace", F.col("trip_duration_minutes") / F.col("trip_distance").cast(T.DoubleType()))


@dataclass
class PaceModel:
    """Minutes per mile learned from trips: per route when the route has at
    least ``min_route_trips`` trips, else per hour of day, else overall.

    Medians (approximate sketches merged map-side) minimise the absolute
    error of the estimate and ignore the long tail of stuck meters.
    """

    by_route: DataFrame
    by_hour: DataFrame
    overall: float


def fit_pace_model(train: DataFrame, min_route_trips: int = 5, accuracy: int = 200) -> PaceModel:
    by_route = (
        train.groupBy(*S.COORDINATES)
        .agg(F.percentile_approx("pace", 0.5, accuracy).alias("route_pace"), F.count(F.lit(1)).alias("route_trips"))
        .filter(F.col("route_trips") >= min_route_trips)
        .drop("route_trips")
    )
    by_hour = train.groupBy(F.hour("tpep_pickup_datetime").alias("hour")).agg(
        F.percentile_approx("pace", 0.5, 1000).alias("hour_pace")
    )
    overall = train.agg(F.percentile_approx("pace", 0.5, 1000)).first()[0]
    return PaceModel(by_route, by_hour, float(overall) if overall is not None else 60.0 / S.ASSUMED_MPH)


def predict_minutes(df: DataFrame, model: PaceModel, time_col: str) -> DataFrame:
    """Adds ``predicted_minutes`` (double) = distance x learned pace."""
    # One row per hour of day: 24 rows at most.
    hours = F.broadcast(model.by_hour)
    joined = df.withColumn("hour", F.hour(F.col(time_col))).join(hours, "hour", "left").join(model.by_route, S.COORDINATES, "left")
    pace = F.coalesce(F.col("route_pace"), F.col("hour_pace"), F.lit(model.overall))
    return joined.withColumn("predicted_minutes", F.col("trip_distance").cast(T.DoubleType()) * pace)


def predict_missing_durations(staged: DataFrame, typed: DataFrame) -> DataFrame:
    """For raw trips missing exactly one time but with a distance, the learned
    duration next to the fixed 12 mph estimate, and the repaired time."""
    model = fit_pace_model(training_trips(staged))
    p, d, x = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"), F.col("trip_distance")
    missing = typed.filter(x.isNotNull() & (x >= 0) & (p.isNull() != d.isNull())).withColumn("__known_time", F.coalesce(p, d))
    scored = predict_minutes(missing, model, "__known_time")
    minutes = F.greatest(F.round(F.col("predicted_minutes")), F.lit(0)).cast(T.IntegerType())
    interval = F.make_dt_interval(F.lit(0), F.lit(0), minutes)
    return scored.select(
        *S.NATURAL_KEY,
        "tpep_dropoff_datetime",
        "trip_distance",
        F.round(F.col("trip_distance") * 5, 0).cast(T.IntegerType()).alias("fixed_speed_minutes"),
        minutes.alias("predicted_minutes"),
        F.when(p.isNull(), d - interval).otherwise(p).alias("predicted_pickup"),
        F.when(d.isNull(), p + interval).otherwise(d).alias("predicted_dropoff"),
    )


def duration_holdout_error(staged: DataFrame, test_fraction: float = 0.2, seed: int = 11) -> DataFrame:
    """Mean absolute error in minutes, on held-out trips, of the learned pace
    model and of the fixed 12 mph estimate. The split hashes the trip key, so
    it is reproducible and independent of partitioning."""
    data = training_trips(staged)
    draw = F.pmod(F.xxhash64(*[F.col(c) for c in S.NATURAL_KEY], F.lit(seed)), F.lit(1000))
    train = data.filter(draw >= int(test_fraction * 1000))
    test = data.filter(draw < int(test_fraction * 1000))
    scored = predict_minutes(test, fit_pace_model(train), "tpep_pickup_datetime")
    fixed = F.round(F.col("trip_distance") * 5, 0).cast(T.DoubleType())
    predicted = F.round(F.col("predicted_minutes"))
    return scored.agg(
        F.avg(F.abs(predicted - F.col("trip_duration_minutes"))).alias("model_mae"),
        F.avg(F.abs(fixed - F.col("trip_duration_minutes"))).alias("fixed_speed_mae"),
        F.count(F.lit(1)).alias("test_trips"),
    )
