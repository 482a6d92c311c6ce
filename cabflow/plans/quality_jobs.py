"""Data-quality jobs over the cleaned trips and the star schema built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow import schemas as S
from cabflow.functions.calendar import date_key, pickup_date
from cabflow.functions.keys import location_key
from cabflow.operators import quality, reports, star
from cabflow.plans.pipeline import STAR_BUILDERS
from cabflow.plans.star_jobs import staged_trips, write_staging
from cabflow.session import configure, new_work_dir
from cabflow.sources.tables import write_table


def star_tables(trips: DataFrame) -> dict[str, DataFrame]:
    """Staging, core, the four dimensions, the fact and the weekly report, all
    derived from the same cleaned trips."""
    fact = star.fact_trips(trips)
    dim_date = star.dim_date(trips)
    return {
        S.STAGING_TABLE: trips,
        S.CORE_TABLE: trips,
        S.DIM_DATE: dim_date,
        S.DIM_LOCATION: star.dim_location(trips),
        S.DIM_PAYMENT_TYPE: star.dim_payment_type(trips),
        S.DIM_VENDOR: star.dim_vendor(trips),
        S.FACT_TRIPS: fact,
        S.GROWTH_VIEW: reports.trip_volume_growth(fact, dim_date),
    }


def written_star_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """``star_tables`` with staging and the dimensions written once, as several checks read each.

    The fact stays a projection of the written staging table: each check of it
    reads only the columns that its key is made of.
    """
    trips = write_staging(spark, data_dir)
    dims = {name: write_table(STAR_BUILDERS[name](trips), new_work_dir(spark, name)) for name in star.DIM_KEYS}
    fact = star.fact_trips(trips)
    report = reports.trip_volume_growth(fact, dims[S.DIM_DATE])
    return {S.STAGING_TABLE: trips, S.CORE_TABLE: trips, **dims, S.FACT_TRIPS: fact, S.GROWTH_VIEW: report}


def quality_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 87 declared checks, one result row each, failing or not."""
    return quality.quality_report(written_star_tables(spark, data_dir))


def check_not_null_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every staging column declared not null."""
    trips = staged_trips(spark, data_dir)
    cols = [c for c in S.TRIP_COLUMNS if c != "passenger_count"]
    counts = trips.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    entries = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {entries}) AS (column_name, null_rows)")


def _natural_key_violations(spark: SparkSession, data_dir: str, condition, *extra: str) -> DataFrame:
    trips = staged_trips(spark, data_dir)
    return trips.filter(condition).select(*S.NATURAL_KEY, *extra)


def check_accepted_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips with a vendor other than 1 or 2."""
    return _natural_key_violations(spark, data_dir, quality.accepted_values_violation("vendor_id", S.ACCEPTED_VENDORS))


def check_passenger_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips with a passenger count outside 0-9."""
    return _natural_key_violations(spark, data_dir, quality.between_violation("passenger_count", *S.PASSENGER_RANGE), "passenger_count")


def check_dropoff_not_before_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips whose dropoff precedes the pickup."""
    violation = quality.expression_violation("tpep_dropoff_datetime >= tpep_pickup_datetime")
    return _natural_key_violations(spark, data_dir, violation, "tpep_dropoff_datetime")


def check_pickup_strictly_before_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips whose dropoff is not strictly after the pickup."""
    return _natural_key_violations(spark, data_dir, quality.pickup_before_dropoff_violation(), "tpep_dropoff_datetime")


def check_non_zero_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per staged trip and coordinate column equal to zero."""
    trips = staged_trips(spark, data_dir)
    entries = ", ".join(f"'{c}', `{c}` = 0" for c in S.COORDINATES)
    long = trips.selectExpr(*[f"`{k}`" for k in S.NATURAL_KEY], f"stack(4, {entries}) AS (column_name, is_zero)")
    return long.filter(F.coalesce(F.col("is_zero"), F.lit(False))).select(*S.NATURAL_KEY, "column_name")


def check_unique_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys repeated when each dimension is built as a literal DISTINCT over
    (key, load stamp): a key loaded at two stamps appears twice."""
    trips = staged_trips(spark, data_dir)
    keyed = trips.select(
        date_key(pickup_date("tpep_pickup_datetime")).cast("string").alias(S.DIM_DATE),
        location_key().alias(S.DIM_LOCATION),
        F.col("payment_type").cast("string").alias(S.DIM_PAYMENT_TYPE),
        F.col("vendor_id").cast("string").alias(S.DIM_VENDOR),
        S.LOAD_STAMP,
    )
    entries = ", ".join(f"'{d}', `{d}`" for d in (S.DIM_DATE, S.DIM_LOCATION, S.DIM_PAYMENT_TYPE, S.DIM_VENDOR))
    long = keyed.selectExpr(f"stack(4, {entries}) AS (dimension, key_value)", S.LOAD_STAMP)
    distinct_rows = long.filter(F.col("key_value").isNotNull()).distinct()
    return (
        distinct_rows.groupBy("dimension", "key_value")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def check_fact_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact key values with no dimension row, and the fact rows holding each."""
    tables = star_tables(write_staging(spark, data_dir))
    fact = tables[S.FACT_TRIPS]
    parts = []
    for column, dim, parent_column in (
        ("vendor_id", S.DIM_VENDOR, "vendor_id"),
        ("payment_type_id", S.DIM_PAYMENT_TYPE, "payment_type_id"),
        ("date_id", S.DIM_DATE, "date_id"),
        ("location_id", S.DIM_LOCATION, "location_id"),
    ):
        orphans = quality.orphan_keys(fact, column, tables[dim], parent_column)
        parts.append(orphans.select(F.lit(column).alias("column_name"), F.col("__key").cast("string").alias("key_value"), "orphan_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_written_tables(spark: SparkSession, table_paths: dict[str, str]) -> DataFrame:
    """Run the declared checks over tables already written by the pipeline.

    ``table_paths`` maps each checked table name (staging, core, the four
    dimensions, the fact and the weekly report) to its folder; a name mapped
    to the same folder as another is read and checked once.
    """
    configure(spark)
    read: dict[str, DataFrame] = {}
    tables = {}
    for name, path in table_paths.items():
        if path not in read:
            read[path] = spark.read.parquet(path)
        tables[name] = read[path]
    return quality.quality_report(tables)
