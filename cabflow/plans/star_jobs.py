"""Jobs that clean the raw trips and build the star schema from them.

Each job reads ``taxi_trips_raw`` from ``data_dir``, runs the operators and,
where the job's purpose is to produce a table, writes it to a fresh folder in
the shared work area and returns the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow import schemas as S
from cabflow.operators import cleaning, reports, star
from cabflow.session import configure, new_work_dir
from cabflow.sources.tables import read_raw, write_table


def staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows built from every stamped raw row (not written)."""
    configure(spark)
    return cleaning.build_staging(read_raw(spark, data_dir))


def write_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staging once and persist it, so later steps read a written table."""
    path = new_work_dir(spark, S.STAGING_TABLE)
    return write_table(staged_trips(spark, data_dir), path)


def build_staging_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """First build of the staging table: cleaned, typed, repaired, deduplicated."""
    return write_staging(spark, data_dir)


def _write_star_table(spark: SparkSession, data_dir: str, name: str, builder) -> DataFrame:
    trips = staged_trips(spark, data_dir)
    return write_table(builder(trips), new_work_dir(spark, name))


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension of the pickup dates in the staged trips."""
    return _write_star_table(spark, data_dir, S.DIM_DATE, star.dim_date)


def build_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route dimension of the staged trips."""
    return _write_star_table(spark, data_dir, S.DIM_LOCATION, star.dim_location)


def build_dim_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment dimension of the staged trips."""
    return _write_star_table(spark, data_dir, S.DIM_PAYMENT_TYPE, star.dim_payment_type)


def build_dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor dimension of the staged trips."""
    return _write_star_table(spark, data_dir, S.DIM_VENDOR, star.dim_vendor)


def build_fact_taxi_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip fact table of the staged trips."""
    return _write_star_table(spark, data_dir, S.FACT_TRIPS, star.fact_trips)


def growth_report(spark: SparkSession, trips: DataFrame, split_months: bool = True) -> DataFrame:
    """The weekly growth report over trips, published as a temporary view."""
    report = reports.trip_volume_growth_from_trips(trips, split_months)
    if split_months:
        report.createOrReplaceTempView(S.GROWTH_VIEW)
    return report


def trip_volume_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly trips per ISO week and calendar month with week-over-week growth.

    Fact rows and calendar rows would both be derived from the same staged
    trips, so the report aggregates the trips once per day and attaches the
    calendar to those daily rows.
    """
    return growth_report(spark, staged_trips(spark, data_dir), split_months=True)


def weekly_trips_unsplit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly trips and growth per ISO week, weeks not split at month ends."""
    return growth_report(spark, staged_trips(spark, data_dir), split_months=False)
