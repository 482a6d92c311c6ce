"""Jobs that rebuild staging load by load from the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.plans import pipeline, quality_history, revenue
from cabflow.session import configure, new_work_dir
from cabflow.sources.tables import read_raw
from cabflow.sources.versions import TableLog


def replay_loads_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rebuilt by applying each load in stamp order as an incremental run."""
    configure(spark)
    staging, _ = pipeline.replay_loads(spark, read_raw(spark, data_dir), new_work_dir(spark, "replay"))
    return staging


def passenger_mean_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passenger imputation mean each load used, and its zero counts, when
    staging is built load by load."""
    configure(spark)
    _, log = pipeline.replay_loads(spark, read_raw(spark, data_dir), new_work_dir(spark, "replay"))
    return spark.createDataFrame(log, pipeline.REPLAY_SCHEMA)


def weekly_revenue_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each load added to and corrected in the trips and revenue of each week."""
    log = TableLog(spark, new_work_dir(spark, "revenue"))
    revenue.update_weekly_revenue(log, read_raw(spark, data_dir))
    results = log.read(revenue.WEEKLY_REVENUE)
    return spark.createDataFrame([], revenue.RESULT_SCHEMA) if results is None else results


def quality_suite_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """All declared checks after every load, and what each load changed in them."""
    log = TableLog(spark, new_work_dir(spark, "quality"))
    quality_history.update_quality_history(log, read_raw(spark, data_dir))
    results = log.read(quality_history.QUALITY_BY_LOAD)
    return spark.createDataFrame([], quality_history.RESULT_SCHEMA) if results is None else results
