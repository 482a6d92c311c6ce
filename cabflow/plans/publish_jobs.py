"""Jobs that publish trips: checked ones for the core table, and grouped ones for outside readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow import schemas as S
from cabflow.operators import flows
from cabflow.plans import warehouse
from cabflow.plans.star_jobs import staged_trips
from cabflow.session import new_work_dir
from cabflow.sources.tables import write_table
from cabflow.sources.versions import TableLog


def publish_checked_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which staged trips reach core, and which checks keep the others out."""
    trips = staged_trips(spark, data_dir)
    log = TableLog(spark, new_work_dir(spark, "checked"))
    judged = warehouse.publish_checked_trips(log, trips)
    log.commit()
    return judged.select(*S.NATURAL_KEY, (F.col("failed_checks") == "").alias("published"), "failed_checks")


def publish_anonymous_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between areas for outside readers; no row covers fewer than ten trips.

    The finest groups are written first, as every level is made from them.
    """
    finest = write_table(flows.finest_groups(staged_trips(spark, data_dir)), new_work_dir(spark, "finest_flows"))
    return write_table(flows.anonymous_flows(finest), new_work_dir(spark, "anonymous_flows"))
