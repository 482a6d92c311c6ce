"""Jobs over the landing listing, landing file lines and the load history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.session import configure
from cabflow.sources import landing as L
from cabflow.sources.tables import read_raw, read_table

DEFAULT_HISTORY_NOW = dt.datetime(2016, 3, 5, 0, 0, 0)
LOADED_STATUSES = ["LOADED", "PARTIALLY_LOADED"]


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "landing_files")


def _csv_lines(spark: SparkSession, data_dir: str, suffix: str = ".csv") -> tuple[DataFrame, bool]:
    """Lines of loadable files, and whether their header rows may be broadcast
    (checked against the number of listed files)."""
    configure(spark)
    lines = read_table(spark, data_dir, "landing_lines").filter(F.col("file_path").endswith(suffix))
    n_files = L.loadable_files(_listing(spark, data_dir), suffix).count()
    return lines.select(*L.LINE_COLUMNS), n_files <= L.MAX_BROADCAST_FILES


def list_landing_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing objects ending in '.csv' in any case, for the pre-load log."""
    return L.csv_listing(_listing(spark, data_dir))


def select_unloaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files the next load takes: '.csv' files whose listing matches no raw row."""
    return L.select_unloaded_files(_listing(spark, data_dir), read_raw(spark, data_dir))


def recent_load_history(spark: SparkSession, data_dir: str, now=DEFAULT_HISTORY_NOW, days: int = 7) -> DataFrame:
    """Files any load attempt touched in the ``days`` before ``now``."""
    configure(spark)
    history = read_table(spark, data_dir, "load_history")
    start = now - dt.timedelta(days=days)
    t = F.col("last_load_time")
    return history.filter((t >= F.lit(start)) & (t <= F.lit(now))).select("file_name").distinct()


def load_freshness_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load stamp, the hours between each loaded file's modification and its load."""
    return L.freshness_lag(read_raw(configure(spark), data_dir))


def parse_landing_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines of loadable files bound to the raw columns by header name."""
    lines, small = _csv_lines(spark, data_dir)
    return L.parse_by_header(lines, broadcast_headers=small)


def quarantine_bad_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines a load rejects, with the reason."""
    lines, small = _csv_lines(spark, data_dir)
    return L.quarantine_lines(L.bind_lines(lines, broadcast_headers=small))


def validate_landing_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loadable file's header checked against the raw columns."""
    lines, _ = _csv_lines(spark, data_dir)
    return L.validate_headers(lines)


def load_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load attempts by status and first error column."""
    configure(spark)
    history = read_table(spark, data_dir, "load_history")
    return history.groupBy("status", "first_error_column_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.countDistinct("file_name").alias("files"),
        F.sum("row_count").cast("bigint").alias("rows_loaded"),
        F.sum("error_count").cast("bigint").alias("rows_rejected"),
    )


def overwritten_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files whose size or time differs from every version loaded under
    their name, with the latest loaded version's size and time."""
    listing = _listing(spark, data_dir)
    versions = L.loaded_signatures(read_raw(spark, data_dir)).select(
        F.col("file_path"), F.col("file_size").alias("loaded_size"), F.col("last_modified").alias("loaded_modified")
    )
    joined = listing.join(versions, "file_path")
    same = (F.col("loaded_size") == F.col("file_size")) & (F.col("loaded_modified") == F.col("last_modified"))
    per_file = joined.groupBy("file_path", "file_size", "last_modified").agg(
        F.max(same.cast("int")).alias("matched"),
        F.max_by("loaded_size", "loaded_modified").alias("loaded_size"),
        F.max("loaded_modified").alias("loaded_modified"),
    )
    return per_file.filter(F.col("matched") == 0).select(
        "file_path", "file_size", "last_modified", "loaded_size", "loaded_modified"
    )


def file_lineage_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded file: raw rows held versus rows the load history reports."""
    configure(spark)
    raw = read_raw(spark, data_dir)
    history = read_table(spark, data_dir, "load_history")
    held = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("raw_rows"))
    reported = history.groupBy(F.col("file_name").alias("source_file")).agg(
        F.coalesce(F.sum(F.when(F.col("status").isin(LOADED_STATUSES), F.col("row_count"))), F.lit(0))
        .cast("bigint")
        .alias("reported_rows"),
        F.count(F.lit(1)).alias("attempts"),
    )
    joined = held.join(reported, "source_file", "left")
    return joined.select(
        "source_file",
        "raw_rows",
        F.coalesce("reported_rows", F.lit(0)).cast("bigint").alias("reported_rows"),
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        (F.col("raw_rows") == F.coalesce("reported_rows", F.lit(0))).alias("matches"),
    )
