"""Load new landing CSV files into the raw trips table, each file once."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import schemas as S
from cabflow.session import configure
from cabflow.sources import landing as L
from cabflow.sources.tables import path_exists


@dataclass
class IngestResult:
    """What one load did."""

    appended: DataFrame
    rejected: DataFrame
    raw_path: str
    raw_row_count: int
    loaded_files: list[str] = field(default_factory=list)


def read_raw_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The raw table, or None when there is none yet; an unreadable or incomplete one raises."""
    return spark.read.parquet(path).select(*S.RAW_COLUMNS) if path_exists(spark, path) else None


def _empty_raw(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], S.RAW_SCHEMA)


def landing_rows(bound: DataFrame, files: DataFrame, now, broadcast_files: bool = True) -> DataFrame:
    """Accepted lines as raw rows: text columns, parsed times, the load stamp
    (``now`` unless the file supplies one) and the source file's listing."""
    rows = L.accepted_rows(bound)
    listing = files.select(
        F.col("file_path"),
        F.col("file_size").alias("source_file_size"),
        F.col("last_modified").alias("source_file_modified"),
    )
    joined = rows.join(F.broadcast(listing) if broadcast_files else listing, "file_path")
    stamp = F.coalesce(F.col(S.LOAD_STAMP), F.lit(now).cast(T.TimestampNTZType()))
    out = [
        *[F.col(c) for c in S.RAW_CSV_COLUMNS],
        stamp.alias(S.LOAD_STAMP),
        F.col("file_path").alias("source_file"),
        F.col("source_file_size").cast(T.LongType()),
        F.col("source_file_modified").cast(T.TimestampNTZType()),
    ]
    return joined.select(*out)


def ingest_landing_files(
    spark: SparkSession,
    landing_dir: str,
    raw_path: str,
    now,
    listing: DataFrame | None = None,
    out_raw_path: str | None = None,
    quarantine_path: str | None = None,
    suffix: str = ".csv",
) -> IngestResult:
    """Append every new landing file to the raw table and report the load.

    * ``listing`` is the landing listing (path relative to ``landing_dir``,
      size, modification time); by default the folder is listed with Spark.
      Listed files that do not exist are skipped.
    * A file is new when its (path, size, time) matches no raw row, so a
      repeated run loads nothing and an overwritten file loads again.
    * Rejected lines (wrong field count, invalid time text) are appended to
      ``quarantine_path`` with their reason; the rest of the file loads.
    * Rows are stamped with ``now`` before they are written, so every
      appended row carries its load time. If the raw table still holds
      unstamped rows they are stamped too; that rewrites the table, so the
      result then goes to ``out_raw_path``. Otherwise rows are appended in
      place (or copied with the table to ``out_raw_path`` when given).
    """
    configure(spark)
    raw = read_raw_if_exists(spark, raw_path)
    on_disk = L.list_landing_files(spark, landing_dir).select("file_path")
    listed = listing.select(*L.LISTING_COLUMNS) if listing is not None else L.list_landing_files(spark, landing_dir)
    todo_df = L.select_unloaded_files(listed, raw, suffix).join(on_disk, "file_path", "left_semi")
    todo = todo_df.collect()
    paths = sorted(r["file_path"] for r in todo)

    has_unstamped = raw is not None and not raw.filter(F.col(S.LOAD_STAMP).isNull()).isEmpty()
    target = out_raw_path or raw_path
    if has_unstamped and target == raw_path:
        raise ValueError("the raw table holds unstamped rows; pass out_raw_path for the stamped copy")
    if target != raw_path and raw is not None:
        L.stamp_load_time(raw, now).write.mode("errorifexists").parquet(target)

    rejected = spark.createDataFrame([], "file_path string, line_number int, reason string, line string")
    if paths:
        files = spark.createDataFrame(todo, todo_df.schema)
        small = len(paths) <= L.MAX_BROADCAST_FILES
        lines = L.read_landing_lines(spark, landing_dir, paths)
        bound = L.bind_lines(lines, broadcast_headers=small).persist()
        try:
            rejected = L.quarantine_lines(bound)
            if quarantine_path:
                rejected.write.mode("append").parquet(quarantine_path)
                rejected = spark.read.parquet(quarantine_path).join(files.select("file_path"), "file_path", "left_semi")
            landing_rows(bound, files, now, small).write.mode("append").parquet(target)
        finally:
            bound.unpersist()
        table = spark.read.parquet(target).select(*S.RAW_COLUMNS)
        signatures = files.select(
            F.col("file_path").alias("source_file"),
            F.col("file_size").alias("source_file_size"),
            F.col("last_modified").alias("source_file_modified"),
        )
        appended = table.join(F.broadcast(signatures) if small else signatures, ["source_file", "source_file_size", "source_file_modified"], "left_semi")
    else:
        if raw is None:
            _empty_raw(spark).write.mode("errorifexists").parquet(target)
        table = spark.read.parquet(target).select(*S.RAW_COLUMNS)
        appended = _empty_raw(spark)
    return IngestResult(
        appended=appended.select(*S.RAW_COLUMNS),
        rejected=rejected,
        raw_path=target,
        raw_row_count=table.count(),
        loaded_files=paths,
    )
