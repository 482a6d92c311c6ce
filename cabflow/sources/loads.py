"""Landing files into a logged raw table, with a record of every file.

Which files are loaded follows from that record, so a run reads no stored trip
rows to find out. Rows of earlier loads stay in their files: rows that still lack
a load stamp are copied to a new folder with one, and the old copies no longer
count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import schemas as S
from cabflow.sources import landing as L
from cabflow.sources.ingest import landing_rows
from cabflow.sources.versions import Part, TableLog

RAW = S.RAW_TABLE
FILES = "loaded_files"
HISTORY = "load_history"
REJECTED = "rejected_lines"

HISTORY_COLUMNS = [
    "file_name",
    "file_size",
    "last_load_time",
    "status",
    "row_count",
    "row_parsed",
    "error_count",
    "first_error_message",
    "first_error_line_number",
    "first_error_column_name",
]


@dataclass
class Load:
    """What one load changed: ``added`` and ``removed`` are raw rows, or None."""

    files: list[str]
    added: DataFrame | None = None
    removed: DataFrame | None = None


def adopt_raw(log: TableLog, raw_path: str, history_path: str | None = None) -> None:
    """Take over a raw table, and a load history if there is one, where they are.

    The raw table is read once, for the files it came from.
    """
    log.tables[RAW] = [Part(raw_path)]
    raw = log.read(RAW)
    log.replace(FILES, L.loaded_signatures(raw))
    log.notes["raw_rows"] = str(raw.count())
    log.notes["unstamped"] = str(not raw.filter(F.col(S.LOAD_STAMP).isNull()).isEmpty())
    if history_path:
        log.tables[HISTORY] = [Part(history_path)]


def file_history(lines: DataFrame, bound: DataFrame, files: DataFrame, now) -> DataFrame:
    """One row per file read: its lines, its rejected ones and the first of these.

    The column of the first error is the leftmost one with a wrong time; a line
    with a wrong number of fields names none. ``bound`` has the places of the time
    columns.
    """
    wrong = [F.when(L.wrong_time(c), F.struct(F.col(f"pos_{c}").alias("at"), F.lit(c).alias("name"))) for c in S.RAW_TIME_COLUMNS]
    reason = L.rejection_reason()
    column = F.when(reason == "bad_timestamp", F.array_min(F.array_compact(F.array(*wrong)))["name"])
    message = F.when(reason == "field_count", F.concat(F.lit("the line has "), "field_count", F.lit(" fields, the header "), "header_fields"))
    message = message.otherwise(F.concat(F.lit("no valid time in column "), column))
    judged = bound.select("file_path", "line_number", reason.isNotNull().alias("bad"), message.alias("message"), column.alias("column"))
    first = F.min(F.when(F.col("bad"), F.struct("line_number", "message", "column"))).alias("first")
    counts = judged.groupBy("file_path").agg(F.count("*").alias("parsed"), F.count_if("bad").alias("errors"), first)
    held = lines.filter("line_number = 1").select("file_path")
    whole = files.join(held, "file_path").join(counts, "file_path", "left").fillna(0, ["parsed", "errors"])
    status = F.when(F.col("errors") == 0, "LOADED").when(F.col("errors") == F.col("parsed"), "LOAD_FAILED").otherwise("PARTIALLY_LOADED")
    return whole.select(
        F.col("file_path").alias("file_name"),
        "file_size",
        F.lit(now).cast(T.TimestampNTZType()).alias("last_load_time"),
        status.alias("status"),
        (F.col("parsed") - F.col("errors")).alias("row_count"),
        F.col("parsed").alias("row_parsed"),
        F.col("errors").alias("error_count"),
        F.col("first.message").alias("first_error_message"),
        F.col("first.line_number").cast("long").alias("first_error_line_number"),
        F.col("first.column").alias("first_error_column_name"),
    )


def stamp_loose_rows(log: TableLog, now) -> DataFrame | None:
    """Give raw rows without a load stamp the time ``now``, without a change to the files of the others."""
    if log.notes.get("unstamped") != "True":
        return None
    loose = log.read(RAW).filter(F.col(S.LOAD_STAMP).isNull())
    log.restrict(RAW, f"{S.LOAD_STAMP} IS NOT NULL")
    log.notes["unstamped"] = "False"
    return log.add(RAW, L.stamp_load_time(loose.select(*S.RAW_COLUMNS), now))


def sql_list(values: list[str]) -> str:
    escaped = (v.replace("\\", "\\\\").replace("'", "\\'") for v in values)
    return ", ".join(f"'{v}'" for v in escaped)


def load_files(log: TableLog, landing_dir: str, now, listing: DataFrame | None = None, replace: bool = False) -> Load:
    """Append the rows of every new landing file; nothing counts until the log is committed.

    A file is new if no file of its path, size and time has rows in the raw table.
    So a file that had no valid line is tried again. With ``replace``, a file takes
    the place of all earlier rows of its path, if it brings at least one row;
    without it, they stay beside the new ones.
    """
    spark = log.spark
    before = log.read(RAW)
    stamped = stamp_loose_rows(log, now)
    on_disk = L.list_landing_files(spark, landing_dir)
    listed = on_disk if listing is None else listing.select(*L.LISTING_COLUMNS).join(on_disk.select("file_path"), "file_path", "left_semi")
    known = log.read(FILES)
    new = L.loadable_files(listed)
    todo = (new if known is None else new.join(known, L.LISTING_COLUMNS, "left_anti")).collect()
    if not todo:
        return Load([], stamped)
    files = spark.createDataFrame(todo, new.schema)
    small = len(todo) <= L.MAX_BROADCAST_FILES
    paths = sorted(row["file_path"] for row in todo)
    lines = L.read_landing_lines(spark, landing_dir, paths)
    bound = L.bind_lines(lines, broadcast_headers=small, places=S.RAW_TIME_COLUMNS).persist()
    try:
        history = log.add(HISTORY, file_history(lines, bound, files, now).select(*HISTORY_COLUMNS))
        log.add(REJECTED, L.quarantine_lines(bound).withColumn("last_load_time", F.lit(now).cast(T.TimestampNTZType())))
        loaded = [row[0] for row in history.filter("row_count > 0").select("file_name").collect()]
        removed = None
        if replace and loaded and before is not None:
            removed = before.filter(F.col("source_file").isin(loaded))
            log.restrict(RAW, f"coalesce(source_file NOT IN ({sql_list(loaded)}), true)")
            known = known.filter(~F.col("file_path").isin(loaded))
        added = log.add(RAW, landing_rows(bound, files, now, small))
    finally:
        bound.unpersist()
    taken = files.join(history.filter("row_count > 0").select(F.col("file_name").alias("file_path")), "file_path", "left_semi").select(*L.LISTING_COLUMNS)
    log.replace(FILES, taken if known is None else known.unionByName(taken))
    gone = removed.count() if removed is not None else 0
    log.notes["raw_rows"] = str(int(log.notes.get("raw_rows", 0)) + added.count() - gone)
    return Load(paths, added if stamped is None else added.unionByName(stamped), removed)
