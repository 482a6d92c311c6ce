"""Landing-folder CSV exports: listing, line reading, header binding and checks.

The exports are plain comma-separated text without quoting, with a header
line whose column names differ between files in case and order. Spark's CSV
reader binds a schema by position, so the files are read as text instead:
each file becomes numbered lines, each file's header line is turned into one
small row of column positions, and every data line picks its fields by those
positions. Files are read as splittable text and numbered split by split, so
even one very large file is spread over many tasks. Everything stays in Spark
expressions; only the list of file paths to read is known on the driver, as for
any file scan.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import schemas as S

LINE_COLUMNS = ["file_path", "line_number", "line"]
LISTING_COLUMNS = ["file_path", "file_size", "last_modified"]
TIME_TEXT = "yyyy-MM-dd HH:mm:ss"
FIELD_PADDING = " \t\r"
# Header rows are broadcast to the data lines when at most this many files are
# parsed together (one small row of positions per file).
MAX_BROADCAST_FILES = 200_000
# Columns a landing file may carry: the 19 export columns plus an optional load stamp.
BINDABLE_COLUMNS = S.RAW_CSV_COLUMNS + ["created_timestamp"]


def relative_path(full: Column, root: str) -> Column:
    """The part of a file's path below ``root``, which may name its file system or not."""
    plain = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/") + "/"
    return F.substring(full, F.locate(plain, full) + F.lit(len(plain)), F.lit(2**31 - 1))


def decoded_path(url: Column) -> Column:
    """A file's path as listed, from the URL form that file metadata has (a plus sign is itself)."""
    return F.url_decode(F.replace(url, F.lit("+"), F.lit("%2B")))


def list_landing_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every object under ``landing_dir``: path relative to it, size and modification time.

    Uses the ``binaryFile`` source without selecting ``content``, so no file
    is opened; this is a distributed listing.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(landing_dir)
        .select("path", "length", "modificationTime")
    )
    return files.select(
        relative_path(F.col("path"), landing_dir).alias("file_path"),
        F.col("length").alias("file_size"),
        F.col("modificationTime").cast(T.TimestampNTZType()).alias("last_modified"),
    )


def csv_listing(listing: DataFrame) -> DataFrame:
    """Objects whose name ends in '.csv' in any letter case (the pre-load log)."""
    return listing.filter(F.lower(F.col("file_path")).endswith(".csv")).select(*LISTING_COLUMNS)


def loadable_files(listing: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Objects the load pattern takes: names ending in ``suffix``, case-sensitive."""
    return listing.filter(F.col("file_path").endswith(suffix)).select(*LISTING_COLUMNS)


def loaded_signatures(raw: DataFrame) -> DataFrame:
    """Distinct (path, size, modification time) of every file already in raw.

    A partial aggregate: each map task emits one row per file it saw.
    """
    return raw.select(
        F.col("source_file").alias("file_path"),
        F.col("source_file_size").alias("file_size"),
        F.col("source_file_modified").alias("last_modified"),
    ).distinct()


def select_unloaded_files(listing: DataFrame, raw: DataFrame | None, suffix: str = ".csv") -> DataFrame:
    """Files the next load takes: matching the pattern, and whose path, size and
    time match no loaded raw row. An overwritten file (same path, new size or
    time) is selected again; a failed load left no rows, so it is retried."""
    candidates = loadable_files(listing, suffix)
    if raw is None:
        return candidates
    return candidates.join(loaded_signatures(raw), LISTING_COLUMNS, "left_anti")


def number_lines(rows: DataFrame, broadcast_splits: bool = True) -> DataFrame:
    """Exact 1-based line numbers for lines read split by split.

    ``rows`` holds ``file_path``, ``block`` (the split's start offset in its
    file) and ``line``. Lines keep their order within a split, so a
    monotonically increasing id numbers them inside the split; a small table of
    per-split line counts, summed over the earlier splits of the same file,
    gives each split's first line number. No step gathers a file's lines in one
    place, so a single huge file is still read by many tasks.
    """
    with_id = rows.withColumn("__id", F.monotonically_increasing_id())
    splits = with_id.groupBy("file_path", "block").agg(F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("__offset", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    joined = with_id.join(F.broadcast(splits) if broadcast_splits else splits, ["file_path", "block"])
    number = F.col("__offset") + (F.col("__id") - F.col("__first")) + 1
    return joined.select("file_path", number.cast(T.IntegerType()).alias("line_number"), "line")


def read_landing_lines(spark: SparkSession, landing_dir: str, file_paths: Sequence[str]) -> DataFrame:
    """Numbered lines of the given files (paths relative to ``landing_dir``).

    Files are read as splittable text, cut only at '\n' (a '\r' before it
    stays on the line, and a final newline adds no empty line), and numbered
    with ``number_lines``. The split table has a row per file split, bounded
    by the number of files and their size, and is broadcast when the number
    of files is within ``MAX_BROADCAST_FILES``.
    """
    root = landing_dir.rstrip("/")
    full_paths = [f"{root}/{p}" for p in file_paths]
    text = spark.read.option("lineSep", "\n").text(full_paths)
    rel = relative_path(decoded_path(F.col("_metadata.file_path")), root)
    rows = text.select(rel.alias("file_path"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    return number_lines(rows, broadcast_splits=len(file_paths) <= MAX_BROADCAST_FILES)


def clean_field(c: Column) -> Column:
    """A field without surrounding spaces, tabs and carriage returns."""
    return F.trim(c, F.lit(FIELD_PADDING))


def split_fields(line: Column) -> Column:
    """Comma-separated fields (no quoting), trailing empty fields kept."""
    return F.split(line, ",", -1)


def header_layout(lines: DataFrame, columns: Sequence[str] = BINDABLE_COLUMNS) -> DataFrame:
    """Per file: the header's field count and the 1-based position of each
    bindable column (0 when absent), matched by trimmed, lower-cased name."""
    names = F.transform(split_fields(F.col("line")), lambda x: F.lower(clean_field(x)))
    headers = lines.filter(F.col("line_number") == 1).select("file_path", names.alias("names"))
    return headers.select(
        "file_path",
        F.size("names").alias("header_fields"),
        *[F.array_position(F.col("names"), F.lit(c)).cast(T.IntegerType()).alias(f"pos_{c}") for c in columns],
    )


def bind_lines(
    lines: DataFrame, broadcast_headers: bool = True, columns: Sequence[str] = BINDABLE_COLUMNS, places: Sequence[str] = ()
) -> DataFrame:
    """Data lines with their fields bound to column names by each file's header.

    Output: file_path, line_number, line, field_count, header_fields and one
    trimmed text column per bindable column (NULL when the header lacks it). For
    the columns in ``places``, pos_COLUMN tells where the header has them.
    """
    layout = header_layout(lines, columns)
    data = lines.filter(F.col("line_number") > 1).withColumn("fields", split_fields(F.col("line")))
    joined = data.join(F.broadcast(layout) if broadcast_headers else layout, "file_path")
    bound = [
        F.when(F.col(f"pos_{c}") > 0, clean_field(F.try_element_at(F.col("fields"), F.col(f"pos_{c}")))).alias(c)
        for c in columns
    ]
    return joined.select(
        "file_path",
        "line_number",
        "line",
        F.size("fields").alias("field_count"),
        "header_fields",
        *bound,
        *[f"pos_{c}" for c in places],
    )


def null_token(c: Column, tokens: Sequence[str] = S.NULL_TOKENS) -> Column:
    """NULL where the value, trimmed of spaces, is one of the null tokens (exact case)."""
    return F.when(~F.trim(c).isin(list(tokens)), c)


def normalize_null_tokens(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn null tokens into NULL in every string column (or the given ones)."""
    targets = set(columns) if columns is not None else {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[(null_token(F.col(c)) if c in targets else F.col(c)).alias(c) for c in df.columns])


def parse_time(c: Column) -> Column:
    """Strict 'yyyy-MM-dd HH:mm:ss' parse to TIMESTAMP_NTZ; NULL when invalid."""
    return F.try_to_timestamp(c, F.lit(TIME_TEXT)).cast(T.TimestampNTZType())


def wrong_time(column: str) -> Column:
    """The column holds text that is no valid time."""
    text = null_token(F.col(column))
    return text.isNotNull() & parse_time(text).isNull()


def rejection_reason(time_columns: Sequence[str] = S.RAW_TIME_COLUMNS) -> Column:
    """'field_count', 'bad_timestamp' or NULL for a bound line."""
    bad_time = None
    for c in time_columns:
        cond = wrong_time(c)
        bad_time = cond if bad_time is None else bad_time | cond
    return F.when(F.col("field_count") != F.col("header_fields"), F.lit("field_count")).when(bad_time, F.lit("bad_timestamp"))


def quarantine_lines(bound: DataFrame) -> DataFrame:
    """Rejected data lines: file_path, line_number, reason, original line."""
    return (
        bound.withColumn("reason", rejection_reason())
        .filter(F.col("reason").isNotNull())
        .select("file_path", "line_number", "reason", "line")
    )


def parse_by_header(lines: DataFrame, broadcast_headers: bool = True) -> DataFrame:
    """Data lines whose field count equals their header's, as the 19 raw text
    columns (trimmed, null tokens not yet applied)."""
    bound = bind_lines(lines, broadcast_headers)
    ok = bound.filter(F.col("field_count") == F.col("header_fields"))
    return ok.select("file_path", "line_number", *S.RAW_CSV_COLUMNS)


def accepted_rows(bound: DataFrame) -> DataFrame:
    """Bound lines a load accepts, typed as raw rows (text, times parsed)."""
    ok = bound.filter(rejection_reason().isNull())
    out = []
    for c in BINDABLE_COLUMNS:
        v = null_token(F.col(c))
        out.append((parse_time(v) if c in S.RAW_TIME_COLUMNS else v).alias(c))
    return ok.select("file_path", "line_number", *out)


def stamp_load_time(raw: DataFrame, now) -> DataFrame:
    """Rows without a load stamp get ``now``; stamps already set stay."""
    stamp = F.coalesce(F.col(S.LOAD_STAMP), F.lit(now).cast(T.TimestampNTZType()))
    return raw.select(*[(stamp if c == S.LOAD_STAMP else F.col(c)).alias(c) for c in raw.columns])


def validate_headers(lines: DataFrame, columns: Sequence[str] = S.RAW_CSV_COLUMNS) -> DataFrame:
    """Per file: header field count, raw columns missing (schema order), unknown
    names (lower-cased, header order), whether known names are out of schema
    order, and whether the file is loadable (no raw column named twice)."""
    expected = F.array(*[F.lit(c) for c in columns])
    names = F.transform(split_fields(F.col("line")), lambda x: F.lower(clean_field(x)))
    headers = lines.filter(F.col("line_number") == 1).select("file_path", names.alias("names"))
    known = F.filter(F.col("names"), lambda n: F.array_contains(expected, n))
    in_schema_order = F.filter(expected, lambda c: F.array_contains(F.col("names"), c))
    return headers.select(
        "file_path",
        F.size("names").cast(T.IntegerType()).alias("field_count"),
        F.filter(expected, lambda c: ~F.array_contains(F.col("names"), c)).alias("missing"),
        F.filter(F.col("names"), lambda n: ~F.array_contains(expected, n)).alias("unknown"),
        (F.array_distinct(known) != in_schema_order).alias("reordered"),
        (F.size(known) == F.size(F.array_distinct(known))).alias("loadable"),
    )


def freshness_lag(raw: DataFrame) -> DataFrame:
    """Files per load stamp and their least, mean and greatest age in hours when loaded.

    A file counts once per load however many rows it has; its age is negative if
    it was modified after the load stamp. Unstamped rows are ignored.
    """
    stamped = raw.filter(F.col(S.LOAD_STAMP).isNotNull())
    files = stamped.select(S.LOAD_STAMP, "source_file", "source_file_size", "source_file_modified").distinct()
    hours = F.timestamp_diff("MICROSECOND", F.col("source_file_modified"), F.col(S.LOAD_STAMP)) / F.lit(3.6e9)
    return files.withColumn("hours", hours).groupBy(S.LOAD_STAMP).agg(
        F.count("*").alias("files"),
        F.min("hours").alias("min_lag_hours"),
        F.avg("hours").alias("avg_lag_hours"),
        F.max("hours").alias("max_lag_hours"),
    )
