"""Incremental pipeline steps: raw -> staging -> core -> star schema.

Every step reads the previous state of its target, takes only source rows
stamped after the target's high-water mark, and writes the next state to a
new folder (tables are never modified in place). Passing the returned path
as the next run's previous state chains the runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow import schemas as S
from cabflow.operators import cleaning, incremental, replay, star
from cabflow.session import configure, new_work_dir
from cabflow.sources.tables import path_exists, write_table


REPLAY_SCHEMA = "created_timestamp timestamp_ntz, mean_before decimal(11,1), zero_counts bigint"


def read_if_exists(spark: SparkSession, path: str | None) -> DataFrame | None:
    """A table folder read back, or None when it does not exist (yet).

    A folder that is there but cannot be read raises.
    """
    return spark.read.parquet(path) if path and path_exists(spark, path) else None


def staging_increment(raw: DataFrame, previous: DataFrame | None) -> tuple[DataFrame, object, int]:
    """Cleaned raw rows stamped after the staging mark, the passenger mean used,
    and an upper bound of the increment's size.

    The mark is read from the previous staging table (None when absent or
    empty, which means no lower bound). Zero passenger counts take the mean
    of the previous staging table, or of the incoming typed rows when there is
    no history. The bound is the number of raw rows after the mark: a count
    whose filter is pushed into the scan, so old row groups are skipped.
    """
    mark = incremental.high_water_mark(previous)
    after = incremental.rows_after_mark(raw.select(*S.RAW_COLUMNS), mark)
    typed = cleaning.cast_trips(after)
    mean = cleaning.passenger_mean(previous, typed)
    return cleaning.clean_trips(typed, mean), mean, after.count()


def apply_increment(
    spark: SparkSession,
    previous: DataFrame | None,
    increment: DataFrame,
    keys: list[str],
    out_path: str,
    bound: int,
    null_safe: bool = True,
) -> DataFrame:
    """Upsert an increment of at most ``bound`` rows into the previous state and
    write the next state; small increments have their keys broadcast."""
    if previous is None:
        return write_table(increment, out_path)
    nxt = incremental.upsert(previous.select(*increment.columns), increment, keys, null_safe=null_safe, increment_rows=bound)
    return write_table(nxt.select(*increment.columns), out_path)


def update_staging(spark: SparkSession, raw: DataFrame, previous_path: str | None, out_path: str) -> DataFrame:
    """Clean raw rows loaded after staging's mark and upsert them by natural key
    (NULL key parts equal). Writes the next staging table to ``out_path``.

    When the increment is small its keys are broadcast, so the existing
    staging table is read once and never shuffled.
    """
    configure(spark)
    previous = read_if_exists(spark, previous_path)
    increment, _, bound = staging_increment(raw, previous)
    return apply_increment(spark, previous, increment.select(*S.TRIP_COLUMNS), S.NATURAL_KEY, out_path, bound)


def update_core(spark: SparkSession, staging: DataFrame, previous_path: str | None, out_path: str) -> DataFrame:
    """Copy staging rows loaded after core's mark into core, replacing rows of
    equal natural key. No value is transformed."""
    configure(spark)
    previous = read_if_exists(spark, previous_path)
    mark = incremental.high_water_mark(previous)
    increment = incremental.rows_after_mark(staging.select(*S.TRIP_COLUMNS), mark)
    return apply_increment(spark, previous, increment, S.NATURAL_KEY, out_path, increment.count())


STAR_BUILDERS = {
    S.DIM_DATE: star.dim_date,
    S.DIM_LOCATION: star.dim_location,
    S.DIM_PAYMENT_TYPE: star.dim_payment_type,
    S.DIM_VENDOR: star.dim_vendor,
    S.FACT_TRIPS: star.fact_trips,
}


def refresh_star(
    spark: SparkSession,
    core: DataFrame,
    previous: dict[str, str | None],
    out: dict[str, str],
    work_path: str,
) -> dict[str, DataFrame]:
    """Update the four dimensions and the fact from core rows loaded since each
    table's own latest ``updated_ts``.

    Core is read once, from the oldest of the five marks, and the increment is
    written to ``work_path`` so all five builders read it without rescanning
    core. Dimensions upsert on their key with NULL equal to NULL; the fact
    upserts on ``trip_id`` with plain equality, so NULL trip ids append.
    """
    configure(spark)
    prev = {name: read_if_exists(spark, previous.get(name)) for name in STAR_BUILDERS}
    marks = {name: incremental.high_water_mark(df, "updated_ts") for name, df in prev.items()}
    oldest = None if any(m is None for m in marks.values()) else min(marks.values())
    increment = write_table(incremental.rows_after_mark(core.select(*S.TRIP_COLUMNS), oldest), work_path)
    # Every builder emits at most one row per increment row: a proven bound.
    bound = increment.count()
    result = {}
    for name, builder in STAR_BUILDERS.items():
        rows = builder(incremental.rows_after_mark(increment, marks[name]))
        target = prev[name]
        if name == S.FACT_TRIPS:
            nxt = incremental.upsert(target, rows, ["trip_id"], null_safe=False, increment_rows=bound)
        else:
            nxt = incremental.upsert(target, rows, [star.DIM_KEYS[name]], null_safe=True, increment_rows=bound)
        result[name] = write_table(nxt.select(*rows.columns), out[name])
    return result


def replay_loads(
    spark: SparkSession, raw: DataFrame, work_dir: str
) -> tuple[DataFrame, list[tuple]]:
    """Rebuild staging as if every load, in stamp order, had been its own
    incremental run; the first load builds the table.

    Returns the final staging table and, per load, (stamp, passenger mean used,
    zero counts in the cleaned increment). All loads are cleaned in one pass, so
    the work grows with the rows and not with the rows times the loads.
    """
    configure(spark)
    typed = cleaning.cast_trips(cleaning.stamped(raw.select(*S.RAW_COLUMNS)))
    versions = write_table(replay.versions_by_load(typed), f"{work_dir.rstrip('/')}/versions")
    count = F.col("passenger_count").cast(S.CLEAN_PASSENGERS)
    positive = F.when(count > 0, count)
    own = typed.groupBy(S.LOAD_STAMP).agg(F.sum(positive).alias("total"), F.count(positive).alias("n"))
    log = replay.means_in_order(own.orderBy(S.LOAD_STAMP).collect(), replay.passenger_changes(versions).toLocalIterator())
    means = spark.createDataFrame(log, REPLAY_SCHEMA)
    return write_table(replay.latest_trips(versions, means), f"{work_dir.rstrip('/')}/staging"), log


def month_of(ts_column: str = "tpep_pickup_datetime"):
    """First day of the month of a timestamp column, as a date."""
    return F.trunc(F.col(ts_column).cast("date"), "month")


def write_by_month(df: DataFrame, path: str) -> DataFrame:
    """Write trips partitioned by pickup month (``pickup_month`` folders)."""
    return write_table(df.withColumn("pickup_month", month_of()), path, partition_by=["pickup_month"])


def materialize(spark: SparkSession, df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Write an increment once to the shared work area and return it with its
    row count (read from the written files' metadata)."""
    written = write_table(df, new_work_dir(spark, label))
    return written, written.count()


SWAP_SCHEMA = "rebuilt string, done boolean"


def swap_log(table_path: str) -> str:
    """Folder beside a month table that notes which rebuilt months are in place."""
    return f"{table_path.rstrip('/')}_swaps"


def note_swap(spark: SparkSession, table_path: str, rebuilt: str, done: bool) -> None:
    spark.createDataFrame([(rebuilt, done)], SWAP_SCHEMA).coalesce(1).write.mode("append").parquet(swap_log(table_path))


def swap_months(spark: SparkSession, table_path: str, rebuilt: str) -> None:
    """Replace the months that the folder ``rebuilt`` holds, then note that all are in place."""
    months = spark.read.parquet(rebuilt).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    months.partitionBy("pickup_month").parquet(table_path)
    note_swap(spark, table_path, rebuilt, True)


def finish_swap(spark: SparkSession, table_path: str) -> None:
    """Repeat the swap of an earlier run that stopped before all its months were in place.

    Until then the table holds some new months and some old ones, so its latest
    load stamp says nothing about the old ones. Repeating a swap changes nothing
    in months that are already replaced.
    """
    if path_exists(spark, swap_log(table_path)):
        swaps = spark.read.schema(SWAP_SCHEMA).parquet(swap_log(table_path)).groupBy("rebuilt").agg(F.max("done").alias("done"))
        for swap in swaps.filter("NOT done").collect():
            swap_months(spark, table_path, swap.rebuilt)


def upsert_touched_months(
    spark: SparkSession, table_path: str, increment: DataFrame, work_path: str, keys: list[str] | None = None
) -> DataFrame:
    """Upsert ``increment`` into a month-partitioned trip table, rewriting only
    the month folders that hold an increment row.

    The natural key contains the pickup time, so a row never changes month and
    each touched month can be recomputed from its own old rows and the
    increment. Only those months are read (partition pruning); the new months
    are first written to ``work_path`` and then swapped in with a dynamic
    partition overwrite, so folders of untouched months keep their files. A swap
    that was interrupted is finished first, so it can't undo this one later.
    """
    configure(spark)
    finish_swap(spark, table_path)
    keys = keys or S.NATURAL_KEY
    inc, n = materialize(spark, increment.select(*S.TRIP_COLUMNS).withColumn("pickup_month", month_of()), "increment")
    # One value per calendar month an increment touches: bounded by the calendar.
    months = [r[0] for r in inc.select("pickup_month").distinct().collect()]
    if not months:
        return spark.read.parquet(table_path)
    touched = F.col("pickup_month").isin([m for m in months if m is not None])
    if None in months:
        touched = touched | F.col("pickup_month").isNull()
    old = spark.read.parquet(table_path).filter(touched)
    nxt = incremental.upsert(old.select(*inc.columns), inc, keys, increment_rows=n)
    write_table(nxt, work_path, partition_by=["pickup_month"])
    note_swap(spark, table_path, work_path, False)
    swap_months(spark, table_path, work_path)
    return spark.read.parquet(table_path)


def update_staging_by_month(spark: SparkSession, raw: DataFrame, table_path: str) -> DataFrame:
    """``update_staging`` for a staging table kept in pickup-month folders:
    only the months the increment touches are read and rewritten."""
    configure(spark)
    finish_swap(spark, table_path)
    previous = read_if_exists(spark, table_path)
    increment, _, _ = staging_increment(raw, previous)
    if previous is None:
        return write_by_month(increment, table_path)
    return upsert_touched_months(spark, table_path, increment, new_work_dir(spark, "touched_months"))


def update_core_by_month(spark: SparkSession, staging: DataFrame, table_path: str) -> DataFrame:
    """``update_core`` for a core table kept in pickup-month folders."""
    configure(spark)
    finish_swap(spark, table_path)
    previous = read_if_exists(spark, table_path)
    mark = incremental.high_water_mark(previous)
    increment = incremental.rows_after_mark(staging.select(*S.TRIP_COLUMNS), mark)
    if previous is None:
        return write_by_month(increment, table_path)
    return upsert_touched_months(spark, table_path, increment, new_work_dir(spark, "touched_months"))
