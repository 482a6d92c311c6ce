"""Reading and writing Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow import schemas as S


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system Spark can reach."""
    sc = spark.sparkContext
    found = sc._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(sc._jsc.hadoopConfiguration()).exists(found)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if there is no such folder."""
    if not path_exists(spark, path):
        return []
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    return [entry.getPath().getName() for entry in folder.getFileSystem(sc._jsc.hadoopConfiguration()).listStatus(folder)]


def write_line(spark: SparkSession, path: str, line: str, after: int = 0) -> int:
    """Write a new one-line text file, modified later than ``after``; returns its time in milliseconds.

    The file appears complete: it is written under a hidden name first.
    """
    sc = spark.sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(path)
    hidden = sc._jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{target.getName()}")
    files = target.getFileSystem(sc._jsc.hadoopConfiguration())
    modified = after
    while modified <= after:
        out = files.create(hidden, True)
        out.write(bytearray(line.encode()))
        out.close()
        modified = files.getFileStatus(hidden).getModificationTime()
    if not files.rename(hidden, target):
        raise FileExistsError(path)
    return modified


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw trips table with its declared column order."""
    return read_table(spark, base_dir, S.RAW_TABLE).select(*S.RAW_COLUMNS)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, compression: str | None = "zstd") -> DataFrame:
    """Write ``df`` to a new Parquet folder and return the table read back.

    Tables are never overwritten in place: a new version goes to a new
    folder, which is only visible once Spark's commit protocol has written
    it completely, so a lost executor or a failed job leaves no half table.
    Reading the result back also cuts the lineage for later steps. Hashed keys make
    up most of a star table, and zstd nearly halves their hexadecimal text; without a
    ``compression`` the session's own is used.
    """
    writer = df.write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The columns are known, so no file is opened to find them; those of folder names are read from the names.
    reader = df.sparkSession.read if partition_by else df.sparkSession.read.schema(df.schema)
    return reader.parquet(path)
