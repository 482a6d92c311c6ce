"""Shared pieces of the corpus operators: sessions, work tables, text batches, files."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.session import configure, new_work_dir
from cabflow.sources.tables import write_table

# Rows per Arrow batch between Spark and Python: documents are kilobytes each,
# so a thousand keeps a worker's batch in the low megabytes.
ARROW_ROWS = 1000

# Characters a worker handles at a time, so that the word lists of one slice
# stay small whatever the batch holds.
SLICE_CHARS = 1_000_000


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings of the text operators."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_ROWS))
    return spark


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and read it back.

    The files survive lost executors and cut the lineage of what follows.
    """
    return write_table(df, new_work_dir(df.sparkSession, label), compression=None)


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_column(docs: DataFrame, column: str = "text"):
    """The text with NULL read as empty."""
    return F.coalesce(docs[column].cast("string"), F.lit(""))


def slices(texts: list[str], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Index ranges of ``texts`` holding about ``limit`` characters each (one text at least)."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


class Remembered:
    """A bounded memory of encoded words that keeps those in recent use.

    ``encode`` turns a list of new words into their values. When the young half
    is full it becomes the old half, and the old half is let go.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], size: int = 300_000):
        self.encode, self.size = encode, size
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def joined(self, texts: list[list[str]]) -> list[bytes]:
        """The values of each list of words, one after the other."""
        words = set().union(*texts).difference(self.young)
        if len(self.young) + len(words) > self.size:
            self.young, self.old = {}, self.young
            words = set().union(*texts)
        again = words.intersection(self.old)
        self.young.update(zip(again, map(self.old.__getitem__, again)))
        new = list(words.difference(again))
        self.young.update(zip(new, self.encode(new)))
        value = self.young.__getitem__
        return [b"".join(map(value, found)) for found in texts]


class Known(dict):
    """Encoded words by word, each worked out when it is first looked up.

    Bounded: when it is full, all words become old ones, and the old ones before them are let go.
    """

    def __init__(self, encode: Callable[[str], bytes], size: int = 300_000):
        self.encode, self.size = encode, size
        self.old: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        value = self.old.get(word)
        if value is None:
            value = self.encode(word)
        if len(self) >= self.size:
            self.old = dict(self)
            self.clear()
        self[word] = value
        return value


def strings(batch: pa.RecordBatch, column: str) -> list[str]:
    return [x or "" for x in batch.column(column).to_pylist()]


def file_system(uri: str):
    """The Arrow file system and path behind a folder name, local or remote."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)
