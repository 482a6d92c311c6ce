"""Passages that repeat, within a document or across documents.

A passage counts as repeated if a window of twenty words in it stands at an
earlier place too. Windows are found level by level, each twice as long as the
one before. At ten words only some windows are looked at: of the ten-word windows
inside every twenty words, the one with the smallest hash. Equal passages choose
equal windows, so where the chosen one stands at a single place in the corpus, the
twenty words around it cannot repeat. Only the others are extended to twenty words
and compared again.

Each comparison groups windows by their hash and sends back one row for each
different window, never one for each copy. However often a line repeats, a map
task passes on one row for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import prepare, text_column

WORDS = 20

# The characters that separate words: tab to carriage return, and space.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

LARGEST = np.uint64(2**64 - 1)
# Bytes that are hashed at a time, so that long texts need little more memory than their words.
SLICE = 1 << 16
BYTE = np.random.default_rng(11).integers(1 << 62, size=256, dtype=np.uint64) * np.uint64(4) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def powers(base: int) -> np.ndarray:
    """base^0 to base^(SLICE - 1), modulo 2^64."""
    factors = np.full(SLICE, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


POWERS, INVERSES = powers(BASE), powers(INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash for each word.

    Running sums of the bytes, each times a power of one base, are taken where
    words start and end; their difference, divided by the power at the start, is
    the same wherever the word stands.
    """
    codes = np.frombuffer(text, dtype=np.uint8)
    space = np.concatenate([[True], IS_SPACE[codes], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    sums = np.zeros(len(edges), dtype=np.uint64)
    total = np.uint64(0)
    for start in range(0, len(text), SLICE):
        part = codes[start : start + SLICE]
        run = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(BYTE[part] * POWERS[: len(part)], out=run[1:])
        run = run * np.uint64(pow(BASE, start, 1 << 64)) + total
        low, high = np.searchsorted(edges, [start, start + SLICE])
        sums[low:high] = run[edges[low:high] - start]
        total = run[-1]
    if len(edges) and edges[-1] == len(text):
        sums[-1] = total
    first = edges[::2]
    scale = INVERSES[first % SLICE]
    if len(text) > SLICE:
        scale = scale * np.array([pow(INVERSE, k * SLICE, 1 << 64) for k in range(len(text) // SLICE + 1)], dtype=np.uint64)[first // SLICE]
    return mix((sums[1::2] - sums[::2]) * scale)


def extremes(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` values in a row."""
    out, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        out, covered = pick(out[:-step], out[step:]), covered + step
    return out


def double(windows: np.ndarray, words: int) -> np.ndarray:
    """Hashes of windows twice as long, from those of ``words`` words."""
    return mix(windows[:-words] * np.uint64(BASE) + windows[words:])


class Passages:
    """The windows of one text of at least ``words`` words."""

    def __init__(self, hashes: np.ndarray, words: int):
        self.half = words // 2
        windows = hashes
        for i in range(1, self.half):
            windows = windows[:-1] * np.uint64(BASE) + hashes[i:]
        self.short = mix(windows)
        self.reach = words - self.half + 1
        self.least = extremes(self.short, self.reach, np.minimum)

    def chosen(self) -> np.ndarray:
        """Starts of the short windows that are the smallest in some long one."""
        edge = np.zeros(self.reach - 1, dtype=np.uint64)
        most = extremes(np.concatenate([edge, self.least, edge]), self.reach, np.maximum)
        return np.flatnonzero(most == self.short)

    def open(self, alone: np.ndarray) -> np.ndarray:
        """Starts of the long windows whose chosen short window is not ``alone`` in the corpus."""
        single = np.full(len(self.short), LARGEST, dtype=np.uint64)
        single[alone] = self.short[alone]
        return np.flatnonzero(extremes(single, self.reach, np.minimum) != self.least)

    def long(self) -> np.ndarray:
        return double(self.short, self.half)


PLACE_SCHEMA = "hash long, id long, place long"


# Windows a worker gathers before it passes them on.
GATHERED = 500_000


def places(batch: pa.RecordBatch, words: int, found) -> Iterator[pa.RecordBatch]:
    """hash, id and place of the windows that ``found`` returns for each text (starts and hashes)."""
    ids, marks = batch.column("id").to_numpy(), batch.column("mark").to_numpy().astype(np.int64)
    made, size = [], 0
    for row, text in enumerate(batch.column("text")):
        known = word_hashes(text.as_py())
        if len(known) >= words:
            at, value = found(row, Passages(known, words))
            made.append((value.view(np.int64), np.full(len(at), ids[row]), (marks[row] << 32) + at))
            size += len(at)
        if size >= GATHERED:
            yield pa.record_batch([pa.array(np.concatenate(column)) for column in zip(*made)], names=["hash", "id", "place"])
            made, size = [], 0
    if made:
        yield pa.record_batch([pa.array(np.concatenate(column)) for column in zip(*made)], names=["hash", "id", "place"])


def by_text(windows: DataFrame, name: str) -> DataFrame:
    """The starts of ``windows`` (id, place) as one list per text."""
    start = F.col("place").bitwiseAND(2**32 - 1).cast("int")
    return windows.groupBy("id", F.shiftright("place", 32).cast("int").alias("mark")).agg(F.collect_list(start).alias(name))


def starts(batch: pa.RecordBatch, name: str) -> list[np.ndarray]:
    """The list of starts of each text (none for NULL)."""
    lists = batch.column(name)
    offsets, flat = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
    return [flat[a:b] for a, b in zip(offsets[:-1], offsets[1:])]


def without_repeats(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Every document without the words of passages that stand earlier already.

    Columns: doc_id, n_words, n_removed and kept (the words that stay, joined by
    one space). Earlier means in a document with a smaller doc_id, or further to
    the front of the same one. Windows are judged on the whole input, not on what
    is left of it. ``words`` is even. NULL texts count as empty and have no words;
    texts of fewer than ``words`` words keep them all. Rows without a doc_id come
    last. Rows equal in doc_id and text are one document and get equal results;
    different texts with one doc_id are ordered by a hash. An empty table gives no
    rows.
    """
    if words < 2 or words % 2:
        raise ValueError("words must be even")
    prepare(docs.sparkSession)
    text = text_column(docs)
    place = [F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id"), F.shiftrightunsigned(F.xxhash64(text), 33).cast("int").alias("mark")]
    texts = docs.select(*place, F.col("doc_id").cast("long").alias("doc_id"), text.cast("binary").alias("text"))

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(row: int, passages: Passages):
            at = passages.chosen()
            return at, passages.short[at]

        for batch in batches:
            yield from places(batch, words, found)

    def long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alone = starts(batch, "alone")

            def found(row: int, passages: Passages):
                at = passages.open(alone[row])
                return at, passages.long()[at]

            yield from places(batch, words, found)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alone, first = starts(batch, "alone"), starts(batch, "first")
            total, removed, kept = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                found = text.split()
                cover = np.zeros(len(found) + 1, dtype=np.int32)
                if len(found) >= words:
                    again = np.setdiff1d(Passages(word_hashes(text), words).open(alone[row]), first[row], assume_unique=True)
                    cover[again] += 1
                    cover[again + words] -= 1
                stays = np.cumsum(cover)[:-1] == 0
                total.append(len(found))
                removed.append(len(found) - int(np.count_nonzero(stays)))
                kept.append(b" ".join([found[i] for i in np.flatnonzero(stays)] if removed[-1] else found))
            yield pa.record_batch([batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())], names=["doc_id", "n_words", "n_removed", "kept"])

    one_place = (F.min("id") == F.max("id")) & (F.min("place") == F.max("place"))
    short_windows = texts.select("id", "mark", "text").mapInArrow(short, PLACE_SCHEMA)
    alone = short_windows.groupBy("hash").agg(F.min("id").alias("id"), F.min("place").alias("place"), one_place.alias("alone")).filter("alone")
    judged = texts.join(by_text(alone, "alone"), ["id", "mark"], "left")
    long_windows = judged.mapInArrow(long, PLACE_SCHEMA)
    first = long_windows.groupBy("hash").agg(F.min(F.struct("id", "place")).alias("at")).select("at.id", "at.place")
    both = judged.join(by_text(first, "first"), ["id", "mark"], "left")
    out = both.mapInArrow(cleaned, "doc_id long, n_words long, n_removed long, kept binary")
    return out.withColumn("kept", F.col("kept").cast("string"))
