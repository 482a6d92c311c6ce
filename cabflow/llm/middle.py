"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two of its character boundaries, and its middle moves to the
end, behind markers. The byte offsets at which a text may be cut form a set kept
in containers of 65,536 offsets, each in the smallest of three shapes: a sorted
array, a bitmap, or runs. The number of offsets before each container is known,
so the place of the k-th boundary is one search for its container and one
selection inside it, however long the text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import prepare, text_column

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Of 100 texts so many stay plain; of the others so many have their suffix first.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

CONTAINER = 1 << 16
BITMAP_BYTES = CONTAINER // 8
WORD_BITS = 64


class Runs:
    """Consecutive offsets, as the first of each run and the offsets in all runs up to it."""

    def __init__(self, first: np.ndarray, lengths: np.ndarray):
        self.first, self.through = first.astype(np.uint16), np.cumsum(lengths)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.through, k, side="right"))
        before = int(self.through[run - 1]) if run else 0
        return int(self.first[run]) + k - before


class Listed:
    """Offsets one by one."""

    def __init__(self, offsets: np.ndarray):
        self.offsets = offsets.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.offsets[k])


class Bitmap:
    """A bit for each offset, and the bits set up to each word of 64."""

    def __init__(self, member: np.ndarray):
        whole = np.zeros(-(-len(member) // WORD_BITS) * WORD_BITS, dtype=bool)
        whole[: len(member)] = member
        self.bits = np.packbits(whole, bitorder="little")
        self.through = np.cumsum(whole.reshape(-1, WORD_BITS).sum(axis=1))

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.through, k, side="right"))
        before = int(self.through[word - 1]) if word else 0
        bits = np.unpackbits(self.bits[word * 8 : word * 8 + 8], bitorder="little")
        return word * WORD_BITS + int(np.flatnonzero(bits)[k - before])


def container(member: np.ndarray) -> Runs | Listed | Bitmap:
    """The smallest shape for the offsets at which ``member`` is true (at least one)."""
    change = np.flatnonzero(np.diff(member)) + 1
    edges = np.concatenate([[0] if member[0] else [], change, [len(member)] if member[-1] else []]).astype(np.int64)
    first, end = edges[::2], edges[1::2]
    size = int((end - first).sum())
    if 4 * len(first) <= min(2 * size, BITMAP_BYTES):
        return Runs(first, end - first)
    return Listed(np.flatnonzero(member)) if 2 * size <= BITMAP_BYTES else Bitmap(member)


class Boundaries:
    """The byte offsets between the characters of a UTF-8 text, its start and end included."""

    def __init__(self, text: bytes):
        codes = np.frombuffer(text, dtype=np.uint8)
        self.containers, sizes = [], []
        for start in range(0, len(text) + 1, CONTAINER):
            member = (codes[start : start + CONTAINER] & 0xC0) != 0x80
            if len(member) < CONTAINER:
                member = np.append(member, True)
            self.containers.append(container(member))
            sizes.append(np.count_nonzero(member))
        self.through = np.cumsum(sizes)

    def select(self, k: int) -> int:
        """The offset after the first ``k`` characters."""
        at = int(np.searchsorted(self.through, k, side="right"))
        before = int(self.through[at - 1]) if at else 0
        return at * CONTAINER + self.containers[at].select(k - before)


def rearrange(text: bytes, form: str, early: int, late: int) -> bytes:
    """``text`` in its form, cut after ``early`` and ``late`` characters."""
    if form == "plain":
        return text
    cuts = Boundaries(text)
    a, b = cuts.select(early), cuts.select(late)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    order = [s, suffix, p, prefix] if form == "spm" else [p, prefix, s, suffix]
    return b"".join([*order, m, middle])


def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch.column(name).to_pylist() for name in ("text", "form", "early", "late")))
        output = pa.array([rearrange(*row) for row in rows], pa.binary())
        yield pa.record_batch([*(batch.column(name) for name in ("doc_id", "n", "form", "early", "late")), output], names=["doc_id", "n", "form", "early", "late", "output"])


def draws(seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the seed and the doc_id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """One row per document: doc_id, n (characters), form, prefix_chars, middle_chars and output.

    Forms: ``psm`` has prefix, suffix, middle; ``spm`` suffix, prefix, middle;
    ``plain`` is the text as it was, with NULL lengths. Empty texts, which NULL
    texts count as, and texts that hold one of the markers stay plain. Cuts and
    form follow from the seed and the doc_id, so a repeated row gives the same
    output each time, and rows without a doc_id share their draws. An empty table
    gives no rows.
    """
    prepare(docs.sparkSession)
    text = text_column(docs)
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.char_length(text).cast("long").alias("n"))
    one, other, kept, order = draws(seed)
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(marker))
    stays = (F.col("n") == 0) | marked | (kept % 100 >= 100 - plain_percent)
    cuts = [one % (F.col("n") + 1), other % (F.col("n") + 1)]
    form = F.when(stays, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    given = plain.select("doc_id", F.col("text").cast("binary").alias("text"), "n", form.alias("form"), F.least(*cuts).alias("early"), F.greatest(*cuts).alias("late"))
    out = given.mapInArrow(rearranged, "doc_id long, n long, form string, early long, late long, output binary")
    cut = F.col("form") != "plain"
    return out.select("doc_id", "n", "form", F.when(cut, F.col("early")).alias("prefix_chars"), F.when(cut, F.col("late") - F.col("early")).alias("middle_chars"), F.col("output").cast("string").alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged."""

    def after(text: Column, marker: str) -> Column:
        return F.split_part(text, F.lit(marker), F.lit(2))

    def before(text: Column, marker: str) -> Column:
        return F.split_part(text, F.lit(marker), F.lit(1))

    first = F.when(form == "psm", before(after(output, PREFIX), SUFFIX)).otherwise(before(after(output, PREFIX), MIDDLE))
    last = F.when(form == "psm", before(after(output, SUFFIX), MIDDLE)).otherwise(before(after(output, SUFFIX), PREFIX))
    return F.when(form == "plain", output).otherwise(F.concat(first, after(output, MIDDLE), last))
