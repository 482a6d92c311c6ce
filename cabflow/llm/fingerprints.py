"""Document fingerprints from improbable features.

Byte windows are ranked by how rare they are: the information, in bits, of
their bytes under the byte-pair frequencies of the whole corpus. Windows rarer
than all others nearby are the features of a text. They enter a chain of Bloom
filters, a new one starting when the last is full, and two texts are compared
by the bits their filters share, less those expected by chance.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import prepare, strings, text_column

WINDOW_BYTES = 32
NEIGHBOURS = 32  # a feature is the rarest window among this many on either side
FILTER_BYTES = 256
FILTER_FEATURES = 128
BITS_PER_FEATURE = 5
MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93], dtype=np.uint64)


def pair_information(docs: DataFrame) -> np.ndarray:
    """Bits of information of each byte after the byte before it, in sixteenths, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, dtype=np.int64)
        for batch in batches:
            for text in strings(batch, "text"):
                total += pair_counts(text.encode())
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen.astype(np.int32)), pa.array(total[seen])], names=["pair", "n"])

    rows = docs.select(text_column(docs).alias("text")).mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros((256, 256))  # at most 65,536 pairs
    for row in rows:
        counts[row.pair >> 8, row.pair & 255] = row.n
    return information(counts)


def pair_counts(data: bytes) -> np.ndarray:
    at = np.frombuffer(data, dtype=np.uint8).astype(np.int64)
    return np.bincount((at[:-1] << 8) | at[1:], minlength=1 << 16) if len(at) > 1 else np.zeros(1 << 16, dtype=np.int64)


def information(counts: np.ndarray) -> np.ndarray:
    share = (counts + 0.01) / (counts.sum(axis=1, keepdims=True) + 2.56)
    return np.round(-16 * np.log2(share)).astype(np.int32).ravel()


def rolling_max(values: np.ndarray, width: int) -> np.ndarray:
    """Largest of each ``width`` values in a row, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = np.maximum(values[:-reach], values[reach:])
        reach *= 2
    return np.maximum(values[: len(values) - (width - reach)], values[width - reach :]) if reach < width else values


def features(data: bytes, rarity: np.ndarray) -> np.ndarray:
    """Hashes of the rarest windows in text order, each once; a short text is one feature."""
    if len(data) <= WINDOW_BYTES:
        data = data.ljust(WINDOW_BYTES, b"\0") if data else b""
        windows = np.frombuffer(data, dtype=np.uint8).reshape(-1, WINDOW_BYTES)
    else:
        at = np.frombuffer(data, dtype=np.uint8)
        bits = np.cumsum(rarity[(at[:-1].astype(np.int32) << 8) | at[1:]], dtype=np.int64)
        rank = bits[WINDOW_BYTES - 2 :].copy()
        rank[1:] -= bits[: 1 - WINDOW_BYTES]
        edge = np.full(NEIGHBOURS, -1, dtype=np.int64)
        most = rolling_max(np.concatenate([edge, rank, edge]), 2 * NEIGHBOURS + 1)
        windows = np.lib.stride_tricks.sliding_window_view(at, WINDOW_BYTES)[np.flatnonzero(rank == most)]
    words = np.ascontiguousarray(windows).view("<u8")
    hashes = np.zeros(len(words), dtype=np.uint64)
    for column, odd in zip(words.T, MIX):
        hashes = (hashes ^ column) * odd
        hashes ^= hashes >> np.uint64(32)
    return hashes[np.sort(np.unique(hashes, return_index=True)[1])]


def bloom_chain(hashes: np.ndarray) -> np.ndarray:
    """Filters of ``FILTER_FEATURES`` features each, as rows of bytes."""
    count = -(-len(hashes) // FILTER_FEATURES)
    bits = np.zeros((count, 8 * FILTER_BYTES), dtype=np.uint8)
    row = np.arange(len(hashes)) // FILTER_FEATURES
    for i in range(BITS_PER_FEATURE):
        bits[row, (hashes >> np.uint64(12 * i)) % np.uint64(8 * FILTER_BYTES)] = 1
    return np.packbits(bits, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: share of the smaller chain's bits found in its best partners, beyond chance."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if a.shape == b.shape and np.array_equal(a, b):
        return 1.0
    if len(a) > len(b):
        a, b = b, a
    size_b = np.bitwise_count(b).sum(axis=1, dtype=np.int64)
    score = weight = 0.0
    for line in a:
        size = int(np.bitwise_count(line).sum())
        common = np.bitwise_count(line & b).sum(axis=1, dtype=np.int64)
        chance, least = size * size_b / (8 * FILTER_BYTES), np.minimum(size, size_b)
        score += size * float(np.max((common - chance) / np.maximum(least - chance, 1e-9)).clip(0, 1))
        weight += size
    return score / weight


def as_text(chain: np.ndarray) -> str:
    return ".".join(base64.b64encode(line.tobytes()).decode() for line in chain)


def compare_texts(rows: DataFrame, first: str, others: list[str], rarity: np.ndarray) -> DataFrame:
    """Fingerprints of several texts per row, and how like the first each other one is.

    Columns: doc_id, n_chars (of the first text), and for every other column x
    near_x (0 to 1); fingerprint_x and sha256_x for all columns. NULL texts
    count as empty: they have an empty fingerprint, like 1 to another empty one
    and 0 to the rest. Equal texts have equal fingerprints. ``rarity`` comes
    from ``pair_information``.
    """
    prepare(rows.sparkSession)
    names = [first, *others]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: dict[str, np.ndarray] = {}

        def chain(text: str) -> np.ndarray:
            if text not in recent:
                if len(recent) > 8:  # neighbouring rows often share a text
                    del recent[next(iter(recent))]
                recent[text] = bloom_chain(features(text.encode(), rarity))
            return recent[text]

        for batch in batches:
            texts = [strings(batch, name) for name in names]
            out: list[list] = [[len(text) for text in texts[0]]] + [[] for _ in range(3 * len(names) - 1)]
            for row in zip(*texts):
                chains = [chain(text) for text in row]
                values = [likeness(chains[0], other) for other in chains[1:]] + [as_text(x) for x in chains] + [hashlib.sha256(text.encode()).hexdigest() for text in row]
                for column, value in zip(out[1:], values):
                    column.append(value)
            types = [pa.int64()] + [pa.float64()] * len(others) + [pa.string()] * (2 * len(names))
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(out, types))], names=["doc_id", "n_chars", *(f"near_{x}" for x in others), *(f"fingerprint_{x}" for x in names), *(f"sha256_{x}" for x in names)])

    schema = ", ".join(["doc_id long, n_chars long", *(f"near_{x} double" for x in others), *(f"fingerprint_{x} string" for x in names), *(f"sha256_{x} string" for x in names)])
    return rows.select(F.col("doc_id").cast("long").alias("doc_id"), *(F.coalesce(rows[x].cast("string"), F.lit("")).alias(x) for x in names)).mapInArrow(compare, schema)
