"""Exact duplicates through an extendible-hash index kept in shared files.

Texts are keyed by a 64-bit hash. A directory maps the leading bits of a key
to a bucket; a bucket that would hold too many bytes splits, and the directory
doubles when the split needs one more bit. Every bucket, a range of keys, is
owned by one task, which chains the entries of equal keys and compares their
bytes. The index files hold one entry per distinct text; documents find their
group by probing the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import prepare, saved, text_column

BUCKET_BYTES = 8 << 20
MAX_DEPTH = 16
COLLAPSE_BYTES = 32 << 20

ENTRY_SCHEMA = "bucket int, hash long, digest string, text string, keep_id long, copies long"
INDEX_SCHEMA = "bucket int, hash long, digest string, keep_id long, group_size long"


def normal_text(text: Column) -> Column:
    """Runs of ASCII white space become one space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def grow_directory(sizes: np.ndarray, bucket_bytes: int) -> np.ndarray:
    """Bucket number of every slot of the directory.

    ``sizes`` has the bytes below each prefix of the greatest depth (a power of
    two of them). Buckets are numbered in key order. A bucket that is too large
    at the greatest depth stays whole: its keys then form longer chains.
    """
    total = np.concatenate([[0], np.cumsum(sizes)])
    greatest = len(sizes).bit_length() - 1
    buckets, depth = [(0, 0)], 0  # (prefix, local depth)
    while True:
        width = lambda d: 1 << (greatest - d)
        full = {b for b in buckets if b[1] < greatest and total[(b[0] + 1) * width(b[1])] - total[b[0] * width(b[1])] > bucket_bytes}
        if not full:
            break
        if any(local == depth for _, local in full):
            depth += 1
        buckets = [x for p, local in buckets for x in ([(2 * p, local + 1), (2 * p + 1, local + 1)] if (p, local) in full else [(p, local)])]
    return np.repeat(np.arange(len(buckets), dtype=np.int32), [1 << (depth - local) for _, local in buckets])


def collapse_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry per distinct text a task has seen, so that copies do not travel.

    The texts held are bounded; when the bound is reached the entries so far
    are handed on and collecting starts again.
    """
    held: dict[tuple, list[int]] = {}
    size = 0

    def flush() -> Iterator[pa.RecordBatch]:
        rows = list(held.items())
        for i in range(0, len(rows), 1000):
            part = rows[i : i + 1000]
            columns = [*zip(*(k for k, _ in part)), *zip(*(v for _, v in part))]
            types = [pa.int32(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["bucket", "hash", "digest", "text", "keep_id", "copies"])
        held.clear()

    for batch in batches:
        for bucket, key, digest, text, doc_id in zip(*(batch.column(c).to_pylist() for c in ("bucket", "hash", "digest", "text", "doc_id"))):
            entry = held.get(k := (bucket, key, digest, text))
            if entry is None:
                held[k] = [doc_id, 1]
                size += len(text) + 200
            else:
                entry[1] += 1
                if entry[0] is None or doc_id is not None and doc_id < entry[0]:
                    entry[0] = doc_id
        if size > COLLAPSE_BYTES:
            yield from flush()
            size = 0
    yield from flush()


def chain_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the entries of equal bytes; rows come sorted by bucket and hash.

    Only the chain of one hash is held at a time.
    """
    out: list[tuple] = []
    at, chain = None, {}

    def close() -> None:
        out.extend((*at, digest, keep, size) for digest, keep, size in chain.values())
        chain.clear()

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        columns = zip(*rows) if rows else [[]] * 5
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["bucket", "hash", "digest", "keep_id", "group_size"])

    for batch in batches:
        for bucket, key, digest, text, keep, copies in zip(*(c.to_pylist() for c in batch.columns)):
            if (bucket, key) != at:
                if chain:
                    close()
                at = (bucket, key)
            # A dictionary keyed by the text compares whole strings, so two
            # texts whose hashes collide stay apart in the chain.
            same = chain.get(text)
            if same:
                ids = [x for x in (same[1], keep) if x is not None]
                chain[text] = (digest, min(ids, default=None), same[2] + copies)
            else:
                chain[text] = (digest, keep, copies)
        if len(out) > 5000:
            yield batch_of(out)
            out = []
    if chain:
        close()
    yield batch_of(out)


def keyed_texts(docs: DataFrame, hash_bits: int = 64) -> DataFrame:
    """doc_id, normalised text, its SHA-256 and its hash (``hash_bits`` leading bits)."""
    text = normal_text(text_column(docs))
    hashed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn("hash", F.xxhash64("text"))
    if hash_bits < 64:
        hashed = hashed.withColumn("hash", F.shiftleft(F.shiftrightunsigned("hash", 64 - hash_bits), 64 - hash_bits))
    return hashed.withColumn("digest", F.sha2("text", 256))


def build_index(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, hash_bits: int = 64) -> DataFrame:
    """Write the index of the distinct texts of ``docs`` and return it.

    Columns: bucket, hash, digest, keep_id (smallest doc_id) and group_size.
    """
    spark = prepare(docs.sparkSession)
    texts = keyed_texts(docs, hash_bits)
    slot = F.shiftrightunsigned("hash", 64 - MAX_DEPTH).cast("int")
    fill = (
        texts.groupBy("hash").agg(F.max(F.octet_length("text")).alias("bytes"))
        .groupBy(slot.alias("slot")).agg(F.sum(F.col("bytes") + 64).alias("bytes")).collect()
    )  # at most 2 ** MAX_DEPTH rows
    sizes = np.zeros(1 << MAX_DEPTH, dtype=np.int64)
    for row in fill:
        sizes[row.slot] = row.bytes
    directory = grow_directory(sizes, bucket_bytes)
    depth = len(directory).bit_length() - 1
    table = spark.createDataFrame([(i, int(b)) for i, b in enumerate(directory)], "slot int, bucket int")
    at = F.shiftrightunsigned("hash", 64 - depth).cast("int") if depth else F.lit(0)
    # The directory has at most 2 ** MAX_DEPTH slots.
    placed = texts.withColumn("slot", at).join(F.broadcast(table), "slot")
    entries = placed.select("doc_id", "text", "hash", "digest", "bucket").mapInArrow(collapse_copies, ENTRY_SCHEMA)
    owned = entries.repartition("bucket").sortWithinPartitions("bucket", "hash")
    return saved(owned.mapInArrow(chain_entries, INDEX_SCHEMA), "text-index")


def exact_groups(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, hash_bits: int = 64) -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Columns: doc_id, keep_id (smallest doc_id of the group), group_size, kept,
    text_sha256 (of the normalised text). NULL texts count as empty; a NULL
    doc_id is never the one that stays unless the whole group has none. Rows
    that repeat a doc_id are counted each. An empty table gives no rows.
    """
    index = build_index(docs, bucket_bytes, hash_bits).select("hash", "digest", "keep_id", "group_size")
    return (
        keyed_texts(docs, hash_bits).drop("text").join(index, ["hash", "digest"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One row for each different text, with the columns it came with.

    Of rows that repeat the doc_id that stays, one with this text is kept.
    """
    kept = saved(exact_groups(docs).filter("kept").groupBy(F.col("doc_id").alias("kept_id")).agg(F.count("*").alias("rows")), "kept")

    def rows_of(ids: DataFrame) -> DataFrame:
        return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")

    repeated = rows_of(kept.filter("rows > 1"))
    one_each = repeated.withColumn("normal text", normal_text(text_column(repeated))).dropDuplicates(["doc_id", "normal text"]).drop("normal text")
    return rows_of(kept.filter("rows = 1")).unionByName(one_each)
