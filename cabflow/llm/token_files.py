"""Token ids of a corpus in compressed binary files.

A file holds the ids of a range of documents in ascending doc_id order. Ids are
cut into blocks of fixed size; a block's 32-bit ids are transposed into byte
planes (all lowest bytes, then all second bytes, ...), and every plane is
compressed on its own, since the high bytes hardly vary. The end of the file
has the index: where each block starts and how long its planes are, then the
documents with their lengths. The last 12 bytes give the index length and a mark.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.common import file_system, prepare, shuffle_width, slices, strings, text_column
from cabflow.llm.word_tokens import word_tokens

BLOCK_IDS = 1 << 18
PLANES = 4
MARK = b"TPLANES1"

MANIFEST_SCHEMA = "shard int, file string, documents long, ids long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long, file string"


def pack_block(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of one block."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, PLANES).T)
    packer = zstandard.ZstdCompressor(level=3)
    return [packer.compress(plane.tobytes()) for plane in planes]


def unpack_block(planes: list[bytes]) -> np.ndarray:
    unpacker = zstandard.ZstdDecompressor()
    rows = [np.frombuffer(unpacker.decompress(plane), dtype=np.uint8) for plane in planes]
    return np.ascontiguousarray(np.stack(rows, axis=1)).view("<u4").ravel()


class TokenFileWriter:
    """Appends documents to one file, a block at a time."""

    def __init__(self, out, block_ids: int = BLOCK_IDS):
        self.out, self.block_ids = out, block_ids
        self.pending = bytearray()
        self.blocks: list[list[int]] = []
        self.doc_ids: list[int | None] = []
        self.lengths: list[int] = []
        self.at = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids) // 4)
        self.pending += ids
        while len(self.pending) >= 4 * self.block_ids:
            self._write(self.pending[: 4 * self.block_ids])
            del self.pending[: 4 * self.block_ids]

    def _write(self, ids: bytes) -> None:
        planes = pack_block(np.frombuffer(bytes(ids), dtype="<u4"))
        self.blocks.append([self.at, *map(len, planes)])
        for plane in planes:
            self.out.write(plane)
            self.at += len(plane)

    def close(self) -> None:
        if self.pending:
            self._write(self.pending)
        known = [x is not None for x in self.doc_ids]
        parts = [
            json.dumps(self.blocks).encode(),
            np.array([x or 0 for x in self.doc_ids], dtype="<i8").tobytes(),
            np.array(known, dtype=np.uint8).tobytes(),
            np.array(self.lengths, dtype="<i8").tobytes(),
        ]
        packed = zstandard.ZstdCompressor().compress(struct.pack("<4Q", *map(len, parts)) + b"".join(parts))
        self.out.write(packed + struct.pack("<I", len(packed)) + MARK)


def read_index(source, size: int) -> tuple[list[list[int]], list[int | None], np.ndarray]:
    """Blocks, doc_ids and lengths of an open file of ``size`` bytes."""
    source.seek(size - 12)
    tail = source.read(12)
    if tail[4:] != MARK:
        raise ValueError("not a token file, or cut short")
    (length,) = struct.unpack("<I", tail[:4])
    source.seek(size - 12 - length)
    data = zstandard.ZstdDecompressor().decompress(source.read(length))
    sizes, at, parts = struct.unpack("<4Q", data[:32]), 32, []
    for n in sizes:
        parts.append(data[at : at + n])
        at += n
    known = np.frombuffer(parts[2], dtype=np.uint8)
    doc_ids = [x if k else None for x, k in zip(np.frombuffer(parts[1], dtype="<i8").tolist(), known)]
    return json.loads(parts[0]), doc_ids, np.frombuffer(parts[3], dtype="<i8")


def read_documents(source, size: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """(doc_id, ids) of every document, reading one block after the other."""
    blocks, doc_ids, lengths = read_index(source, size)
    left, following = np.zeros(0, dtype="<u4"), iter(blocks)
    for doc_id, length in zip(doc_ids, lengths.tolist()):
        parts, have = [left], len(left)
        while have < length:
            start, *planes = next(following)
            source.seek(start)
            data = source.read(sum(planes))
            ends = np.cumsum(planes).tolist()
            parts.append(unpack_block([data[e - n : e] for e, n in zip(ends, planes)]))
            have += len(parts[-1])
        ids = np.concatenate(parts) if len(parts) > 1 else left
        left = ids[length:]
        yield doc_id, ids[:length]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Encode every whole text and write the files and their manifest below ``folder``.

    Every document ends with ``end_id``. NULL texts are empty, so they hold the
    end id alone; a NULL doc_id sorts first. A task that runs again writes a
    file of another name, and the manifest lists only the files of tasks that
    finished. The manifest has one row per file, in doc_id order by shard.
    """
    spark = prepare(docs.sparkSession)
    folder = folder.rstrip("/")
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(tokenizer)
        files, root = file_system(folder)
        files.create_dir(root, recursive=True)
        shard = TaskContext.get().partitionId()
        name = f"ids-{shard:06d}-{uuid.uuid4().hex[:12]}.bin"
        with files.open_output_stream(f"{root}/{name}") as out:
            writer = TokenFileWriter(out)
            for batch in batches:
                ids, texts = batch.column("doc_id").to_pylist(), strings(batch, "text")
                for a, b in slices(texts):
                    for doc_id, encoded in zip(ids[a:b], encoder.encode(texts[a:b])):
                        writer.add(doc_id, encoded + end)
            writer.close()
        yield pa.record_batch([pa.array([shard], pa.int32()), pa.array([name]), pa.array([len(writer.lengths)], pa.int64()), pa.array([sum(writer.lengths)], pa.int64())], names=["shard", "file", "documents", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_column(docs).alias("text"))
    ordered = rows.repartitionByRange(shuffle_width(spark), "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files below ``folder``.

    Columns: doc_id, start (ids of all documents before it), n_tokens,
    ids_crc32 (of the ids as little-endian 32-bit numbers) and file.
    """
    prepare(spark)
    folder = folder.rstrip("/")
    manifest = spark.read.parquet(f"{folder}/manifest")
    # One row per file, so a running sum over all of them is small.
    before = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.filter("documents > 0").select("file", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, root = file_system(folder)
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                with opened.open_input_file(f"{root}/{name}") as source:
                    rows = []
                    for doc_id, ids in read_documents(source, source.size()):
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), name))
                        start += len(ids)
                        if len(rows) == 10_000:
                            yield document_rows(rows)
                            rows = []
                    if rows:
                        yield document_rows(rows)

    return files.repartition(max(shuffle_width(spark), 1), "file").mapInArrow(read, DOCUMENT_SCHEMA)


def document_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["doc_id", "start", "n_tokens", "ids_crc32", "file"])


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
