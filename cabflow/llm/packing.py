"""Training batches with little padding, from optimal length buckets.

Texts are cut into sequences of at most ``max_length`` tokens. Dynamic
programming over the histogram of all lengths chooses the bucket boundaries
that leave the fewest padding tokens. Inside a bucket, sequences in order of
length form batches that hold as many padded rows as the token budget allows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.common import prepare, saved, slices, strings, text_column
from cabflow.llm.word_tokens import word_tokens

MAX_LENGTH = 2048
BUCKETS = 12
BATCH_TOKENS = 1 << 16
STEP = 8  # padded lengths are multiples of this
END_ID = 1  # of the token after each text

SEQUENCE_SCHEMA = "task int, place long, doc_id long, piece int, n_tokens int, padded int, ids array<int>"


def choose_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` of the ascending ``lengths`` as upper bounds, with the least padding in all."""
    m = len(lengths)
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    tokens = np.concatenate([[0], np.cumsum(counts * lengths)]).astype(float)
    # padding[i, j]: of lengths i to j - 1 in one bucket
    padding = np.full((m + 1, m + 1), np.inf)
    for j in range(1, m + 1):
        padding[:j, j] = lengths[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
    best, cuts = padding[0].copy(), []
    best[0] = 0
    for _ in range(min(buckets, m) - 1):
        through = best[:, None] + padding
        np.fill_diagonal(through, best)  # fewer buckets will do
        cuts.append(through.argmin(axis=0))
        best = through.min(axis=0)
    bounds, at = [], m
    for cut in reversed(cuts):
        if cut[at] != at:
            bounds.append(int(lengths[at - 1]))
            at = int(cut[at])
    if at:
        bounds.append(int(lengths[at - 1]))
    return sorted(bounds)


def sequences(docs: DataFrame, tokenizer: str, max_length: int, end_id: int) -> DataFrame:
    """The sequences of every whole text with their token ids, ``end_id`` after the last.

    ``place`` numbers the sequences of one padded length within a task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = word_tokens(tokenizer), TaskContext.get().partitionId(), Counter()
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            texts, doc_ids, rows = strings(batch, "text"), batch.column("doc_id").to_pylist(), []
            tokens = bytearray()
            for a, b in slices(texts):
                for doc_id, ids in zip(doc_ids[a:b], encoder.encode(texts[a:b])):
                    tokens += ids + end
                    total = len(ids) // 4 + 1
                    for piece, start in enumerate(range(0, total, max_length)):
                        length = min(max_length, total - start)
                        padded = -(-length // STEP) * STEP
                        rows.append((task, seen[padded], doc_id, piece, length, padded))
                        seen[padded] += 1
            if rows:
                types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                # The sequences follow each other in ``tokens`` as they do in ``rows``.
                starts = np.concatenate([[0], np.cumsum(columns[4].to_numpy())]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(starts), pa.array(np.frombuffer(tokens, dtype="<i4"))))
                yield pa.record_batch(columns, names=["task", "place", "doc_id", "piece", "n_tokens", "padded", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_column(docs).alias("text")).mapInArrow(cut, SEQUENCE_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer: str, max_length: int = MAX_LENGTH, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per sequence with its token ids and its place in a batch.

    Columns: doc_id, piece (0 for the first ``max_length`` tokens of a text),
    n_tokens, bucket (padded length of its batch), batch (numbered within the
    bucket), slot (row of the batch) and ids (``n_tokens`` token ids, without
    padding; the last piece of a text ends with ``end_id``). Every batch but the last of a bucket
    is full. NULL and empty texts are sequences of one end token; repeated rows
    are packed each; an empty table gives no rows.
    """
    spark = prepare(docs.sparkSession)
    cut = saved(sequences(docs, tokenizer, max_length, end_id), "sequences")
    # One row for each padded length: max_length / STEP at most.
    histogram = sorted(tuple(r) for r in cut.groupBy("padded").count().collect())
    lengths, counts = np.array(histogram, dtype=np.int64).reshape(-1, 2).T
    bounds = choose_boundaries(lengths, counts, buckets) if histogram else []
    table, before = [], Counter()
    for padded, count in histogram:
        bucket = next(b for b in bounds if b >= padded)
        table.append((int(padded), bucket, before[bucket], max(1, batch_tokens // bucket)))
        before[bucket] += int(count)
    plan = F.broadcast(spark.createDataFrame(table, "padded int, bucket int, shorter long, batch_rows long"))

    # Sequences of one length follow each other task by task.
    earlier = F.sum("count").over(Window.partitionBy("padded").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = saved(cut.groupBy("padded", "task").count().select("padded", "task", F.coalesce(earlier, F.lit(0)).alias("earlier")), "tasks")
    position = F.col("shorter") + F.col("earlier") + F.col("place")
    placed = cut.join(tasks, ["padded", "task"]).join(plan, "padded").withColumn("position", position)
    return placed.select("doc_id", "piece", "n_tokens", "bucket", F.floor(F.col("position") / F.col("batch_rows")).alias("batch"), (F.col("position") % F.col("batch_rows")).cast("int").alias("slot"), "ids")
