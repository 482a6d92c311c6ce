"""Text quality from n-gram indicators: naive Bayes ratios inside a linear support vector model.

A text is the set of its byte n-grams and of the shapes of neighbouring words,
hashed to a fixed number of features. Each feature is scaled by the log ratio
of its smoothed frequencies in good and bad texts, and a linear model with
hinge loss is fitted to the scaled rows by dual coordinate descent. A logistic
curve over held-back rows turns margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import prepare, strings, text_column

BITS = 18
GRAM_LENGTHS = (2, 3, 4)
TRAINING_ROWS = 8000


def spread(values: np.ndarray, salt: int) -> np.ndarray:
    """Hash 64-bit numbers to the feature range."""
    with np.errstate(over="ignore"):
        return (((values + np.uint64(salt << 40)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int64)


def features(text: str) -> np.ndarray:
    """Sorted feature numbers of a text; an empty text has only the constant one."""
    seen = np.zeros(1 << BITS, dtype=bool)
    seen[0] = True
    data = np.frombuffer(text.encode(), dtype=np.uint8).astype(np.uint64)
    grams = data
    for n in range(2, max(GRAM_LENGTHS) + 1):
        if len(data) < n:
            break
        grams = (grams[:-1] << np.uint64(8)) | data[n - 1 :]
        if n in GRAM_LENGTHS:
            seen[spread(grams, n)] = True
    words = text.split()
    if len(words) > 1:
        # Whether neighbouring and next-but-one words repeat, and what share does.
        for gap in (1, 2, 5):
            same = sum(map(str.__eq__, words, words[gap:])) if len(words) > gap else 0
            level = sum(same >= least for least in (1, 0.02 * len(words), 0.1 * len(words), 0.3 * len(words)))
            seen[spread(np.arange(level + 1, dtype=np.uint64), 100 + gap)] = True
        variety = int(10 * len(set(words)) / len(words))
        seen[spread(np.arange(variety + 1, dtype=np.uint64), 200)] = True
    return np.flatnonzero(seen).astype(np.int32)


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Log ratio of each feature's share among rows of label 1 and of label 0."""
    counts = [np.full(1 << BITS, smoothing), np.full(1 << BITS, smoothing)]
    for row, label in zip(rows, labels):
        counts[int(label)][row] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def fit_hinge(rows: list[np.ndarray], scale: np.ndarray, labels: np.ndarray, penalty: float = 1.0, passes: int = 12, seed: int = 7) -> np.ndarray:
    """Weights of an L1-loss linear support vector model, by dual coordinate descent."""
    weights = np.zeros(len(scale))
    values = []
    for row in rows:
        x = scale[row]
        values.append(x / max(np.sqrt(x @ x), 1e-12))
    signs = np.where(labels > 0, 1.0, -1.0)
    share = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    bound = np.where(labels > 0, penalty * 0.5 / share, penalty * 0.5 / (1 - share))  # both classes weigh the same
    dual = np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i]) - 1
            new = min(max(dual[i] - gradient, 0.0), bound[i])  # the row has unit length
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * signs[i] * values[i]
                dual[i] = new
    return weights


def fit_curve(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve from margin to probability, with smoothed targets."""
    good, bad = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    at = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -35, 35)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (at - [1.0, 0.0]))
        at = at - np.clip(step, -5, 5)
    return float(at[0]), float(at[1])


@dataclass
class QualityModel:
    """Feature weights, with the count ratios multiplied in, and the curve to probabilities."""

    weights: np.ndarray
    scale: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, row: np.ndarray) -> float:
        scale = self.scale[row]
        return float(self.weights[row] @ scale / max(float(np.sqrt(scale @ scale)), 1e-12))

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features(text)) + self.offset, -35, 35))))


def fit_rows(rows: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """Fit on four fifths of the rows and the curve on the rest; then refit on all."""
    if len(set(labels.tolist())) < 2:  # nothing to tell apart
        share = (labels.sum() + 1) / (len(labels) + 2) if len(labels) else 0.5
        return QualityModel(np.zeros(1 << BITS), np.zeros(1 << BITS), 0.0, float(np.log(share / (1 - share))))
    held = np.arange(len(rows)) % 5 == 4
    if len(set(labels[held].tolist())) < 2 or len(set(labels[~held].tolist())) < 2:
        held = np.ones(len(rows), dtype=bool)
    learn = ~held if not held.all() else held
    part = [row for row, use in zip(rows, learn) if use]
    scale = log_count_ratios(part, labels[learn])
    model = QualityModel(fit_hinge(part, scale, labels[learn]), scale)
    slope, offset = fit_curve(np.array([model.margin(row) for row, use in zip(rows, held) if use]), labels[held])
    scale = log_count_ratios(rows, labels)
    return QualityModel(fit_hinge(rows, scale, labels), scale, slope, offset)


def training_rows(docs: DataFrame, labels: DataFrame, label: str, use: Column, limit: int) -> DataFrame:
    """At most ``limit`` labelled documents, picked by a hash of their id.

    ``use`` is a condition on the column ``doc_id`` of the labels. Rows whose
    label is NULL are left out.
    """
    picked = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label")).filter(use & F.col("label").isNotNull())
        .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )  # ``limit`` rows of two numbers
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_column(docs).alias("text"))
    return texts.join(F.broadcast(picked), "doc_id")


def fit_quality(docs: DataFrame, labels: DataFrame, use: Column, label: str = "quality", limit: int = TRAINING_ROWS) -> QualityModel:
    """Fit the model on a bounded sample of the labelled documents that ``use`` allows."""
    prepare(docs.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text).tobytes() for text in strings(batch, "text")]
            yield pa.record_batch([batch.column("doc_id"), batch.column("label"), pa.array(rows, pa.binary())], names=["doc_id", "label", "row"])

    sample = sorted(training_rows(docs, labels, label, use, limit).mapInArrow(extract, "doc_id long, label int, row binary").collect())
    return fit_rows([np.frombuffer(r.row, dtype=np.int32) for r in sample], np.array([r.label for r in sample], dtype=float))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and predicted (1 from ``threshold`` on).

    Every whole text gets a score; NULL and empty texts get that of the
    constant feature. Repeated rows get equal scores; no rows give no rows.
    """
    prepare(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.score(text) for text in strings(batch, "text")], dtype=float)
            columns = [batch.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]
            yield pa.record_batch(columns, names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_column(docs).alias("text")).mapInArrow(score, "doc_id long, score double, predicted int")
