"""Toxic texts by a learned lexicon, misspellings included, read in context.

Labelled documents give the stems that mark abuse. The stems form a trie, and
Levenshtein automata run over the whole trie at once: a state of the joint
automaton holds every stem position still within reach, so one step per letter
tells whether a word starts with a stem or misspells one. A window of words
around each match separates abuse, where matches gather, from quotation, and a
logistic model over these window scores gives the probability of the label.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import prepare, strings, text_column
from cabflow.llm.quality import TRAINING_ROWS, training_rows

WORD = re.compile(r"\w+")
QUOTES = re.compile('["“”„«»]')
STEM_LENGTHS = (4, 8)
MOST_STEMS = 400
FUZZY_LENGTH = 5  # shorter stems must match exactly
WINDOW = 10
WORDS_REMEMBERED = 500_000
NONE, MISSPELLED, EXACT = 0, 1, 2


class LexiconAutomaton:
    """Finds stems at the start of words, and whole words one edit away from a stem.

    States are made when a word first needs them. A state is a set of pairs
    (trie node, edits so far); the word is read letter by letter.
    """

    def __init__(self, stems: list[str], fuzzy_length: int = FUZZY_LENGTH):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}  # node -> edits allowed for the stem that ends there
        for stem in stems:
            node = 0
            for sign in stem:
                if sign not in self.children[node]:
                    self.children[node][sign] = len(self.children)
                    self.children.append({})
                node = self.children[node][sign]
            self.ends[node] = int(len(stem) >= fuzzy_length)
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.result: list[int] = []
        self.start = self._number(frozenset([(0, 0), *((child, 1) for child in self.children[0].values())]))

    def _number(self, state: frozenset) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
            found = [edits for node, edits in state if node in self.ends and edits <= self.ends[node]]
            self.result.append(NONE if not found else EXACT if min(found) == 0 else MISSPELLED)
        return self.numbers[state]

    def _step(self, number: int, sign: str) -> int:
        least: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= 1 and edits < least.get(node, 2):
                least[node] = edits
                for child in self.children[node].values():  # a letter of the stem left out
                    reach(child, edits + 1)

        for node, edits in self.states[number]:
            for letter, child in self.children[node].items():
                reach(child, edits + (letter != sign))
            reach(node, edits + 1)  # a letter too many
        self.steps[number][sign] = following = self._number(frozenset(least.items()))
        return following

    def match(self, word: str) -> int:
        at = self.start
        for sign in word:
            following = self.steps[at].get(sign)
            at = self._step(at, sign) if following is None else following
            if self.result[at] == EXACT:
                return EXACT  # inflected and compound forms count
            if not self.states[at]:
                return NONE
        return self.result[at]


class ToxicityReader:
    """Turns a text into its context scores."""

    def __init__(self, stems: list[str]):
        self.automaton = LexiconAutomaton(stems)
        self.known: dict[str, int] = {}

    def matches(self, words: list[str]) -> list[int]:
        known = self.known
        if len(known) > WORDS_REMEMBERED:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.automaton.match(word)
        return list(map(known.__getitem__, words))

    def context(self, text: str) -> list[float]:
        """Scores of the matches in a text, all 0 if it has none.

        Sums (on a log scale) of exact matches outside and inside quotation
        marks and of misspelled ones, then the most matches in one window.
        """
        lower = text.lower()
        found = np.array(self.matches(WORD.findall(lower)), dtype=np.int8)
        at = np.flatnonzero(found)
        if not len(at):
            return [0.0] * 4
        starts = [m.start() for m in WORD.finditer(lower)]
        marks = [m.start() for m in QUOTES.finditer(lower)]
        before = np.searchsorted(marks, [starts[i] for i in at])
        # Between an opening and a closing mark that is not far away.
        quoted = np.array([bool(n % 2) and n < len(marks) and marks[n] - marks[n - 1] < 60 * WINDOW for n in before])
        kind = found[at]
        near = np.searchsorted(at, at + WINDOW, side="right") - np.searchsorted(at, at - WINDOW)
        open_ = ~quoted
        return [
            float(np.log1p(((kind == EXACT) & open_).sum())),
            float(np.log1p(((kind == EXACT) & quoted).sum())),
            float(np.log1p((kind == MISSPELLED).sum())),
            float(np.log1p(near[open_].max() - 1)) if open_.any() else 0.0,
        ]


@dataclass
class ToxicityModel:
    """The stems and the weights of the context scores, the constant last."""

    stems: list[str]
    weights: np.ndarray

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(scores @ self.weights[:-1] + self.weights[-1], -35, 35)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05, steps: int = 60) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the constant, last, is not shrunk."""
    x = np.hstack([x, np.ones((len(x), 1))])
    pull = np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    at = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -35, 35)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + pull, x.T @ (p - y) + pull @ at)
        at = at - np.clip(step, -3, 3)
    return at


def choose_stems(counts: list[tuple[str, int, int]], toxic: int, clean: int, most: int = MOST_STEMS) -> list[str]:
    """At most ``most`` stems that mark toxic texts, strongest first, none the start of another.

    ``counts`` has the toxic and clean documents with each candidate.
    """
    least = max(4, toxic // 100)
    rated = []
    for stem, bad, good in counts:
        ratio = np.log((bad + 0.5) / (toxic + 1)) - np.log((good + 0.5) / (clean + 1))
        if bad >= least and ratio > 2.3 and bad > good:
            rated.append((-ratio * np.sqrt(bad), -len(stem), stem))
    chosen: list[str] = []
    for *_, stem in sorted(rated):
        if not any(stem.startswith(other) or other.startswith(stem) for other in chosen):
            chosen.append(stem)
        if len(chosen) == most:
            break
    return chosen


def fit_toxicity(docs: DataFrame, labels: DataFrame, use: Column, label: str = "toxic", limit: int = TRAINING_ROWS, most_stems: int = MOST_STEMS) -> ToxicityModel:
    """Learn stems and weights from a bounded sample of the labelled documents that ``use`` allows.

    The sample has at most ``limit`` documents and the lexicon at most ``most_stems``
    stems, chosen from the fifty times as many that tell toxic texts best from others.

    With no labelled toxic document the lexicon is empty, and every text gets
    the same low score.
    """
    prepare(docs.sparkSession)
    sample = training_rows(docs, labels, label, use, limit).persist()
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    low, high = STEM_LENGTHS
    words = F.array_distinct(F.split(F.lower(F.regexp_replace("text", r"[^\p{L}\p{N}]+", " ")), " "))
    long_words = F.filter(words, lambda w: F.length(w) >= low)
    starts = F.transform(long_words, lambda w: F.transform(F.sequence(F.lit(low), F.least(F.length(w), F.lit(high))), lambda n: F.substring(w, F.lit(1), n)))
    toxic = F.col("label") == 1
    counts = (
        sample.select("label", F.explode(F.array_distinct(F.flatten(starts))).alias("stem")).groupBy("stem")
        .agg(F.count_if(toxic).alias("bad"), F.count_if(~toxic).alias("good"))
        .filter(F.col("bad") >= max(4, totals.get(1, 0) // 100)).filter("bad > good")
        .orderBy(F.desc(F.col("bad") / (F.col("good") + 1)), "stem").limit(50 * most_stems).collect()
    )
    stems = choose_stems([(r.stem, r.bad, r.good) for r in counts], totals.get(1, 0), totals.get(0, 0), most_stems)
    reader = context_rows(stems)
    rows = sorted(sample.mapInArrow(reader, "doc_id long, label int, scores array<double>").collect())
    sample.unpersist()
    if not totals.get(1):
        return ToxicityModel([], np.array([0.0] * 4 + [-5.0]))
    return ToxicityModel(stems, fit_logistic(np.array([r.scores for r in rows]), np.array([r.label for r in rows], dtype=float)))


def context_rows(stems: list[str]):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ToxicityReader(stems)
        for batch in batches:
            scores = [reader.context(text) for text in strings(batch, "text")]
            yield pa.record_batch([batch.column("doc_id"), batch.column("label"), pa.array(scores, pa.list_(pa.float64()))], names=["doc_id", "label", "scores"])

    return read


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """doc_id, score (0 to 1, higher is more toxic) and predicted (1 from ``threshold`` on).

    Every whole text gets a score; NULL and empty texts get that of a text
    without matches. Repeated rows get equal scores; no rows give no rows.
    """
    prepare(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ToxicityReader(model.stems)
        for batch in batches:
            texts = strings(batch, "text")
            scores = model.probability(np.array([reader.context(text) for text in texts], dtype=float).reshape(-1, 4))
            columns = [batch.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]
            yield pa.record_batch(columns, names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_column(docs).alias("text")).mapInArrow(score, "doc_id long, score double, predicted int")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with the columns they came with.

    The model learns from all labelled documents among ``docs``. A NULL doc_id
    is judged by its text like any other row.
    """
    model = fit_toxicity(docs, labels, F.lit(True))

    @F.pandas_udf("double")
    def toxic(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = ToxicityReader(model.stems)
        for part in texts:
            yield pd.Series(model.probability(np.array([reader.context(text) for text in part], dtype=float).reshape(-1, 4)))

    return docs.filter(toxic(text_column(docs)) < threshold)
