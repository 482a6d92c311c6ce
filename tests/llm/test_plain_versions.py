"""Classifiers and fingerprints against plain versions of the same rules, and over empty tables."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from cabflow.llm import fingerprints, quality, token_files, toxicity
from tests.llm.test_text_operators import frame, prose


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_automaton_over_random_words():
    signs = random.Random(5)
    stems = sorted({"".join(signs.choices("abc", k=signs.randint(4, 7))) for _ in range(12)})
    stems = [s for s in stems if not any(s != o and s.startswith(o) for o in stems)]
    automaton, seen = toxicity.LexiconAutomaton(stems), set()
    for _ in range(4000):
        word = "".join(signs.choices("abcd", weights=[4, 4, 4, 1], k=signs.randint(0, 9)))
        near = any(len(s) >= toxicity.FUZZY_LENGTH and edits(word, s) <= 1 for s in stems)
        expected = toxicity.EXACT if any(word.startswith(s) for s in stems) else toxicity.MISSPELLED if near else toxicity.NONE
        assert automaton.match(word) == expected, word
        seen.add(expected)
    assert seen == {toxicity.NONE, toxicity.MISSPELLED, toxicity.EXACT}


def test_hinge_weights_equal_those_of_projected_gradient():
    rng = np.random.default_rng(3)
    rows = [np.sort(rng.choice(12, size=5, replace=False)) for _ in range(40)]
    labels = np.array([float((r < 6).sum() > 2) for r in rows])
    labels[:4] = 1 - labels[:4]
    scale = rng.normal(size=12)
    x = np.zeros((40, 12))
    for i, r in enumerate(rows):
        x[i, r] = scale[r] / np.linalg.norm(scale[r])
    signs = np.where(labels > 0, 1.0, -1.0)
    bound = np.where(labels > 0, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    signed, dual = x * signs[:, None], np.zeros(40)
    step = 1 / np.linalg.norm(signed @ signed.T, 2)
    for _ in range(40_000):
        dual = np.clip(dual + step * (1 - signed @ (signed.T @ dual)), 0, bound)
    assert np.allclose(quality.fit_hinge(rows, scale, labels, passes=3000), signed.T @ dual, atol=1e-3)


def test_features_are_the_rarest_windows_nearby():
    data = prose(8, 120).encode()
    rarity = fingerprints.information(fingerprints.pair_counts(data).reshape(256, 256))
    size, near = fingerprints.WINDOW_BYTES, fingerprints.NEIGHBOURS
    windows = [data[i : i + size] for i in range(len(data) - size + 1)]
    rank = [sum(int(rarity[(a << 8) | b]) for a, b in zip(w, w[1:])) for w in windows]
    rarest = [w for i, w in enumerate(windows) if rank[i] == max(rank[max(0, i - near) : i + near + 1])]
    expected = [fingerprints.features(w, rarity)[0] for w in dict.fromkeys(rarest)]
    assert fingerprints.features(data, rarity).tolist() == expected and len(expected) > 5


def test_empty_tables_give_no_rows(spark, workdir):
    none, labels = frame(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels, F.lit(True))).count() == 0
    assert quality.score_quality(none, quality.fit_quality(none, labels, F.lit(True))).count() == 0
    both = none.withColumn("other", F.col("text"))
    assert fingerprints.compare_texts(both, "text", ["other"], fingerprints.pair_information(none)).count() == 0
    token_files.write_token_files(none, os.path.join(workdir, "ids"), token_files.tokenizer_file("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, os.path.join(workdir, "ids")).count() == 0
