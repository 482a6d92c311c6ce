"""Classes of large families of copies against brute force."""

import random

import numpy as np

from cabflow.llm import near_dedup
from tests.llm.test_text_operators import frame, prose


def test_large_family_of_edited_copies_matches_brute_force(spark, monkeypatch):
    # Copies of one text that is not in the table, each edited in other places, some too much for most others.
    words, texts = prose(3, 120).split(), []
    for k in range(90):
        own = random.Random(k)
        rate = own.choice([0.03, 0.06, 0.09])
        texts.append(" ".join(f"x{k}y{i}" if own.random() < rate else w for i, w in enumerate(words)))
    rows = [np.array([hash(w) for w in t.split()]) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if root[i] != root[j] and near_dedup.alike(rows[i], rows[j]):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    verified, calls = near_dedup.verified, []

    def first_finds_none(pairs, *rest):
        calls.append(1)
        return verified(pairs, *rest).filter(f"{len(calls)} > 1")

    # Without leaders, all links are left to the last comparison.
    monkeypatch.setattr(near_dedup, "verified", first_finds_none)
    monkeypatch.setattr(near_dedup, "SMALL_BUCKET", 1)
    monkeypatch.setattr(near_dedup, "LEADERS", 0)
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 16)
    found = {r.doc_id: r.class_id for r in near_dedup.near_groups(frame(spark, texts)).collect()}
    assert len(set(root)) > 1 and found == dict(enumerate(root))


def test_texts_of_signs_alone_are_told_apart(spark):
    texts = ["😀 😀 🎉 🎉 🎉", "*** --- ***", "😀😀🎉🎉🎉", " \t", None, "!?"]
    found = {r.doc_id: r.class_id for r in near_dedup.near_groups(frame(spark, texts)).collect()}
    assert found == {0: 0, 1: 1, 2: 0, 3: 3, 4: 3, 5: 5}
