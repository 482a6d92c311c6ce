"""Fill-in-the-middle, repeated passages and the manifest against plain Python on made-up texts."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabflow.llm import manifest, middle, repeats
from tests.llm.test_text_operators import ODD, frame, prose


def test_boundaries_are_found_in_every_shape_of_container():
    signs = random.Random(3)
    mixed = "".join(signs.choices("aé中😀", k=200_000))
    sparse = "".join("a" * 40 + "é" for _ in range(4_000))
    for text in ("", "a", "é", "a" * 65_536, "中" * 50_000, mixed, sparse + "b" * 70_000 + mixed):
        found = middle.Boundaries(text.encode())
        for k in {0, len(text), len(text) // 2, *(signs.randrange(len(text) + 1) for _ in range(300))}:
            assert found.select(k) == len(text[:k].encode())
    shapes = [type(middle.container(np.array(m, dtype=bool))) for m in ([1] * 9, [0, 0, 1] * 9 + [0] * 60_000, [1, 0] * 20_000)]
    assert shapes == [middle.Runs, middle.Listed, middle.Bitmap]


def test_middles_move_to_the_end_and_back(spark):
    texts = [*ODD, "has <S> inside", *["zwölf Boxkämpfer 中文 😀 " * k for k in range(1, 150)]]
    docs = frame(spark, texts)
    rows = middle.fill_in_middle(docs.union(docs.limit(3))).withColumn("back", middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts) + 3 and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = texts[r.doc_id] or ""
        h = [int(sha256(f"1:{r.doc_id}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        form = "plain" if not text or "<S>" in text or h[2] % 100 >= 90 else "spm" if h[3] % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"}[form]
        assert (r.form, r.n, r.output, r.back) == (form, len(text), output, text)
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if form == "plain" else (a, b - a))


def test_rows_without_an_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "some text here", None, None, None), (None, None, None, None, None)], "doc_id long, text string, source string, lang string, n_chars int")
    for made in (middle.fill_in_middle, repeats.without_repeats, manifest.proven_documents):
        assert made(docs).count() == 2
        assert made(docs.limit(0)).count() == 0


def kept_words(texts: list[str], words: int) -> list[list[str]]:
    seen, out = set(), []
    for text in texts:
        found = (text or "").encode().split()
        gone = set()
        for i in range(len(found) - words + 1):
            window = tuple(found[i : i + words])
            if window in seen:
                gone.update(range(i, i + words))
            seen.add(window)
        out.append([w for i, w in enumerate(found) if i not in gone])
    return out


@pytest.mark.parametrize("words", [4, 20])
def test_repeated_passages_match_brute_force(spark, words):
    pick = random.Random(words)
    shared = [prose(k, n) for k, n in enumerate([19, 20, 21, 60, 300])]
    texts = [*ODD, *[" ".join(pick.choice([prose(100 * i + j, pick.randrange(30)), pick.choice(shared)]) for j in range(8)) for i in range(60)]]
    texts += [shared[4] + "\t\n " + shared[4], texts[20], "x " * 50, "x " * 21, "y" * 70_000 + " " + shared[3]]
    rows = repeats.without_repeats(frame(spark, texts), words).collect()
    expected = kept_words(texts, words)
    assert len(rows) == len(texts)
    for r in rows:
        found = (texts[r.doc_id] or "").encode().split()
        kept = expected[r.doc_id]
        assert (r.n_words, r.n_removed, r.kept.encode()) == (len(found), len(found) - len(kept), b" ".join(kept))


def test_equal_rows_are_one_document(spark):
    text = prose(1, 40)
    rows = repeats.without_repeats(frame(spark, [text, text]).union(frame(spark, [text]))).collect()
    assert sorted((r.doc_id, r.n_removed) for r in rows) == [(0, 0), (0, 0), (1, 40)]


def test_word_hashes_do_not_depend_on_the_place():
    words = [w.encode() for w in prose(5, 40_000).split()]
    found = repeats.word_hashes(b" " + b"\t ".join(words) + b"\n")
    alone = {w: repeats.word_hashes(w)[0] for w in set(words)}
    assert len(set(alone.values())) == len(alone)
    assert found.tolist() == [alone[w] for w in words]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root and each leaf's siblings, worked out node by node."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, leaves in enumerate(under):
            for leaf in leaves:
                proofs[leaf] += [nodes[i ^ 1]] if i ^ 1 < len(nodes) else []
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        under = [sum(under[i : i + 2], []) for i in range(0, len(under), 2)]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_manifest_matches_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    langs = [None, "", "de", "en", "ß"]
    data = [(i, f"text {i}" if i % 5 else None, "web", langs[min(i % 9, 4)], None if i % 11 == 0 else i) for i in range(75)] + [(7, "text 7", "web", langs[4], 7)]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string, lang string, n_chars int").repartition(5)
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    rows = manifest.proven_documents(docs.withColumn("row", F.lit(1)), keep=["n_chars"]).withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).withColumn("siblings", manifest.proof_digest(F.col("proof"))).collect()
    subroots, expected = [], []
    for lang in langs:
        own = sorted((d[0], digest(*map(text, (d[0], d[2], d[3], d[4], d[1])))) for d in data if d[3] == lang)
        subroot, proofs = tree([leaf for _, leaf in own])
        expected += [(i, leaf, subroot, len(subroots), proof) for (i, leaf), proof in zip(own, proofs)]
        subroots.append(subroot)
    root, upper = tree(subroots)
    expected = [(i, leaf, subroot, root, digest(*proof, *upper[k])) for i, leaf, subroot, k, proof in expected]
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.siblings) for r in rows) == sorted(expected)
    assert {r.folded for r in rows} == {root}


def test_missing_nodes_are_the_fewest_that_give_the_root():
    for leaves in range(1, 14):
        for chosen in range(1, 1 << min(leaves, 9)):
            places = np.array([i for i in range(leaves) if chosen >> i & 1])
            if not len(places):
                continue
            known = {(0, int(i)) for i in places}
            needed = set(manifest.missing_nodes(places, leaves))
            width = leaves
            expected = set()
            for level in range(manifest.depth(leaves)):
                at_level = {at for lv, at in known if lv == level}
                expected |= {(level, at ^ 1) for at in at_level if at ^ 1 < width and at ^ 1 not in at_level}
                known |= {(level + 1, at >> 1) for at in at_level}
                width = (width + 1) // 2
            assert needed == expected
