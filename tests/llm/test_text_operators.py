"""Corpus operators on small made-up texts: brute force, library results and round trips."""

import hashlib
import io
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabflow.llm import byte_bpe, exact_dedup, fingerprints, license_scan, near_dedup, packing, pseudonyms, quality, token_files, toxicity
from cabflow.llm.word_tokens import word_tokens

SCHEMA = "doc_id long, text string, hash string, n_chars int"
WORDS = "the of and river stone bright morning window paper garden light over under seven market bridge letter music".split()


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices([a + b for a in WORDS for b in WORDS], k=n))


def frame(spark, texts, first=0):
    """Documents with a column whose name an operator uses inside."""
    return spark.createDataFrame([(i + first, t, "own", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \t\n", "a", "a", "é" * 5000, "word " * 30_000, "\x1c\x85　x", "<|endoftext|> it's 12 ΣΣ"]


def test_exact_groups_match_brute_force_even_when_hashes_collide(spark):
    texts = ["a b", "a  b", "a\t\nb", "c", None, "", *ODD, *[f"text {i % 7}" for i in range(60)]]
    normal = [" ".join(__import__("re").split(r"[\x20\x09-\x0d]+", t or "")) for t in texts]
    for bits in (64, 2):
        rows = exact_dedup.exact_groups(frame(spark, texts), bucket_bytes=500, hash_bits=bits).collect()
        assert len(rows) == len(texts)
        for r in rows:
            same = [i for i, t in enumerate(normal) if t == normal[r.doc_id]]
            assert (r.keep_id, r.group_size, r.kept) == (same[0], len(same), r.doc_id == same[0])
            assert r.text_sha256 == hashlib.sha256(normal[r.doc_id].encode()).hexdigest()


def test_directory_doubles_only_where_buckets_are_full():
    assert exact_dedup.grow_directory(np.array([9, 9, 1, 1]), 10).tolist() == [0, 1, 2, 2]
    assert exact_dedup.grow_directory(np.array([1, 1, 1, 1]), 10).tolist() == [0]


@pytest.mark.parametrize("seed", [1, 2])
def test_byte_bpe_equals_the_library(seed):
    tiktoken = pytest.importorskip("tiktoken")
    bpe = byte_bpe.byte_bpe(token_files.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN.replace(byte_bpe.WHITE_SPACE, r"\s"), mergeable_ranks=bpe.ranks, special_tokens={})
    signs = random.Random(seed)
    texts = [t or "" for t in ODD] + ["".join(signs.choices("ab e's'té中\n\t ß12,.!😀", k=k)) for k in (0, 1, 7, 50, 900)] + ["ab" * 400]
    for text, ids in zip(texts, bpe.encode(texts)):
        assert np.frombuffer(ids, dtype="<u4").tolist() == own.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_word_tokens_equal_the_library():
    encoder = word_tokens(token_files.tokenizer_file("word_bpe_49k.json"))
    texts = [t or "" for t in ODD]
    expected = [x.ids for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, dtype="<u4").tolist() for x in encoder.encode(texts)] == expected


def test_token_files_give_every_document_back(spark, workdir):
    path = token_files.tokenizer_file("word_bpe_49k.json")
    texts = ODD + [prose(i, 50) for i in range(40)]
    token_files.write_token_files(frame(spark, texts), os.path.join(workdir, "ids"), path)
    rows = token_files.read_token_files(spark, os.path.join(workdir, "ids")).orderBy("doc_id").collect()
    start = 0
    for r, ids in zip(rows, word_tokens(path).encode([t or "" for t in texts]), strict=True):
        ids += (1).to_bytes(4, "little")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += r.n_tokens


def test_blocks_cut_documents_anywhere():
    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out, block_ids=7)
    docs = [np.arange(n, dtype="<u4") * 70_001 for n in (0, 3, 20, 7, 1)]
    for i, ids in enumerate(docs):
        writer.add(None if i == 1 else i, ids.tobytes())
    writer.close()
    found = list(token_files.read_documents(out, len(out.getvalue())))
    assert [i for i, _ in found] == [0, None, 2, 3, 4]
    assert all((a == b).all() for (_, a), b in zip(found, docs))


def test_near_groups_find_edited_copies_and_leave_others(spark):
    base = prose(3, 200)
    words = base.split()
    edited = " ".join("changed" if i % 40 == 7 else w for i, w in enumerate(words))
    texts = [base, edited, base.upper() + "!", " ".join(words[100:] + words[:100]), prose(4, 200), None, "", "two words", "two other"]
    texts += [" ".join("x%d" % k if i % 50 == k else w for i, w in enumerate(words)) for k in range(45)]
    found = {r.doc_id: r.class_id for r in near_dedup.near_groups(frame(spark, texts)).collect()}
    assert {found[i] for i in (0, 1, 2, *range(9, 54))} == {0}
    assert [found[i] for i in (3, 4, 5, 6, 7, 8)] == [3, 4, 5, 5, 7, 8]


@pytest.mark.parametrize("small", [2, 32])
def test_later_turns_find_links_the_first_missed(spark, monkeypatch, small):
    words = prose(3, 200).split()
    texts = [" ".join(f"x{k}" if i % 50 == k else w for i, w in enumerate(words)) for k in range(12)] + [prose(9, 100)]
    verified, calls = near_dedup.verified, []

    def first_finds_one(pairs, *rest):
        calls.append(1)
        found = verified(pairs, *rest)
        return found.filter("a = 5") if len(calls) == 1 else found

    monkeypatch.setattr(near_dedup, "verified", first_finds_one)
    monkeypatch.setattr(near_dedup, "SMALL_BUCKET", small)
    found = {r.doc_id: r.class_id for r in near_dedup.near_groups(frame(spark, texts)).collect()}
    assert found == {i: 0 for i in range(12)} | {12: 12}


def test_banded_alignment_equals_plain_longest_common_subsequence():
    signs = np.random.default_rng(1)
    for _ in range(60):
        a, b = (signs.integers(0, 6, size=signs.integers(1, 30)) for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert near_dedup.aligned_words(a, b, 40) == table[-1, -1]


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up values: a valid test card, one with a wrong check digit, a phone number, a date and a mail address.
    text = "4111 1111 1111 1111, 4111 1111 1111 1112, +1 (551) 555-0826, 1980-02-28, 1980-02-31, a.b@x.org"
    a, b, none = pseudonyms.pseudonymise(frame(spark, [text, "see " + text, None]), "key").orderBy("doc_id").collect()
    assert b.text == "see " + a.text and a.replaced == 4 and (none.text, none.replaced) == (None, 0)
    assert "4111 1111 1111 1112" in a.text and "1980-02-31" in a.text and "4111 1111 1111 1111" not in a.text
    card = pseudonyms.digits_of(a.text[:19])
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1]
    assert sorted(pseudonyms.permute(i, 1000, b"k", "x") for i in range(1000)) == list(range(1000))


def test_packing_pads_least_and_fills_batches(spark):
    lengths, counts = np.array([8, 16, 24, 64]), np.array([5, 1, 9, 2])
    cost = lambda bounds: sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))
    assert cost(packing.choose_boundaries(lengths, counts, 2)) == min(cost([b, 64]) for b in (8, 16, 24, 64))
    texts = ODD + [prose(i, i) for i in range(1, 80)]
    rows = packing.pack_documents(frame(spark, texts), token_files.tokenizer_file("word_bpe_49k.json"), max_length=64, buckets=3, batch_tokens=256).collect()
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    places = [(r.bucket, r.batch, r.slot) for r in rows]
    assert len(set(places)) == len(places)
    for bucket in {r.bucket for r in rows}:
        per_batch, inside = 256 // bucket, [p for p in places if p[0] == bucket]
        assert sorted(p[1] * per_batch + p[2] for p in inside) == list(range(len(inside)))


def test_fingerprints_tell_edits_from_other_texts(spark):
    a, b = prose(1, 600), prose(2, 600)
    docs = frame(spark, [a, None]).withColumn("edited", F.lit(a[:3000] + b[:800])).withColumn("other", F.lit(b))
    full, empty = fingerprints.compare_texts(docs, "text", ["edited", "other"], fingerprints.pair_information(docs)).orderBy("doc_id").collect()
    assert full.near_edited > 0.5 > 0.2 > full.near_other and empty.near_other == 0 and empty.fingerprint_text == ""


def test_licences_are_found_inside_long_texts(spark):
    texts = [prose(1, 300) + " Released under the MIT License. " + prose(2, 300), "This work is licensed under the GNU General Public License, version 3.", prose(5, 90), *ODD]
    found = {(r.doc_id, r.license, r.first_word) for r in license_scan.scan_licenses(frame(spark, texts)).collect()}
    assert found == {(0, "MIT", 301), (1, "GPL-3.0", 1)}


def test_lexicon_automaton_equals_edit_distance():
    automaton = toxicity.LexiconAutomaton(["nasty", "vile"])
    assert [automaton.match(w) for w in ("nasty", "nastyness", "nsty", "nastty", "nosty", "nos", "vile", "vle", "")] == [2, 2, 1, 1, 1, 0, 2, 0, 0]


def test_classifiers_learn_from_labelled_rows_and_score_the_rest(spark):
    # Made-up insults and junk stand in for the real thing.
    texts = [prose(i, 60) + (" nastyhead " * 3 if i % 4 == 0 else "") + (" $$$ ### " * 20 if i % 3 == 0 else "") for i in range(240)] + ["", None]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 != 0), int(i % 4 == 0)) for i in range(240)] + [(7, None, None)], "doc_id long, quality int, toxic int").dropDuplicates(["doc_id"])
    learn = F.col("doc_id") < 160
    toxic = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels, learn)).collect()}
    good = {r.doc_id: r.predicted for r in quality.score_quality(docs, quality.fit_quality(docs, labels, learn)).collect()}
    assert np.mean([toxic[i] == (i % 4 == 0) for i in range(160, 240)]) > 0.95
    assert np.mean([good[i] == (i % 3 != 0) for i in range(160, 240)]) > 0.95
    assert toxic[240] == toxic[241] == 0


def test_empty_tables(spark):
    none, path = frame(spark, []), token_files.tokenizer_file("word_bpe_49k.json")
    for out in (exact_dedup.exact_groups(none), near_dedup.near_groups(none), pseudonyms.pseudonymise(none, "k"), packing.pack_documents(none, path), license_scan.scan_licenses(none)):
        assert out.count() == 0
