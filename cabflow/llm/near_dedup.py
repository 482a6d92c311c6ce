"""Near copies by Order MinHash, verified by banded alignment.

A text is its sequence of lower-case words. For each of several hash functions
the two five-word runs with the smallest values are picked, repeated runs being
told apart by their occurrence number, and the pair is kept in text order. Texts
that agree in one such pair become candidates. A candidate pair is a link if an
alignment of the two word sequences, limited to the band the threshold allows,
matches at least ``similarity`` of the words in either: matches / (words of
both - matches). Documents connected by links form a class.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.common import prepare, saved, shuffle_width, text_column
from cabflow.llm.components import components

RUN_WORDS = 5
SKETCHES = 32
# One changed word spoils most five-word runs of a short text, so short texts have more sketches, of shorter runs.
SHORT_TEXT = 64
SHORT_RUN_WORDS = 3
SHORT_SKETCHES = 16
SIMILARITY = 0.8
# Up to this size all pairs of a bucket are compared.
SMALL_BUCKET = 32
# In a larger one, texts meet this many leaders of other classes in the first turn, and
# GROWTH times as many in each further one.
LEADERS = 8
GROWTH = 2
# At last all texts of large buckets that are still in two classes are compared, in blocks of so many texts or words.
BLOCK_TEXTS = 1024
BLOCK_WORDS = 4_000_000
# The words of a text are counted in so many bins; what two texts share in each limits the words that can match.
BINS = 128
# Candidate ids are sent to all executors up to this number (32 MB), else shuffled.
MOST_BROADCAST_IDS = 4_000_000
BLOCK = 4096

ODD = (np.random.default_rng(5).integers(1 << 62, size=SKETCHES, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
PLACE = (np.random.default_rng(6).integers(1 << 62, size=RUN_WORDS, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def run_hashes(words: np.ndarray, length: int = RUN_WORDS) -> np.ndarray:
    """A hash for each run of ``length`` words and its occurrence number; shorter texts are one run."""
    w = words.astype(np.uint64)
    if len(w) < length:
        w = np.concatenate([w, np.full(length - len(w), 1 << 40, dtype=np.uint64)])
    n = len(w) - length + 1
    runs = mix(sum(w[i : i + n] * PLACE[i] for i in range(length)))
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    at = np.arange(n)
    runs[order] = mix(ordered + (at - np.maximum.accumulate(np.where(first, at, 0))).astype(np.uint64))
    return runs


def two_smallest(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the smallest and second smallest run for each hash function."""
    values = mix(runs[:, None] * ODD)
    columns = np.arange(SKETCHES)
    first = values.argmin(axis=0)
    values[first, columns] = np.uint64(2**64 - 1)
    return first, values.argmin(axis=0)


def sketch(words: np.ndarray) -> np.ndarray:
    """One 64-bit key for each hash function: its two smallest runs, in text order."""
    if len(words) > SHORT_TEXT:
        return ordered_pairs(run_hashes(words))
    short = ordered_pairs(run_hashes(words, SHORT_RUN_WORDS))[:SHORT_SKETCHES]
    return np.concatenate([ordered_pairs(run_hashes(words)), short ^ SHORT_RUN_WORDS])


def ordered_pairs(runs: np.ndarray) -> np.ndarray:
    if len(runs) > BLOCK:
        # The smallest of all are among the smallest of each block.
        blocks = [np.concatenate(two_smallest(runs[i : i + BLOCK])) + i for i in range(0, len(runs), BLOCK)]
        runs = runs[np.unique(np.concatenate(blocks))]
    first, second = two_smallest(runs)
    early, late = np.minimum(first, second), np.maximum(first, second)
    return mix(mix(runs[early]) + runs[late] * np.uint64(3) + np.arange(SKETCHES, dtype=np.uint64)).view(np.int64)


def aligned_words(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Most words that match in order, positions differing by at most ``band``.

    Each word of ``a`` updates one long bit vector over ``b`` whose zero bits
    count the matches so far.
    """
    where: dict[int, int] = {}
    for j, word in enumerate(b.tolist()):
        where[word] = where.get(word, 0) | 1 << j
    row, width = (1 << len(b)) - 1, (1 << (2 * band + 1)) - 1
    for i, word in enumerate(a.tolist()):
        found = where.get(word)
        if found:
            allowed = width << (i - band) if i > band else width >> (band - i)
            match = row & found & allowed
            row = (row + match) | (row - match)
    return len(b) - (row & ((1 << len(b)) - 1)).bit_count()


def alike(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> bool:
    """Whether matches / (words of both - matches) reaches ``similarity``."""
    total = len(a) + len(b)
    if not total:
        return True
    needed = int(np.ceil(total * similarity / (1 + similarity) - 1e-9))
    if min(len(a), len(b)) < needed:
        return False
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    start = int(differ[0]) if len(differ) else n
    a, b, n = a[start:], b[start:], n - start
    differ = np.flatnonzero(a[::-1][:n] != b[::-1][:n])
    end = int(differ[0]) if len(differ) else n
    a, b = a[: len(a) - end], b[: len(b) - end]
    needed -= start + end
    if needed <= 0:
        return True
    if min(len(a), len(b)) < needed or np.isin(b, a).sum() < needed:
        return False
    return aligned_words(a, b, total - 2 * (needed + start + end) + 1) >= needed


def word_rows(docs: DataFrame) -> DataFrame:
    """doc_id and the hashed lower-case words of every whole text; without letters and digits, its signs are its words."""
    plain = F.trim(F.regexp_replace(F.lower(text_column(docs)), r"[^\p{L}\p{N}]+", " "))
    signs = F.regexp_replace(text_column(docs), r"[\s\p{Z}]+", "")
    found = F.when(plain != "", F.split(plain, " ")).when(signs != "", F.split(signs, "")).otherwise(F.array().cast("array<string>"))
    words = F.transform(found, lambda w: F.hash(w))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), words.alias("words"))


SKETCH_SCHEMA = "doc_id long, d1 long, d2 long, words array<int>, keys array<long>"


def sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("words")
        offsets, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
        digests, keys = [], []
        for a, b in zip(offsets[:-1], offsets[1:]):
            words = flat[a:b]
            digests.append(hashlib.blake2b(words.tobytes(), digest_size=16).digest())
            keys.append(sketch(words))
        parts = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
        at = pa.array(np.cumsum([0, *map(len, keys)]), pa.int32())
        flat_keys = pa.array(np.concatenate(keys) if keys else np.zeros(0, dtype=np.int64))
        yield pa.record_batch([batch.column("doc_id"), pa.array(parts[:, 0]), pa.array(parts[:, 1]), lists, pa.ListArray.from_arrays(at, flat_keys)], names=["doc_id", "d1", "d2", "words", "keys"])


def verified(pairs: DataFrame, words: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose texts align."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for name in ("words_a", "words_b"):
                lists = batch.column(name)
                offsets, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
                sides.append([flat[i:j] for i, j in zip(offsets[:-1], offsets[1:])])
            same = pa.array([alike(a, b, similarity) for a, b in zip(*sides)], pa.bool_())
            yield batch.select(["a", "b"]).filter(same)

    left = words.select(F.col("id").alias("a"), F.col("words").alias("words_a"))
    right = words.select(F.col("id").alias("b"), F.col("words").alias("words_b"))
    # Pairs are small but costly to align, so they are spread by number, not by bytes.
    spread = pairs.repartition(shuffle_width(pairs.sparkSession), "a", "b")
    return spread.join(left, "a").join(right, "b").select("a", "b", "words_a", "words_b").mapInArrow(check, "a long, b long")


def numbered_words(words: np.ndarray) -> np.ndarray:
    """The words in order of their hashes, repeated ones told apart by their number."""
    ordered = np.sort(words).astype(np.int64)
    at = np.arange(len(ordered))
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)]
    return (ordered << 32) + at - np.maximum.accumulate(np.where(first, at, 0))


def links_between(words: list[np.ndarray], roots: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]], similarity: float) -> list[tuple[int, int]]:
    """Links that join texts of different classes, none between texts that others join already.

    Most pairs are ruled out by the words they share in each bin, most others by
    the words they share at all; what is left is aligned.
    """
    size = np.array([len(w) for w in words])
    bins = np.stack([np.minimum(np.bincount(w % BINS, minlength=BINS), 2**16 - 1) for w in words]).astype(np.uint16)
    numbered: dict[int, np.ndarray] = {}
    parent = {int(root): int(root) for root in roots}

    def top(root: int) -> int:
        while parent[root] != root:
            parent[root] = root = parent[parent[root]]
        return root

    def shared(a: int, b: int) -> int:
        for text in (a, b):
            if text not in numbered:
                numbered[text] = numbered_words(words[text])
        both = np.concatenate([numbered[a], numbered[b]])
        both.sort()
        return int(np.count_nonzero(both[1:] == both[:-1]))

    links = []
    for left, right in pairs:
        needed = np.ceil((size[left] + size[right]) * similarity / (1 + similarity) - 1e-9)
        most = np.minimum(bins[left], bins[right])
        able = (most.sum(axis=1, dtype=np.int64) >= needed) | (most.max(axis=1, initial=0) == 2**16 - 1)
        for a, b, least in zip(left[able].tolist(), right[able].tolist(), needed[able]):
            x, y = top(int(roots[a])), top(int(roots[b]))
            if x != y and shared(a, b) >= least and alike(words[a], words[b], similarity):
                parent[max(x, y)] = min(x, y)
                links.append((a, b))
    return links


def remaining_links(placed: DataFrame, words: DataFrame, similarity: float) -> DataFrame:
    """Links between texts of a large bucket that are still in two classes.

    A bucket is dealt into blocks, and each block meets itself and every other,
    so that no task holds more than two blocks at a time. All pairs are judged,
    but only links that join two classes leave the task.
    """
    large = placed.filter(F.col("size") > SMALL_BUCKET)
    blocks = F.ceil(F.greatest(F.max("size") / BLOCK_TEXTS, F.sum("n") / BLOCK_WORDS)).cast("int")
    mixed = large.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), blocks.alias("blocks")).filter("low <> high").select("key", "blocks")
    texts = saved(large.join(mixed, "key").select("key", "id", "root", "blocks"), "mixed")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = texts.join(words.select("id", "words"), "id").withColumn("block", block)
    members = dealt.groupBy("key", "blocks", "block").agg(F.collect_list(F.struct("id", "root", "block", "words")).alias("texts"))
    facing = members.select("key", "block", "texts", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    met = facing.groupBy("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(F.flatten(F.collect_list("texts")).alias("texts"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, low, high = batch.column("texts"), batch.column("low").to_pylist(), batch.column("high").to_pylist()
            offsets = lists.offsets.to_pylist()
            for i, (x, y) in enumerate(zip(low, high)):
                held = lists.values.slice(offsets[i], offsets[i + 1] - offsets[i])
                ids, roots, place = (held.field(name).to_numpy() for name in ("id", "root", "block"))
                at, flat = held.field("words").offsets.to_numpy(), held.field("words").values.to_numpy()
                found = [flat[a:b] for a, b in zip(at[:-1], at[1:])]
                size = np.diff(at)
                left, right = np.flatnonzero(place == x), np.flatnonzero(place == y)

                def pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                    for a in left:
                        near = right[(roots[right] != roots[a]) & (size[a] >= similarity * size[right]) & (size[right] >= similarity * size[a])]
                        near = near[near > a] if x == y else near
                        if len(near):
                            yield np.full(len(near), a), near

                links = links_between(found, roots, pairs(), similarity) if len(left) and len(right) else []
                if links:
                    a, b = ids[np.array(links)].T
                    yield pa.record_batch([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["a", "b"])

    return met.select("low", "high", "texts").mapInArrow(compare, "a long, b long").distinct()


def joined(roots: DataFrame, links: DataFrame, turn: int) -> DataFrame:
    """The classes after ``links`` connect some of them; these have grown in this turn."""
    side = lambda name: roots.select(F.col("id").alias(name), F.col("root").alias(f"root_{name}"))
    between = links.join(side("a"), "a", "left").join(side("b"), "b", "left")
    merged = components(between.select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")), "a", "b").select(F.col("id").alias("root"), F.col("root").alias("higher"))
    grown = F.when(F.col("higher").isNotNull(), turn).otherwise(F.col("grown")).alias("grown")
    moved = roots.join(merged, "root", "left").select("id", F.coalesce("higher", "root").alias("root"), grown)
    new = merged.select(F.col("root").alias("id"), F.col("higher").alias("root"), F.lit(turn).alias("grown"))
    return saved(moved.union(new).groupBy("id").agg(F.min("root").alias("root"), F.max("grown").alias("grown")), "roots")


def near_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, class_id (smallest doc_id of its class), class_size and kept.

    NULL texts count as empty, and all texts of white space are one class. Texts
    of fewer than five words match only if their words are equal. Rows that
    repeat a document get its class; rows without a doc_id are in no class:
    class_id is NULL, and they are kept. An empty table gives no rows.

    The weight of a text is the size of all its buckets together: among the
    copies of one original, the text closest to the original weighs most. The
    heaviest text of a bucket leads it. Each text first meets the leader it
    shares most buckets with, which joins large groups of copies by one
    comparison per text. Then every pair in a small bucket that is still in two
    classes is compared, and in a large bucket each text meets the next heaviest
    texts of other classes. This goes on, with ever more of them, for the classes
    that grew in the last turn, until none grows. What is then still in two
    classes in a large bucket is compared pair by pair, so no link between texts
    that share a bucket is missed.
    """
    prepare(docs.sparkSession)
    rows = saved(word_rows(docs).mapInArrow(sketch_rows, SKETCH_SCHEMA), "sketches")
    first = F.min(F.struct("doc_id", "keys", F.size("words").alias("n")))
    texts = saved(rows.filter("doc_id IS NOT NULL").groupBy("d1", "d2").agg(first.alias("first"), F.count("*").alias("copies")), "texts")
    buckets = texts.select(F.col("first.doc_id").alias("id"), F.col("first.n").alias("n"), F.explode("first.keys").alias("key"))
    shared = buckets.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    found = saved(buckets.join(shared, "key"), "buckets")
    weights = found.groupBy("id").agg(F.sum("size").alias("weight"))
    members = saved(found.join(weights, "id"), "members")

    ids = saved(members.select("id").distinct(), "candidates")
    if ids.count() <= MOST_BROADCAST_IDS:
        ids = F.broadcast(ids)
    words = saved(rows.select(F.col("doc_id").alias("id"), "words").join(ids, "id").dropDuplicates(["id"]), "words")

    leaders = members.groupBy("key").agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("leader"))
    votes = members.join(leaders, "key").filter("id <> leader").groupBy("id", "leader").agg(F.count("*").alias("votes"))
    best = votes.groupBy(F.col("id").alias("a")).agg(F.max_by("leader", F.struct("votes", -F.col("leader"))).alias("b"))
    roots = components(saved(verified(best, words, similarity), "verified"), "a", "b").withColumn("grown", F.lit(0))
    turn = 1
    while True:
        placed = members.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")).fillna(0, ["grown"])
        links = saved(verified(open_pairs(placed, similarity, turn), words, similarity), "verified")
        if links.isEmpty():
            break
        roots = joined(roots, links, turn)
        turn += 1
    links = saved(remaining_links(placed, words, similarity), "verified")
    if not links.isEmpty():
        roots = joined(roots, links, turn)

    classes = saved(texts.select("d1", "d2", "copies", F.col("first.doc_id").alias("id")).join(roots, "id", "left").select("d1", "d2", "copies", F.coalesce("root", "id").alias("class_id")), "classes")
    sizes = classes.groupBy("class_id").agg(F.sum("copies").alias("class_size"))
    known = saved(classes.drop("copies").join(sizes, "class_id"), "classes")
    out = rows.filter("doc_id IS NOT NULL").select("doc_id", "d1", "d2").join(known, ["d1", "d2"]).select("doc_id", "class_id", "class_size", (F.col("doc_id") == F.col("class_id")).alias("kept"))
    alone = rows.filter("doc_id IS NULL").select("doc_id", F.lit(None).cast("long").alias("class_id"), F.lit(1).cast("long").alias("class_size"), F.lit(True).alias("kept"))
    return out.unionByName(alone)


def open_pairs(placed: DataFrame, similarity: float, turn: int) -> DataFrame:
    """Candidate pairs that are still in two classes and close enough in length."""
    near = lambda x, y: (x >= similarity * y) & (y >= similarity * x)
    large = placed.filter(F.col("size") > SMALL_BUCKET)
    met = LEADERS * (GROWTH ** (turn - 1) - 1) // (GROWTH - 1)
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("weight"), "id"))
    ranked = large.select("key", "id", "n", "root", "grown", rank.alias("rank"))
    now = ranked.filter(F.col("rank") <= met + LEADERS * GROWTH ** (turn - 1)).filter(F.col("rank") > met)
    leaders = saved(now.groupBy("key").agg(F.collect_list(F.struct("id", "n", "root", "grown")).alias("leaders")), "leaders")
    open_to = lambda x: near(F.col("n"), x["n"]) & (F.greatest(F.col("grown"), x["grown"]) == turn - 1) & (F.col("root") != x["root"])
    meets = large.join(leaders, "key").select(F.col("id").alias("a"), F.transform(F.filter("leaders", open_to), lambda x: x["id"]).alias("b"))
    # Copies share many buckets and so meet the same leaders in each: one list per text.
    once = meets.filter(F.size("b") > 0).groupBy("a").agg(F.array_distinct(F.flatten(F.collect_list("b"))).alias("b"))
    pairs = once.select("a", F.explode("b").alias("b"))
    if turn == 1:
        small = placed.filter(F.col("size") <= SMALL_BUCKET)
        left = small.select("key", F.col("id").alias("a"), "n", "root")
        right = small.select("key", F.col("id").alias("b"), F.col("n").alias("m"), F.col("root").alias("other"))
        pairs = pairs.union(left.join(right, "key").filter((F.col("root") < F.col("other")) & near(F.col("n"), F.col("m"))).select("a", "b"))
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def drop_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class, with the columns they came with; rows without a doc_id stay."""
    kept = near_groups(docs, similarity).filter("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
