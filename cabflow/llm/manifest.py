"""A Merkle manifest of a table of documents: one digest that stands for all of
them, and for each document the proof that it belongs to it.

The documents of a language, in order of their doc_id, are the leaves of a tree in
which every two neighbours have one parent. The roots of these trees are the
leaves of one tree above them. Leaves are dealt into blocks of neighbours. A block
works out which nodes outside it its proofs need, each once however many of its
leaves need it, fetches these in one join, derives all others from its own leaves,
and writes out a proof for each leaf.

All digests are lower-case hex SHA-256, and those of nodes are joined as text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.common import prepare, saved, shuffle_width

# A block holds 2^BLOCK_LEVELS leaves.
BLOCK_LEVELS = 12
# The proof of a leaf: for each level, the sibling before or after its node, empty where there is none.
PROOF = "array<struct<before: string, after: string>>"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: of each value its length in bytes, a colon and the value; a hyphen for NULL."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings in a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def depth(leaves: int) -> int:
    """Levels above the leaves."""
    return (leaves - 1).bit_length()


def missing_nodes(places: np.ndarray, leaves: int) -> list[tuple[int, int]]:
    """Level and place of the fewest nodes that, with the leaves at ``places``, give the root.

    A node is missing if a neighbour shares its parent and neither it nor anything
    below it is known.
    """
    found, width = [], leaves
    for level in range(depth(leaves)):
        beside = places ^ 1
        needed = np.setdiff1d(beside[beside < width], places)
        found += [(level, int(at)) for at in needed]
        places, width = np.unique(places >> 1), (width + 1) >> 1
    return found


def parents(nodes: list[bytes]) -> list[bytes]:
    return [sha256(b"".join(nodes[i : i + 2])).hexdigest().encode() for i in range(0, len(nodes), 2)]


NODE_SCHEMA = "tree string, leaves long, level long, at long, digest binary, top boolean"


def nodes_above(every_level: bool):
    """For groups of neighbours at one level, the nodes above them that they determine: all, or the last."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch.to_pylist():
                nodes, level, at, top = group["nodes"], group["level"], group["first"], depth(group["leaves"])
                end, rows = min(top, level + BLOCK_LEVELS), []
                while True:
                    if level == end or every_level and rows is not None and level > group["level"]:
                        rows += [(group["tree"], group["leaves"], level, at + i, node, level == top) for i, node in enumerate(nodes)]
                    if level == end:
                        break
                    nodes, level, at = parents(nodes), level + 1, at >> 1
                yield pa.record_batch([pa.array(column) for column in zip(*rows)], names=["tree", "leaves", "level", "at", "digest", "top"])

    return grow


class Tree:
    """Leaves in blocks, and the nodes from the blocks' own roots up.

    ``leaves`` has the columns tree, order (what leaves of a tree are sorted by)
    and leaf; ``row`` is what else belongs to a leaf.
    """

    def __init__(self, leaves: DataFrame):
        # Sorted parts and the leaves that each holds of a tree give every leaf its place, without a sort in one task.
        # Equal leaves may change places, so their row number spreads them over parts.
        keys = ["tree", "order", "leaf"]
        numbered = leaves.withColumn("tie", F.monotonically_increasing_id())
        parts = numbered.repartitionByRange(shuffle_width(leaves.sparkSession), *keys, "tie").sortWithinPartitions(*keys)
        placed = saved(parts.withColumn("part", F.spark_partition_id()).withColumn("number", F.monotonically_increasing_id()), "leaves")
        held = placed.groupBy("tree", "part").agg(F.min("number").alias("first"), F.count("*").alias("held"))
        every = Window.partitionBy("tree")
        earlier = every.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        shift = F.coalesce(F.sum("held").over(earlier), F.lit(0)) - F.col("first")
        shifts = held.select("tree", "part", shift.alias("shift"), F.sum("held").over(every).alias("leaves"))
        at = F.col("number") + F.col("shift")
        leaf = F.struct(at.alias("at"), F.encode("leaf", "utf-8").alias("digest"), "row")
        inside = placed.join(shifts, ["tree", "part"]).groupBy("tree", "leaves", F.shiftright(at, BLOCK_LEVELS).alias("block"))
        self.blocks = saved(inside.agg(F.array_sort(F.collect_list(leaf), lambda x, y: (x["at"] - y["at"]).cast("int")).alias("held")), "blocks")

        nodes = F.transform("held", lambda x: x["digest"]).alias("nodes")
        groups = self.blocks.select("tree", "leaves", F.lit(0).alias("level"), F.shiftleft("block", BLOCK_LEVELS).alias("first"), nodes)
        self.nodes = last = saved(groups.mapInArrow(nodes_above(False), NODE_SCHEMA), "nodes")
        level = BLOCK_LEVELS
        while not last.filter((F.col("level") == level) & ~F.col("top")).isEmpty():
            inputs = last.filter((F.col("level") == level) & ~F.col("top")).groupBy("tree", "leaves", "level", F.shiftright("at", BLOCK_LEVELS).alias("group"))
            ordered = F.array_sort(F.collect_list(F.struct("at", "digest")))
            groups = inputs.agg(ordered.alias("held")).select("tree", "leaves", "level", F.shiftleft("group", BLOCK_LEVELS).alias("first"), nodes)
            last = saved(groups.mapInArrow(nodes_above(True), NODE_SCHEMA), "nodes")
            self.nodes = self.nodes.union(last)
            level += BLOCK_LEVELS

    def roots(self) -> DataFrame:
        return self.nodes.filter("top").select("tree", F.decode("digest", "utf-8").alias("root"))

    def proofs(self) -> DataFrame:
        """tree, row, leaf and proof (up to the tree's root) of every leaf."""

        def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tree, leaves, block, held in zip(*(batch.column(i).to_pylist() for i in range(4))):
                    nodes = missing_nodes(np.arange(held) + (block << BLOCK_LEVELS), leaves)
                    rows = [(tree, block, *node) for node in nodes]
                    if rows:
                        yield pa.record_batch([pa.array(column) for column in zip(*rows)], names=["tree", "block", "level", "at"])

        sizes = self.blocks.select("tree", "leaves", "block", F.size("held").alias("held"))
        wanted = sizes.mapInArrow(needed, "tree string, block long, level long, at long")
        fetched = wanted.join(self.nodes.select("tree", "level", "at", "digest"), ["tree", "level", "at"])
        outside = fetched.groupBy("tree", "block").agg(F.collect_list(F.struct("level", "at", "digest")).alias("outside"))
        row_type = self.blocks.schema["held"].dataType.elementType["row"].dataType.simpleString()
        proofs = self.blocks.join(outside, ["tree", "block"], "left").select("tree", "leaves", "held", "outside")
        return proofs.mapInArrow(expanded, f"tree string, leaf string, row {row_type}, proof {PROOF}")


def expanded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A proof for each leaf of a block, from the leaves and the nodes fetched for it."""
    for batch in batches:
        lists = batch.column("held")
        offsets, flat = lists.offsets.to_pylist(), lists.values
        for i, (tree, leaves, outside) in enumerate(zip(*(batch.column(name).to_pylist() for name in ("tree", "leaves", "outside")))):
            held = flat.slice(offsets[i], offsets[i + 1] - offsets[i])
            places, digests = held.field("at").to_numpy(), held.field("digest")
            known = {(node["level"], node["at"]): node["digest"] for node in outside or []}
            nodes, first, width, sides = digests.to_pylist(), int(places[0]), leaves, []
            for level in range(depth(leaves)):
                own = places >> level
                # The nodes of this level from the one before the block's to the one after them.
                row = np.array([known.get((level, first - 1), b""), *nodes, known.get((level, first + len(nodes)), b"")], dtype="S64")
                beside = np.where((own ^ 1) < width, row[(own ^ 1) - first + 1], b"")
                sides += [np.where(own & 1 == 1, beside, b""), np.where(own & 1 == 0, beside, b"")]
                nodes, first, width = parents(nodes), first >> 1, (width + 1) >> 1
            both = np.stack(sides, axis=1).reshape(len(places), -1, 2) if sides else np.zeros((len(places), 0, 2), dtype="S64")
            before, after = (pa.array(both[:, :, side].ravel().tolist(), pa.binary()).cast(pa.string()) for side in (0, 1))
            levels = pa.array(np.arange(len(places) + 1) * both.shape[1], pa.int32())
            proof = pa.ListArray.from_arrays(levels, pa.StructArray.from_arrays([before, after], names=["before", "after"]))
            yield pa.record_batch([pa.array([tree] * len(places), pa.string()), digests.cast(pa.string()), held.field("row"), proof], names=["tree", "leaf", "row", "proof"])


LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def proven_documents(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """doc_id, leaf, subroot (of the document's language), root and proof of every document, and the columns in ``keep``.

    A leaf is the digest of doc_id, source, lang, n_chars and text. NULL is a
    language of its own and comes first, as rows without a doc_id do in theirs.
    Repeated rows are leaves of their own with proofs of their own; the order of
    rows with equal doc_id follows from their digests. An empty table gives no rows.
    """
    prepare(docs.sparkSession)
    leaf = leaf_digest(*[F.col(name) for name in LEAF_COLUMNS])
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    row = F.struct(F.col("doc_id").cast("long").alias("doc_id"), *[F.col(name) for name in keep or []])
    below = Tree(saved(docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("order"), leaf.alias("leaf"), row.alias("row")), "digests"))

    subroots = below.roots().select(F.lit("").alias("tree"), F.col("tree").alias("order"), F.col("root").alias("leaf"), F.struct(F.col("tree").alias("language")).alias("row"))
    above = Tree(subroots)
    upper = above.proofs().join(above.roots(), "tree").select(F.col("row.language").alias("tree"), F.col("leaf").alias("subroot"), "root", F.col("proof").alias("upper"))
    proofs = below.proofs().join(upper, "tree")
    return proofs.select("row.*", "leaf", "subroot", "root", F.concat("proof", "upper").alias("proof"))
