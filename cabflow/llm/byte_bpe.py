"""Byte-level BPE encoding and decoding with numpy.

Distinct pieces of text are grouped by length into padded matrices of token
ids. In each round every row merges its leftmost pair of the lowest rank, so
all rows lose one token and the matrix one column; rows without a pair left are
written out and leave the matrix. The rank of a pair comes from a hash table.
"""

from __future__ import annotations

import base64
import functools
import heapq
import itertools

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import Remembered, file_system, prepare, slices, strings, text_column
from cabflow.llm.word_tokens import WHITE_SPACE

# Contractions, letters, digits and other signs with at most one space before
# them; of white space before a word, the last sign belongs to the word.
SPLIT_PATTERN = rf"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE_SPACE}\p{{L}}\p{{N}}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+"""

NO_PAIR = np.int32(2**31 - 1)
WIDTHS = [2, 3, 4, 6, 8, 12, 16, 24, 32, 64, 128, 256]
WIDTH_OF = [next(w for w in WIDTHS if w >= n) for n in range(WIDTHS[-1] + 1)]
MATRIX_CELLS = 1 << 19
PIECES_AT_ONCE = 200_000


class PairTable:
    """Open-addressing hash table from a pair of ids to the id of their union."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        bits = max(4, int(np.ceil(np.log2(len(pairs) * 4 + 1))))
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, dtype=np.int64)
        self.values = np.full(1 << bits, NO_PAIR, dtype=np.int32)
        slot, left = self._home(pairs), np.arange(len(pairs))
        while len(left):
            free = left[self.keys[slot[left]] == -1]
            self.keys[slot[free]] = pairs[free]  # of rows with one slot, the last is stored
            placed = self.keys[slot[left]] == pairs[left]
            self.values[slot[left[placed]]] = merged[left[placed]]
            left = left[~placed]
            slot[left] = (slot[left] + 1) & self.mask

    def _home(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged id of each pair, NO_PAIR where there is none; -1 stands for no token."""
        pairs = (left.astype(np.int64) << 32) | right.astype(np.int64)
        out = np.full(pairs.shape, NO_PAIR, dtype=np.int32)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        flat, result = pairs.ravel(), out.ravel()
        slot = self._home(flat[open_])
        while len(open_):
            found = self.keys[slot]
            hit = found == flat[open_]
            result[open_[hit]] = self.values[slot[hit]]
            go_on = ~hit & (found != -1)
            open_, slot = open_[go_on], (slot[go_on] + 1) & self.mask
        return result.reshape(pairs.shape)


class ByteBpe:
    """Encoder and decoder over a dictionary of token bytes to ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = [
            (a << 32 | b, rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if (a := ranks.get(token[:i])) is not None and (b := ranks.get(token[i:])) is not None
        ]
        self.pairs = PairTable(np.array([p for p, _ in pairs], dtype=np.int64), np.array([r for _, r in pairs], dtype=np.int32))
        self.known = Remembered(lambda pieces: self.encode_pieces([piece.encode() for piece in pieces]))

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids (little-endian, 32 bits) of each piece on its own."""
        out: list[bytes] = [b""] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if (whole := self.ranks.get(piece)) is not None:
                out[i] = whole.to_bytes(4, "little")
            elif len(piece) > WIDTHS[-1]:
                out[i] = self.merge_long(piece)
            elif piece:
                by_width.setdefault(WIDTH_OF[len(piece)], []).append(i)
        for width, rows in by_width.items():
            step = max(1, MATRIX_CELLS // width)
            for a in range(0, len(rows), step):
                self._merge_matrix(width, rows[a : a + step], pieces, out)
        return out

    def _merge_matrix(self, width: int, rows: list[int], pieces: list[bytes], out: list[bytes]) -> None:
        data = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in rows), dtype=np.uint8).reshape(-1, width)
        length = np.array([len(pieces[i]) for i in rows])
        row = np.array(rows)
        ids = np.where(np.arange(width) < length[:, None], self.single[data], np.int32(-1))
        rank = self.pairs.ranks(ids[:, :-1], ids[:, 1:])
        while len(row):
            at = rank.argmin(axis=1) if rank.shape[1] else np.zeros(len(row), dtype=np.int64)
            best = rank[np.arange(len(row)), at] if rank.shape[1] else np.full(len(row), NO_PAIR)
            done = best == NO_PAIR
            if done.any():
                for i, line, n in zip(row[done].tolist(), ids[done].astype("<u4"), length[done].tolist()):
                    out[i] = line[:n].tobytes()
                keep = ~done
                row, ids, rank, length, at, best = row[keep], ids[keep], rank[keep], length[keep], at[keep], best[keep]
                if not len(row):
                    return
            lines = np.arange(len(row))
            ids[lines, at] = best
            width = ids.shape[1] - 1
            columns = np.arange(width)
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), axis=1)
            columns = columns[:-1]
            rank = np.take_along_axis(rank, columns + (columns >= at[:, None]), axis=1)
            length = length - 1
            # Only the pairs beside the merged token have changed.
            for left in (at - 1, at):
                there = np.flatnonzero((left >= 0) & (left < width - 1))
                rank[there, left[there]] = self.pairs.ranks(ids[there, left[there]], ids[there, left[there] + 1])

    def merge_long(self, piece: bytes) -> bytes:
        """The same merges for one long piece, with a heap and linked neighbours."""
        ids = self.single[np.frombuffer(piece, dtype=np.uint8)]
        first = self.pairs.ranks(ids[:-1], ids[1:])
        heap = [(int(r), i) for i, r in enumerate(first.tolist()) if r != NO_PAIR]
        heapq.heapify(heap)
        ids, n = ids.tolist(), len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        text = self.tokens

        def rank(i: int) -> int | None:
            j = after[i]
            return self.ranks.get(text[ids[i]] + text[ids[j]]) if j < n else None

        while heap:
            merged, i = heapq.heappop(heap)
            if ids[i] < 0 or rank(i) != merged:
                continue  # one of the two has merged elsewhere meanwhile
            j = after[i]
            ids[i], ids[j] = merged, -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and (r := rank(k)) is not None:
                    heapq.heappush(heap, (r, k))
        return np.array([x for x in ids if x >= 0], dtype="<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        if len(texts) == 1 and len(texts[0]) > PIECES_AT_ONCE:
            found, parts = (m[0] for m in self.split.finditer(texts[0])), []
            while some := list(itertools.islice(found, PIECES_AT_ONCE)):
                parts += self.known.joined([some])
            return [b"".join(parts)]
        return self.known.joined([self.split.findall(text) for text in texts])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@functools.lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """One encoder per worker process, from a file of base64 tokens and ranks."""
    files, name = file_system(path)
    with files.open_input_stream(name) as source:
        return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, source.read().splitlines())})


def encode_documents(docs: DataFrame, rank_file: str, keep_ids: bool = False) -> DataFrame:
    """Encode every whole text, decode the ids again and describe both.

    Columns: doc_id, n_tokens, ids_sha256 (ids as little-endian 32-bit
    numbers), decoded_sha256 (decoded bytes) and, with ``keep_ids``, the ids
    themselves as binary. NULL texts count as empty and have no ids; rows that
    repeat stay as they are; an empty table gives no rows.
    """
    import hashlib

    prepare(docs.sparkSession)

    def encode(batches):
        bpe = byte_bpe(rank_file)
        for batch in batches:
            doc_ids, texts = batch.column("doc_id"), strings(batch, "text")
            for a, b in slices(texts):
                ids = bpe.encode(texts[a:b])
                columns = [
                    doc_ids.slice(a, b - a),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                    pa.array([hashlib.sha256(bpe.decode(x)).hexdigest() for x in ids], pa.string()),
                ]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if keep_ids:
                    columns, names = [*columns, pa.array(ids, pa.binary())], [*names, "ids"]
                yield pa.record_batch(columns, names=names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + (", ids binary" if keep_ids else "")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_column(docs).alias("text")).mapInArrow(encode, schema)
