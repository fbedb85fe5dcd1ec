"""Byte-level byte-pair encoding and decoding of text columns.

A piece of text starts as single bytes; the leftmost pair of neighbours with the lowest
rank merges, again and again. A segment tree over the byte positions keeps the lowest
rank (and the leftmost place of it) at its root. A merge changes the pairs of the two
live neighbours only, so it updates a logarithmic number of nodes, and a piece of a
million letters is no trouble. Many pieces are encoded in step with one another, each
with its own tree, all trees in one array.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.llm.pieces import Memory, split_texts
from lakeshore.llm.words import slices

RANKS = "byte_bpe_50k.tiktoken"

_NONE = np.iinfo(np.int64).max
_TOGETHER = 1 << 19  # tree leaves handled at once
_POOL = 1 << 22  # remembered ids


def ranks_file(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A column of byte strings that end at ``ends`` (which starts with 0)."""
    places = pa.py_buffer(ends.astype(np.int32).tobytes())
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, places, pa.py_buffer(data.tobytes())])


class Encoder:
    """A vocabulary of byte strings, each with its rank, which is its id as well."""

    def __init__(self, ranks: dict[bytes, int]):
        self.single = np.full(256, -1, np.int64)
        pairs = {}
        for token, rank in ranks.items():
            if len(token) == 1:
                self.single[token[0]] = rank
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        if (self.single < 0).any():
            raise ValueError("the vocabulary lacks single bytes")
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()], np.int64)
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        self.places = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)
        self.memory, self.pool, self.used = Memory(19), np.zeros(_POOL, np.uint32), 0

    @classmethod
    @cache
    def load(cls, path: str) -> "Encoder":
        """Read lines of a base64 token and its rank; once per process."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair once merged, or _NONE."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((right >= 0) & (self.pairs[at] == pair), self.merged[at], _NONE)

    def _merge(self, ids: np.ndarray) -> np.ndarray:
        """Merge rows of ids, padded at the right with -1 to one more than a power of
        two; merged-away places become -1."""
        count, wide = ids.shape
        leaves = wide - 1
        bits = leaves.bit_length() - 1
        place = np.arange(leaves)
        flat = ids.reshape(-1)
        after = np.tile(np.append(place + 1, leaves), (count, 1))
        lengths = (ids >= 0).sum(1)
        after[np.arange(count), lengths - 1] = leaves
        after = after.reshape(-1)
        before = np.tile(np.append(np.maximum(place - 1, 0), 0), (count, 1)).reshape(-1)

        def keyed(ranks: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.where(ranks == _NONE, _NONE, ranks << bits | at)

        tree = np.full((count, 2 * leaves), _NONE, np.int64)
        tree[:, leaves:] = keyed(self._rank(ids[:, :-1], ids[:, 1:]), place)
        for level in range(bits - 1, -1, -1):
            below = tree[:, 2 << level : 4 << level]
            tree[:, 1 << level : 2 << level] = np.minimum(below[:, ::2], below[:, 1::2])
        tree = tree.reshape(-1)
        row = np.arange(count)
        while True:
            root = tree[row * 2 * leaves + 1]
            live = root != _NONE
            row, root = row[live], root[live]
            if not len(row):
                return ids
            own, nodes = row * wide, row * 2 * leaves
            at, token = root & (leaves - 1), root >> bits
            gone = after[own + at]
            beyond = after[own + gone]
            flat[own + at], flat[own + gone] = token, -1
            after[own + at], before[own + beyond] = beyond, at
            ahead = before[own + at]
            changed = np.stack([at, ahead])
            ranks = self._rank(flat[own + changed], flat[own + after[own + changed]])
            tree[nodes + leaves + gone] = _NONE
            tree[nodes + leaves + changed] = keyed(ranks, changed)
            node = leaves + np.stack([at, ahead, gone])
            for _ in range(bits):
                node >>= 1
                tree[nodes + node] = np.minimum(tree[nodes + 2 * node], tree[nodes + 2 * node + 1])

    def encode_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode spans of bytes: all ids in a row, and how many each span has."""
        lengths = ends - starts
        width = np.maximum(2, 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64))
        found, order, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], np.zeros(len(starts), np.int64)
        for leaves in np.unique(width).tolist():
            same = np.flatnonzero(width == leaves)
            for some in np.array_split(same, -(-len(same) * leaves // _TOGETHER)):
                inside = np.arange(leaves + 1) < lengths[some, None]
                ids = np.full((len(some), leaves + 1), -1, np.int64)
                ids[inside] = self.single[gather(data, starts[some], lengths[some])]
                ids = self._merge(ids)
                counts[some] = (ids >= 0).sum(1)
                found.append(ids[ids >= 0])
                order.append(some)
        found, order = np.concatenate(found), np.concatenate(order)
        begins = np.zeros(len(starts), np.int64)
        begins[order] = np.cumsum(counts[order]) - counts[order]
        return gather(found, begins, counts), counts

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        pieces = split_texts(texts)
        if self.used > _POOL // 2:
            self.memory.clear()
            self.used = 0
        new = self.memory.unknown(pieces.hashes)
        ids, counts = self.encode_pieces(pieces.data, pieces.starts[new], pieces.ends[new])
        if self.used + len(ids) > len(self.pool):  # a very long text
            self.pool = np.concatenate([self.pool[: self.used], np.zeros(len(ids), np.uint32)])
        self.pool[self.used : self.used + len(ids)] = ids
        begins = self.used + np.cumsum(counts) - counts
        self.used += len(ids)
        found = self.memory.look_up(pieces.hashes, new, begins << 32 | counts)
        counts = found & 0xFFFFFFFF
        ends = np.concatenate([[0], np.cumsum(counts)])[pieces.first]
        return _binary(gather(self.pool, found >> 32, counts), ends * 4)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that packed ids stand for; nulls stand for none."""
        ids = ids.fill_null(b"") if ids.null_count else ids
        places = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset : ids.offset + len(ids) + 1].astype(np.int64)
        data = ids.buffers()[2]
        numbers = np.frombuffer(data, np.uint8)[places[0] : places[-1]] if data is not None else np.zeros(0, np.uint8)
        numbers = numbers.copy().view("<u4").astype(np.int64)
        lengths = self.lengths[numbers]
        ends = np.concatenate([[0], np.cumsum(lengths)])[(places - places[0]) // 4]
        return _binary(gather(self.bytes, self.places[numbers], lengths), ends)


def _by_slices(work, column: pa.Array) -> pa.Array:
    parts = [work(part.column(0)) for part in slices(iter([pa.RecordBatch.from_arrays([column], ["text"])]))]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())


def encode(text: Column | str, path: str) -> Column:
    """Token ids of a text column by the rank file at ``path``, packed as little-endian
    unsigned 32-bit numbers, as training files hold them. Null and empty texts have none.
    Strings of special tokens are ordinary text."""

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder.load(path)
        for column in batches:
            yield _by_slices(encoder.encode, column)

    return encoded(text)


def decode(ids: Column | str, path: str) -> Column:
    """The UTF-8 bytes that packed token ids stand for."""

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder.load(path)
        for column in batches:
            step = 256  # bounds the memory for long texts
            parts = [encoder.decode(column.slice(i, step)) for i in range(0, len(column), step)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return decoded(ids)
