"""Aligning the tokens of two tokenizers.

Both tokenizers cut a text into runs of bytes. Where runs of both end, the text falls apart
into groups that hold the same bytes in either vocabulary, such as one token here and three
there. Within a group the last tokens of both sides end together: they are linked.

Texts are cut into chunks, each tokenizer wherever it may be cut without changing its
tokens, so the two sides of a chunk rarely end at the same byte. A chunk becomes a
:class:`Fragment`: an open prefix, closed groups and an open suffix. Fragments that lie next
to each other make one fragment, in any bracketing, so those of a very long text are
composed in a tree whose branches run in different tasks.
"""

from __future__ import annotations

import hashlib
import os
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lakeshore.llm.byte_pairs import Encoder, gather, ranks_file
from lakeshore.llm.storage import stored
from lakeshore.llm.words import slices, text_bytes

PIECES = "piece_bpe_32k.model"

# Texts of more bytes than this are cut into chunks of about as many signs.
CHUNK = 1 << 17
_TOGETHER = 8  # fragments composed by one task

# Where a text may be cut without changing its tokens. The byte-level side ends a token
# after a run of letters; on the other side a space after anything else begins one.
_BYTE_CUT = regex.compile(r"(?<=\p{L})(?=\P{L})")
_PIECE_CUT = regex.compile(r"(?<=[^ \u2581])(?= .)", regex.DOTALL)


def pieces_file(folder: str | None = None) -> str:
    """The piece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES)


@dataclass
class Tokens:
    """Tokens of both sides: their ids and the bytes of the text at which they end."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def __add__(self, other: "Tokens") -> "Tokens":
        return Tokens(*(np.concatenate([x, y]) for x, y in zip(self.columns(), other.columns())))

    def columns(self) -> list[np.ndarray]:
        return [self.a, self.a_ends, self.b, self.b_ends]

    def split(self, end: int) -> tuple["Tokens", "Tokens"]:
        """Those that end up to a byte, and those beyond."""
        i, j = np.searchsorted(self.a_ends, end, "right"), np.searchsorted(self.b_ends, end, "right")
        return Tokens(self.a[:i], self.a_ends[:i], self.b[:j], self.b_ends[:j]), Tokens(self.a[i:], self.a_ends[i:], self.b[j:], self.b_ends[j:])


NO_TOKENS = Tokens(*[np.zeros(0, np.int64)] * 4)


class Aligner:
    """Two vocabularies: byte pairs (side a) and pieces of text (side b)."""

    def __init__(self, ranks: str, pieces: str):
        self.encoder, self.pieces = Encoder.load(ranks), SentencePieceProcessor(model_file=pieces)
        words = [self._bytes_of(i) for i in range(self.pieces.get_piece_size())]
        self.b_lengths = np.array([len(w) for w in words], np.int64)
        self.b_places = np.cumsum(self.b_lengths) - self.b_lengths
        self.b_bytes = np.frombuffer(b"".join(words), np.uint8)
        self.pairs = self._pairs(words)
        names = [b"%d," % i for i in range(max(len(self.encoder.lengths), len(words)))]
        self.name_lengths = np.array([len(n) for n in names], np.int64)
        self.name_places = np.cumsum(self.name_lengths) - self.name_lengths
        self.names = np.frombuffer(b"".join(names), np.uint8)

    @classmethod
    @cache
    def load(cls, ranks: str, pieces: str) -> "Aligner":
        return cls(ranks, pieces)

    def _bytes_of(self, piece: int) -> bytes:
        text = self.pieces.id_to_piece(piece)
        return bytes([int(text[3:5], 16)]) if self.pieces.is_byte(piece) else text.replace("\u2581", " ").encode()

    def _pairs(self, words: list[bytes]) -> np.ndarray:
        """All pairs of ids that can end together: one side's bytes end with the other's.
        Their number depends on the vocabularies alone."""
        encoder = self.encoder
        ours = {encoder.bytes[p : p + n].tobytes(): i for i, (p, n) in enumerate(zip(encoder.places, encoder.lengths)) if n}
        theirs: dict[bytes, list[int]] = {}
        for i, word in enumerate(words):
            theirs.setdefault(word, []).append(i)
        found = {(ours[w[k:]], i) for i, w in enumerate(words) for k in range(len(w)) if w[k:] in ours}
        found |= {(a, i) for w, a in ours.items() for k in range(len(w)) for i in theirs.get(w[k:], ())}
        return np.array(sorted(a << 32 | b for a, b in found), np.int64)

    def encode(self, full: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of texts on both sides, and how many each text has; every text starts with
        the space that side b adds itself."""
        packed = self.encoder.encode(full)
        places = np.frombuffer(packed.buffers()[1], np.int32)[: len(packed) + 1].astype(np.int64) // 4
        a = np.frombuffer(packed.buffers()[2], np.uint32).astype(np.int64) if places[-1] else np.zeros(0, np.int64)
        return a, np.diff(places), *self.encode_pieces([t[1:] for t in full.to_pylist()])

    def encode_pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.pieces.encode(texts, num_threads=1)
        counts = np.array([len(f) for f in found], np.int64)
        return np.concatenate([np.zeros(0, np.int64), *(np.array(f, np.int64) for f in found)]), counts

    def spelt(self, b: np.ndarray, counts: np.ndarray, data: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Whether the pieces of each text join to its bytes."""
        ends = np.concatenate([[0], np.cumsum(self.b_lengths[b])])[np.concatenate([[0], np.cumsum(counts)])]
        same = np.diff(ends) == np.diff(places)
        joined = gather(self.b_bytes, self.b_places[b], self.b_lengths[b])
        if same.all() and np.array_equal(joined, data):
            return same
        return np.array([
            ok and np.array_equal(joined[ends[i] : ends[i + 1]], data[places[i] : places[i + 1]]) for i, ok in enumerate(same.tolist())
        ], bool)

    def close(self, tokens: Tokens) -> "Groups":
        """Group tokens whose sides end together at the last of them."""
        a, a_ends, b, b_ends = tokens.columns()
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_last, b_last = np.searchsorted(a_ends, shared), np.searchsorted(b_ends, shared)
        a_sizes, b_sizes = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        # Side a of a group comes first, so its tokens move back by the b tokens before it.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(b_last + 1 - b_sizes, a_sizes)] = a
        order[np.arange(len(b)) + np.repeat(a_last + 1, b_sizes)] = b
        lengths = self.name_lengths[order]
        text = gather(self.names, self.name_places[order], lengths)
        ends = np.cumsum(lengths)
        group_ends = ends[a_last + b_last + 1]
        text[ends[a_last + b_last + 1 - b_sizes] - 1] = ord("|")
        text[group_ends - 1] = ord(";")
        links = np.searchsorted(self.pairs, a[a_last] << 32 | b[b_last]).astype(np.int32)
        return Groups(text.tobytes(), links.tobytes(), group_ends, shared)

    def align(self, texts: pa.Array) -> list[tuple]:
        """For each text the number of tokens on both sides and of groups, the text of the
        groups and their links. Null and empty texts, and those that pieces can't spell,
        have none."""
        known = np.array([bool(t) for t in texts.to_pylist()], bool)
        full = pa.array([" " + t for t in texts.filter(pa.array(known)).to_pylist()], pa.string())
        data, places = text_bytes(full)
        a, a_counts, b, b_counts = self.encode(full)
        good = self.spelt(b, b_counts, data, places)
        a, b = a[np.repeat(good, a_counts)], b[np.repeat(good, b_counts)]
        a_counts, b_counts, sizes = a_counts * good, b_counts * good, np.diff(places) * good
        found = self.close(Tokens(a, np.cumsum(self.encoder.lengths[a]), b, np.cumsum(self.b_lengths[b])))
        stops = np.concatenate([[0], np.searchsorted(found.shared, np.cumsum(sizes), "right")])
        marks = np.concatenate([[0], found.ends])[stops].tolist()
        stops = stops.tolist()
        rows = iter([
            (n_a, n_b, found.text[marks[i] : marks[i + 1]], found.links[4 * stops[i] : 4 * stops[i + 1]])
            for i, (n_a, n_b) in enumerate(zip(a_counts.tolist(), b_counts.tolist()))
        ])
        return [next(rows) if k else (0, 0, b"", b"") for k in known.tolist()]

    def fragment(self, tokens: Tokens) -> "Fragment":
        """The fragment of neighbouring tokens."""
        shared = np.intersect1d(tokens.a_ends, tokens.b_ends, assume_unique=True)
        if not len(shared):
            return Fragment(False, tokens, b"", b"", NO_TOKENS)
        head, rest = tokens.split(shared[0])
        middle, tail = rest.split(shared[-1])
        groups = self.close(middle)
        return Fragment(True, head, groups.text, groups.links, tail)

    def compose(self, x: "Fragment", y: "Fragment") -> "Fragment":
        """The fragment of two that lie next to each other."""
        if not x.closed:
            both = self.fragment(x.head + y.head)
            return Fragment(True, both.head, both.text + y.text, both.links + y.links, y.tail) if y.closed else both
        between = self.fragment(x.tail + y.head)
        if not between.closed:
            return Fragment(True, x.head, x.text, x.links, between.head)
        first = self.close(between.head)
        text, links = x.text + first.text + between.text + y.text, x.links + first.links + between.links + y.links
        return Fragment(True, x.head, text, links, y.tail if y.closed else between.tail)

    def chunk(self, a_text: str, a_begin: int, b_text: str, b_begin: int) -> tuple["Fragment", int, int, bool]:
        """The fragment of one chunk, its numbers of tokens, and whether pieces can spell it."""
        packed = self.encoder.encode(pa.array([a_text]))[0].as_py()
        a = np.frombuffer(packed, np.uint32).astype(np.int64)
        b, counts = self.encode_pieces([b_text[1:]])
        spelt = bool(self.spelt(b, counts, *text_bytes(pa.array([b_text])))[0])
        tokens = Tokens(a, a_begin + np.cumsum(self.encoder.lengths[a]), b, b_begin + np.cumsum(self.b_lengths[b]))
        return self.fragment(tokens) if spelt else Fragment(False, NO_TOKENS, b"", b"", NO_TOKENS), len(a), len(b), spelt


@dataclass
class Groups:
    """Groups as text (``a1,a2|b1;`` for each), the place in ``Aligner.pairs`` of each link
    (32-bit numbers), and where each group ends in ``text`` and in the bytes aligned."""

    text: bytes
    links: bytes
    ends: np.ndarray
    shared: np.ndarray


@dataclass
class Fragment:
    """Tokens of a part of a text. Both sides of ``head`` end at the first byte where any do,
    closed groups follow, and ``tail`` is what no shared end closes. Without any shared end
    (``closed`` is false) all tokens are in ``head``."""

    closed: bool
    head: Tokens
    text: bytes
    links: bytes
    tail: Tokens


def cut(text: str, size: int) -> Iterator[tuple[str, int, str, int]]:
    """Chunks of a text: what each side encodes, and at which byte it begins. The texts begin
    with the space that is added before the first word. A side may have nothing in a chunk."""
    full = " " + text
    places = []
    for pattern in (_BYTE_CUT, _PIECE_CUT):
        at = [0]
        for target in range(size, len(full), size):
            found = pattern.search(full, target) if target > at[-1] else None
            at.append(found.start() if found else at[-1] if target <= at[-1] else len(full))
        places.append([*at, len(full)])
    begins = [0, 0]
    for i in range(len(places[0]) - 1):
        parts = [full[p[i] : p[i + 1]] for p in places]
        yield parts[0], begins[0], parts[1], begins[1]
        begins = [b + len(part.encode()) for b, part in zip(begins, parts)]


def align_tokens(docs: DataFrame, ranks: str | None = None, pieces: str | None = None, groups: bool = False) -> DataFrame:
    """Align both tokenizations of every text.

    Returns ``doc_id``; ``n_a``, ``n_b`` and ``n_groups``; ``groups_sha256``, the digest of the
    groups written as ``a1,a2|b1;a3|b2,b3`` (empty without tokens), and with ``groups`` that
    text itself; and ``links``, packed 32-bit places in ``Aligner.pairs``. Null and empty texts,
    and those whose pieces don't spell them, have no tokens. Every row is handled on its own,
    so rows may repeat; further columns are left out.
    """
    paths = ranks or ranks_file(), pieces or pieces_file()
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links binary" + ", groups string" * groups

    def rows(ids: pa.Array, found: list[tuple]) -> pa.RecordBatch:
        texts = [f[2][:-1] for f in found]
        columns = [
            ids, pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64()),
            pa.array([len(f[3]) // 4 for f in found], pa.int64()),
            pa.array([hashlib.sha256(t).hexdigest() if t else "" for t in texts], pa.string()), pa.array([f[3] for f in found], pa.binary()),
        ] + [pa.array([t.decode() for t in texts], pa.string())] * groups
        return pa.RecordBatch.from_arrays(columns, [c.split(" ")[0] for c in schema.split(", ")])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.load(*paths)
        for batch in slices(batches):
            yield rows(batch["doc_id"], aligner.align(batch["text"]))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch["text"].to_pylist()):
                for part, (a, a_begin, b, b_begin) in enumerate(cut(text, CHUNK)):
                    yield pa.RecordBatch.from_pylist(
                        [dict(row=batch["row"][i].as_py(), doc_id=batch["doc_id"][i].as_py(), part=part, a=a, a_begin=a_begin, b=b, b_begin=b_begin)],
                        pa.schema([*(batch.schema.field(c) for c in ("row", "doc_id")), ("part", pa.int64()), ("a", pa.string()),
                                   ("a_begin", pa.int64()), ("b", pa.string()), ("b_begin", pa.int64())]),
                    )

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.load(*paths)
        for batch in batches:
            texts = zip(*(batch[c].to_pylist() for c in ("a", "a_begin", "b", "b_begin")))
            made = pa.array([pickle.dumps(aligner.chunk(*t)) for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("row", "doc_id", "part")), made], ["row", "doc_id", "part", "fragment"])

    def composed(table: pa.Table) -> pa.Table:
        aligner = Aligner.load(*paths)

        def both(x: tuple, y: tuple) -> tuple:
            spelt = x[3] and y[3]
            return aligner.compose(x[0], y[0]) if spelt else x[0], x[1] + y[1], x[2] + y[2], spelt

        table = table.sort_by("part")
        made = pickle.dumps(reduce(both, map(pickle.loads, table["fragment"].to_pylist())))
        first = table.slice(0, 1)
        part = pa.array([first["part"][0].as_py() // _TOGETHER], pa.int64())
        return pa.table([first["row"], first["doc_id"], part, pa.array([made], pa.binary())], ["row", "doc_id", "part", "fragment"])

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.load(*paths)
        for batch in batches:
            found = []
            for fragment, n_a, n_b, spelt in map(pickle.loads, batch["fragment"].to_pylist()):
                first = aligner.close(fragment.head)
                found.append((n_a, n_b, first.text + fragment.text, first.links + fragment.links) if spelt else (0, 0, b"", b""))
            yield rows(batch["doc_id"], found)

    size = F.coalesce(F.octet_length("text"), F.lit(0))
    long = docs.where(size > CHUNK).withColumn("row", F.monotonically_increasing_id())
    parts = f"row bigint, doc_id {id_type}, part bigint"
    texts = long.mapInArrow(chunks, f"{parts}, a string, a_begin bigint, b string, b_begin bigint")
    tree = texts.repartition("row", "part").mapInArrow(fragments, f"{parts}, fragment binary")
    most = docs.agg(F.max(size)).first()[0] or 0
    while most > CHUNK:
        tree = tree.groupBy("row", F.floor(F.col("part") / _TOGETHER)).applyInArrow(composed, f"{parts}, fragment binary")
        most /= _TOGETHER
    return docs.where(size <= CHUNK).mapInArrow(whole, schema).unionByName(tree.mapInArrow(finished, schema))


def rate_links(aligned: DataFrame, ranks: str | None = None, pieces: str | None = None) -> DataFrame:
    """Add to what :func:`align_tokens` returns how common each text's links are: ``n_best``
    of them have the count that is the highest for their piece in the whole table, and
    ``count_sum`` adds up their counts.

    There are as many different links as ``Aligner.pairs`` (324,297 for the usual files),
    however large the table, so their counts are sent to every task."""
    paths = ranks or ranks_file(), pieces or pieces_file()
    spark = aligned.sparkSession

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(Aligner.load(*paths).pairs), np.int64)
        for batch in batches:
            totals += np.bincount(np.frombuffer(b"".join(batch["links"].to_pylist()), np.int32), minlength=len(totals))
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["pair", "n"])

    rows = aligned.select("links").mapInArrow(counted, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    sent = spark.sparkContext.broadcast((rows["pair"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)))

    @F.arrow_udf("n_best bigint, count_sum bigint")
    def rated(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = Aligner.load(*paths).pairs
        counts, highest = np.zeros(len(pairs), np.int64), np.zeros(int((pairs & 0xFFFFFFFF).max()) + 1, np.int64)
        counts[sent.value[0]] = sent.value[1]
        np.maximum.at(highest, pairs & 0xFFFFFFFF, counts)
        best = counts == highest[pairs & 0xFFFFFFFF]
        for column in batches:
            texts = [np.frombuffer(t, np.int32) for t in column.to_pylist()]
            found = [[int(values[t].sum()) for t in texts] for values in (best, counts)]
            yield pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in found], ["n_best", "count_sum"])

    return aligned.withColumn("_rated", rated("links")).select("*", "_rated.*").drop("_rated")


def align_corpus(docs: DataFrame, ranks: str | None = None, pieces: str | None = None) -> DataFrame:
    """Align every text and rate its links by the whole table."""
    return rate_links(stored(align_tokens(docs, ranks, pieces), "aligned-tokens"), ranks, pieces)
