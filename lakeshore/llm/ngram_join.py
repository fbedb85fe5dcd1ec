"""Similarity join of documents on their word n-grams.

Two documents link when the Jaccard similarity of their sets of word n-grams is at
least a threshold. Comparing all pairs is out of the question; the join compares
only pairs that can reach the threshold:

* **rare first**: n-grams are ordered by the number of documents that hold them. Two
  sets that are similar enough must share an n-gram among the first few of each, its
  *prefix*; n-grams that only one document holds come first and need no join at all;
* **length**: a set can't be similar to a much larger one;
* **position**: what precedes the common n-gram can't be shared, which bounds the
  overlap from above;
* **suffix**: n-grams are dealt into parts by their value; the overlap can't exceed
  the sum, over the parts, of the smaller count.

A pair that passes is verified exactly, once. Documents with equal sets are one class
and take part once. In each list of documents with a common prefix n-gram all are
first compared with the least altered one, which joins a large group of near copies
in linear work; pairs that are then in one component are not compared again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.components import connected_components
from lakeshore.llm.storage import shuffle_partitions, stored
from lakeshore.llm.words import SPACED, find_words, grams, mix, slices

# An n-gram held by this many documents or more counts as held by this many, so that a
# task never has to keep the documents of a very common one.
COMMON = 0xFFFF
_LOW = np.uint64(40)  # bits of an n-gram's hash that are sent; the bucket tells more
_MASK = np.uint64((1 << 40) - 1)
_PARTS = 8
# N-grams that a task gathers before it lets go of the common ones.
_GATHERED = 1 << 22

_PACKED = "bucket int, kind int, ids binary, owners binary, grams binary"


@dataclass(frozen=True)
class Similarity:
    """Sets link when ``100 * common >= percent * all``, over ``n`` words a gram."""

    n: int = 5
    percent: int = 80

    def prefix(self, size: Column) -> Column:
        """How many of a set's first n-grams must hold a common one."""
        return size - F.ceil(size * self.percent / 100) + 1

    def needed(self, one: Column, other: Column) -> Column:
        """The least overlap of two linked sets of these sizes."""
        return F.ceil((one + other) * self.percent / (100 + self.percent))


def sets_of(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of every text, as hashes, and how many each has. Fewer
    than ``n`` words make one gram together; no words make none."""
    words = find_words(texts, SPACED)
    whole = words.whole(n)
    owner, found = words.owner[whole], words.grams(n)[whole]
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    if len(short):
        ends = words.first[short + 1]
        made = [grams(words.hashes[a:b], n)[0] for a, b in zip(words.first[short], ends)]
        owner, found = np.concatenate([owner, short]), np.concatenate([found, np.array(made, np.uint64)])
        order = np.argsort(owner, kind="stable")
        owner, found = owner[order], found[order]
    places = np.searchsorted(owner, np.arange(len(texts) + 1))
    distinct = [np.unique(found[a:b]) for a, b in zip(places[:-1], places[1:])]
    return np.concatenate([*distinct, np.zeros(0, np.uint64)]), np.array([len(x) for x in distinct], np.int64)


def _packed(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
    names = [x.split()[0] for x in _PACKED.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)


def _dealt(bucket: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each bucket that occurs, the places where it does."""
    order = np.argsort(bucket.astype(np.uint16) if buckets < 1 << 16 else bucket, kind="stable")
    places = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(places)):
        yield int(b), order[places[b] : places[b + 1]]


def _home(ids: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(ids.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def _send_grams(n: int, buckets: int) -> Callable:
    """Documents to packed n-grams by bucket of hashes (kind 1) and packed set sizes
    and signatures by bucket of documents (kind 0). A set that this task has just seen
    sends no n-grams again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple] = set()
        for part in slices(batches):
            ids, names = (part.column(c).to_numpy(zero_copy_only=False) for c in range(2))
            found, sizes = sets_of(part.column(2), n)
            ends = np.cumsum(sizes)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (found, mix(found + np.uint64(1)))]
            marks = np.stack([x[ends] - x[ends - sizes] for x in sums], 1)
            new = np.zeros(len(ids), bool)
            for i, key in enumerate(map(tuple, marks.tolist())):
                if sizes[i] and key not in seen:
                    new[i] = True
                    seen.add(key)
            if len(seen) > 200_000:
                seen.clear()
            about = np.column_stack([*(x.astype(np.uint64) for x in (ids, names, sizes)), marks, new.astype(np.uint64)])
            rows = [(b, 0, about[at].tobytes(), b"", b"") for b, at in _dealt(_home(ids, buckets), buckets)]
            owner = np.repeat(np.arange(len(ids)), sizes)
            found, owner = found[new[owner]], owner[new[owner]]
            bucket = ((found >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            low = (mix(found) & _MASK).view(np.uint8).reshape(-1, 8)[:, :5]
            for b, at in _dealt(bucket, buckets):
                own, index = np.unique(owner[at], return_inverse=True)
                rows.append((b, 1, ids[own].tobytes(), index.astype(np.uint32).tobytes(), low[at].tobytes()))
            if rows:
                yield _packed(rows)

    return run


def _rank(buckets: int) -> Callable:
    """Packed n-grams of a bucket to (document, rank) for each that several documents
    hold, dealt by document. A rank is the number of holders, then the n-gram itself:
    smaller is rarer."""

    def send(ids: np.ndarray, ranks: np.ndarray) -> Iterator[pa.RecordBatch]:
        rows = [(b, 1, ids[at].tobytes(), b"", ranks[at].tobytes()) for b, at in _dealt(_home(ids, buckets), buckets)]
        if rows:
            yield _packed(rows)

    def ranked(low: np.ndarray, ids: np.ndarray, common: np.ndarray, bucket: int, last: bool):
        """What can be sent, what must wait for more, and the common n-grams."""
        if len(low) >= 1 << 24:
            order = np.argsort(low, kind="stable")
        else:  # sorting plain numbers is much faster; it is done in place, as there are many
            order = low << np.uint64(24)
            order |= np.arange(len(low), dtype=np.uint64)
            order.sort()
            order &= np.uint64((1 << 24) - 1)
            order = order.view(np.int64)
        low, ids = low[order], ids[order]
        del order
        starts = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
        copies, grams = np.diff(np.concatenate([starts, [len(low)]])), low[starts]
        many = (copies >= COMMON) | np.isin(grams, common)
        common = np.union1d(common, grams[many])
        held = np.where(many, COMMON, copies)
        ready = held > 1 if last else many
        ranks = held[ready].astype(np.uint64) << np.uint64(47) | np.uint64(bucket & 127) << _LOW | grams[ready]
        go = np.repeat(ready, copies)
        return ids[go], np.repeat(ranks, copies[ready]), low[~go], ids[~go], common

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, size = None, 0
        lows: list[np.ndarray] = []
        owners: list[np.ndarray] = []
        common = np.zeros(0, np.uint64)

        def settle(last: bool):
            nonlocal lows, owners, common, size
            if not any(map(len, lows)):
                return
            gathered = [np.concatenate(lows), np.concatenate(owners)]
            lows, owners = [], []  # not needed twice
            ids, ranks, low, left, common = ranked(gathered.pop(0), gathered.pop(), common, now, last)
            lows, owners, size = ([], [], 0) if last else ([low], [left], 0)
            yield from send(ids, ranks)

        for batch in batches:
            for row in range(batch.num_rows):
                bucket, kind, ids, index, low = (batch.column(c)[row].as_py() for c in range(5))
                if kind == 0:
                    yield _packed([(bucket, kind, ids, index, low)])
                    continue
                if bucket != now:
                    yield from settle(True)
                    now, common = bucket, np.zeros(0, np.uint64)
                wide = np.zeros((len(low) // 5, 8), np.uint8)
                wide[:, :5] = np.frombuffer(low, np.uint8).reshape(-1, 5)
                lows.append(wide.reshape(-1).view(np.uint64))
                owners.append(np.frombuffer(ids, np.int64)[np.frombuffer(index, np.uint32)])
                size += len(wide)
                if size >= _GATHERED:
                    yield from settle(False)
        yield from settle(True)

    return run


_SETS = "row bigint, doc bigint, size bigint, mark_a bigint, mark_b bigint, sent boolean, shared array<bigint>, parts array<int>"


def _assemble(percent: int) -> Callable:
    """Packed sizes and ranks of a bucket of documents to one row for each document.
    ``shared`` is null where too many n-grams are the document's own for any link."""

    def rows(about: list[np.ndarray], ids: list[np.ndarray], ranks: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if not about:
            return
        table = np.concatenate(about)
        who = np.concatenate([*ids, np.zeros(0, np.int64)])
        rank = np.concatenate([*ranks, np.zeros(0, np.uint64)])
        order = np.argsort(who, kind="stable")
        who, rank = who[order], rank[order]
        for begin in range(0, len(table), 2000):
            some = table[begin : begin + 2000]
            key, doc, size, mark_a, mark_b = (some[:, c].astype(np.int64) for c in range(5))
            sent = some[:, 5] > 0
            first, last = np.searchsorted(who, key), np.searchsorted(who, key, "right")
            most = size - -(-size * percent // 100)
            shared, parts = [], []
            for i in range(len(doc)):
                if not sent[i] or size[i] - (last[i] - first[i]) > most[i]:
                    shared.append(None)
                    parts.append(None)
                    continue
                own = np.sort(rank[first[i] : last[i]])
                shared.append(own.view(np.int64))
                parts.append(np.bincount((own & np.uint64(_PARTS - 1)).astype(np.int64), minlength=_PARTS).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    *map(pa.array, (key, doc, size, mark_a, mark_b, sent)),
                    pa.array(shared, pa.list_(pa.int64())), pa.array(parts, pa.list_(pa.int32())),
                ],
                [x.split()[0] for x in _SETS.split(", ")],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, about, who, ranks = None, [], [], []
        for batch in batches:
            for row in range(batch.num_rows):
                bucket, kind, ids, _, held = (batch.column(c)[row].as_py() for c in range(5))
                if bucket != now:
                    yield from rows(about, who, ranks)
                    now, about, who, ranks = bucket, [], [], []
                if kind == 0:
                    about.append(np.frombuffer(ids, np.uint64).reshape(-1, 6))
                else:
                    who.append(np.frombuffer(ids, np.int64))
                    ranks.append(np.frombuffer(held, np.uint64))
        yield from rows(about, who, ranks)

    return run


def gram_sets(docs: DataFrame, doc: str, text: str, how: Similarity) -> DataFrame:
    """One row per document: the size and signature of its n-gram set and, where it can
    have links, the n-grams that other documents hold too, rarest first."""
    buckets = shuffle_partitions(docs.sparkSession)
    texts = docs.where(F.col(doc).isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.col(doc).cast("bigint").alias("doc"), F.col(text).alias("text")
    )
    sent = texts.mapInArrow(_send_grams(how.n, buckets), _PACKED)
    ranked = sent.repartitionById(buckets, F.col("bucket")).mapInArrow(_rank(buckets), _PACKED)
    return ranked.repartitionById(buckets, F.col("bucket")).mapInArrow(_assemble(how.percent), _SETS)


def _possible(a: str, b: str, how: Similarity) -> Column:
    """The length, position and suffix filters on two entries of one list."""
    one, other = F.col(f"{a}.size"), F.col(f"{b}.size")
    needed = how.needed(one, other)
    overlap = sum(F.least(F.col(f"{a}.parts")[i], F.col(f"{b}.parts")[i]) for i in range(_PARTS))
    return (
        (F.least(one, other) * 100 >= F.greatest(one, other) * how.percent)
        & (F.least(one - F.col(f"{a}.at"), other - F.col(f"{b}.at")) >= needed)
        & (overlap >= needed)
    )


def _verified(pairs: DataFrame, sets: DataFrame, how: Similarity) -> DataFrame:
    """Those pairs (``a`` < ``b``) whose sets are similar enough."""
    one = sets.select(F.col("doc").alias("a"), F.col("size").alias("size_a"), F.col("shared").alias("grams_a"))
    other = sets.select(F.col("doc").alias("b"), F.col("size").alias("size_b"), F.col("shared").alias("grams_b"))
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    return (
        pairs.join(one, "a").join(other, "b")
        .where(common * 100 >= (F.col("size_a") + F.col("size_b") - common) * how.percent)
        .select("a", "b")
    )


def linked_documents(
    docs: DataFrame, doc: str = "doc_id", text: str = "text", how: Similarity = Similarity()
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (the size of its set) and
    ``component_id``, the smallest id that it reaches through links, itself included.

    Null and blank texts have empty sets and no links. Equal texts link, whatever their
    number, and so do rows that repeat an id. Rows without an id are left out, as
    nothing can refer to them. Other columns are not read.
    """
    everything = stored(gram_sets(docs, doc, text, how), "ngram-sets")
    mark = ["size", "mark_a", "mark_b"]
    classes = everything.where("size > 0").groupBy(*mark).agg(
        F.min("doc").alias("least"), F.min(F.when(F.col("sent"), F.col("row"))).alias("row")
    )
    sets = everything.where("shared is not null").select("row", "size", "shared", "parts")
    sets = stored(sets.join(classes.select("row", F.col("least").alias("doc")), "row").drop("row"), "ngram-classes")

    own = F.col("size") - F.size("shared")
    prefix = F.slice("shared", F.lit(1), (how.prefix(F.col("size")) - own).cast("int"))
    entries = sets.select("doc", "size", "parts", own.alias("own"), F.posexplode(prefix).alias("place", "gram")).select(
        "gram", F.struct("doc", "size", (F.col("own") + F.col("place")).alias("at"), "parts").alias("x"),
        (F.col("own") / F.col("size")).alias("altered"),
    )
    leaders = entries.groupBy("gram").agg(F.count("*").alias("n"), F.min_by("x", F.struct("altered", "x.doc")).alias("y"))
    leaders = leaders.where("n > 1").drop("n")
    pair = [F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")]

    near = entries.join(leaders, "gram").where((F.col("x.doc") != F.col("y.doc")) & _possible("x", "y", how))
    near = near.select(*pair).distinct().checkpoint()
    links = _verified(near, sets, how).checkpoint()
    parts = connected_components(links)

    # Members of a list that are not in its leader's component meet all others that
    # are not in their own.
    def placed(rows: DataFrame, side: str) -> DataFrame:
        known = parts.select(F.col("node").alias("_node"), F.col("component").alias(f"in_{side}"))
        rows = rows.join(known, F.col(f"{side}.doc") == F.col("_node"), "left").drop("_node")
        return rows.withColumn(f"in_{side}", F.coalesce(f"in_{side}", f"{side}.doc"))

    members = placed(entries.drop("altered"), "x")
    apart = members.join(placed(leaders, "y").select("gram", "in_y"), "gram").where("in_x != in_y").drop("in_y")
    others = members.select("gram", F.col("x").alias("y"), F.col("in_x").alias("in_y"))
    far = apart.join(others, "gram").where((F.col("in_x") != F.col("in_y")) & _possible("x", "y", how))
    far = far.select(*pair).distinct().join(near, ["a", "b"], "left_anti").checkpoint()
    more = _verified(far, sets, how).checkpoint()
    if not more.isEmpty():
        parts = connected_components(more.unionByName(parts.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    grouped = classes.drop("row").join(parts.withColumnRenamed("node", "least"), "least", "left")
    grouped = grouped.select(*mark, F.coalesce("component", "least").alias("component_id"))
    return everything.select("doc", *mark).join(grouped, mark, "left").select(
        F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id")
    )
