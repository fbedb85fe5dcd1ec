"""Document fingerprints that notice edits: order MinHash.

A text is taken as its k-mers (runs of ``K`` signs), each numbered by its occurrence so
that repeats count. For each part of the fingerprint, the k-mers with the smallest hashes
are selected, put back in the order in which they stand in the text, and hashed together.
Two texts agree in a part if they share the selected k-mers and their order, so the share
of equal parts falls with edit distance, not only with the sets of k-mers.

All parts come from one hashing: each k-mer competes in one part only. Parts that lack
k-mers, as in short texts, are filled by further rounds with other hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.storage import shuffle_partitions
from lakeshore.llm.words import mix, seeds

K = 8
PARTS = 64
TOGETHER = 2  # k-mers hashed in one part

_ROUNDS = 6
_HIGH = np.uint64(0xFFFFFFFF00000000)
_LOW = np.uint64(0xFFFFFFFF)
_EDGES = np.arange(PARTS, dtype=np.uint64) * np.uint64((1 << 64) // PARTS)
_SEEDS, _WEIGHTS, _STEPS = seeds(_ROUNDS + PARTS, 300), seeds(TOGETHER, 400), seeds(K, 500)


def fingerprint(text: str) -> np.ndarray:
    """The parts of a text's fingerprint, from 1 on; all 0 for an empty text."""
    signs = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    if not len(signs):
        return np.zeros(PARTS, np.uint16)
    if len(signs) < K:
        signs = np.concatenate([signs, np.zeros(K - len(signs), np.uint64)])
    count = len(signs) - K + 1
    mers = np.zeros(count, np.uint64)
    for i in range(K):
        mers += signs[i : i + count] * _STEPS[i]
    mers = mix(mers)
    place = np.arange(count, dtype=np.uint64)
    # Plain numbers sort fastest, so hashes and places share one.
    order = np.sort(mers & _HIGH | place)
    high = order & _HIGH
    new = np.flatnonzero(np.concatenate([[True], high[1:] != high[:-1]]))
    occurrence = place - np.repeat(new.astype(np.uint64), np.diff(np.append(new, count)))
    numbered, place = high + occurrence, order & _LOW

    chosen, have = np.zeros((PARTS, TOGETHER), np.uint64), np.zeros(PARTS, np.int64)
    for seed in _SEEDS[:_ROUNDS]:
        order = np.sort(mix(numbered + seed) & _HIGH | place)
        begin = np.searchsorted(order, _EDGES)
        many = np.minimum(np.diff(np.append(begin, count)), TOGETHER - have)
        for i in range(TOGETHER):
            some = np.flatnonzero(many > i)
            chosen[some, have[some] + i] = order[begin[some] + i] & _LOW
        have += many
        if have.min() == TOGETHER:
            break
    for part in np.flatnonzero(have < TOGETHER):
        order = np.sort(mix(numbered + _SEEDS[_ROUNDS + part]) & _HIGH | place) & _LOW
        chosen[part, have[part] :] = np.resize(order[:TOGETHER], TOGETHER - have[part])
    chosen.sort(1)
    return (mix((mers[chosen.astype(np.int64)] * _WEIGHTS).sum(1)) % np.uint64(0xFFFF) + np.uint64(1)).astype(np.uint16)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The share of equal parts."""
    return float((one == other).mean())


_OUT = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document with the one after it; a bucket ends with the first of the next."""
    held = None
    names = [x.split()[0] for x in _OUT.split(", ")]
    kinds = [pa.int64()] * 2 + [pa.string()] * 3 + [pa.float64()] * 2
    for batch in batches:
        rows = []
        for bucket, borrowed, doc, text in zip(*(batch.column(c) for c in range(4))):
            bucket, borrowed, text = bucket.as_py(), borrowed.as_py(), text.as_py()
            if borrowed and (held is None or held[0] != bucket):
                continue  # only the first of several equal ids follows
            own = fingerprint(text)
            if held is not None and held[0] == bucket:
                _, last_doc, last_text, last = held
                cut = len(last_text) // 3
                edited = last_text[: len(last_text) - cut] + text[:cut]
                changed = fingerprint(edited)
                rows.append((
                    last_doc, len(last_text), hashlib.sha256(edited.encode()).hexdigest(), last.astype(">u2").tobytes().hex(),
                    changed.astype(">u2").tobytes().hex(), likeness(last, changed), likeness(last, own),
                ))
            held = None if borrowed else (bucket, doc.as_py(), text, own)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)


def compare_with_next(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document and its edited text: the last third of its signs replaced
    by the first as many of the next document, by descending id (after the last: the first).

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints (hexadecimal) and
    their likeness, and the likeness to the next document's. Null texts are empty. Rows
    without an id have no place in the order and are left out; rows that repeat an id
    follow each other by text. Other columns are not read.

    Documents are dealt to buckets by ranges of ids. The first document of each bucket
    also goes to the one before it, where it follows the last.
    """
    buckets = shuffle_partitions(docs.sparkSession)
    docs = docs.where(F.col(doc).isNotNull()).select(F.col(doc).cast("bigint").alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    cuts = docs.agg(F.percentile_approx("doc", [i / buckets for i in range(1, buckets)] or [0.5], 100 * buckets)).first()[0] or []
    bucket = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))).cast("array<bigint>"), lambda c: c < F.col("doc")))
    docs = docs.withColumn("bucket", bucket)
    # At most one row for each bucket.
    heads = sorted(map(tuple, docs.groupBy("bucket").agg(F.max("doc")).collect()))
    lends = docs.sparkSession.createDataFrame(
        [(head, before) for (_, head), (before, _) in zip(heads, heads[1:] + heads[:1])], "doc bigint, lends int"
    )
    docs = docs.join(F.broadcast(lends), "doc", "left")
    both = F.array(F.struct("bucket", F.lit(False).alias("borrowed")), F.struct(F.col("lends").alias("bucket"), F.lit(True).alias("borrowed")))
    dealt = docs.select(F.explode(F.filter(both, lambda b: b["bucket"].isNotNull())).alias("to"), "doc", "text").select("to.*", "doc", "text")
    return (
        dealt.repartitionById(buckets, F.col("bucket"))
        .sortWithinPartitions("bucket", "borrowed", F.desc("doc"), "text")
        .mapInArrow(_compare, _OUT)
    )
