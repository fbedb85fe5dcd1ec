"""Scoring text quality by the labels of similar documents.

A text is described by what it is made of: runs of four letter shapes (small, capital,
digit, each other sign), short runs of its bytes, and how its words repeat. Latent
semantic analysis of labelled documents condenses these counts to a short vector. The
vectors of the labelled documents are sent to all tasks; each document is compared with
every one of them, and its nearest neighbours vote with their labels, weighted by
similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.words import SPACED, find_words, mix, seeds, slices, text_bytes

TERMS = 2048  # counts that describe a text
DEPTH = 48  # numbers in its vector
NEIGHBOURS = 15
# Labelled documents to learn from, at most: they are compared with every document.
LABELLED = 4096

_SHAPES, _BYTES, _WORDS = seeds(4, 600), seeds(3, 700), 64
_SLICE = 1 << 18  # bytes of text described at once
_BLOCK = 512  # texts compared at once


def _shapes() -> np.ndarray:
    """The shape of each byte: letters and digits by kind, every other sign itself."""
    shape = np.arange(256, dtype=np.uint64)
    for kind, (first, last) in enumerate(((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)), 300):
        shape[first : last + 1] = 302 if kind == 303 else kind
    return shape


_SHAPE = _shapes()


def describe(texts: pa.Array) -> np.ndarray:
    """A row of ``TERMS`` numbers for each text; nulls count as empty. Each of the four
    groups of counts weighs the same, however long the text is."""
    data, places = text_bytes(texts)
    count, half = len(texts), (TERMS - _WORDS - 2) // 2
    owner = np.repeat(np.arange(count), np.diff(places))

    def counted(values: np.ndarray, factors: np.ndarray, terms: int) -> np.ndarray:
        size = len(factors)
        if len(values) < size:
            return np.zeros((count, terms), np.float32)
        runs = sum(values[i : len(values) - size + 1 + i] * f for i, f in enumerate(factors))
        inside = owner[: len(runs)] == owner[size - 1 :]
        slot = owner[: len(runs)] * terms + (mix(runs) % np.uint64(terms)).astype(np.int64)
        return np.bincount(slot[inside], minlength=count * terms).reshape(count, terms).astype(np.float32)

    words = find_words(texts, SPACED)
    order = np.lexsort((words.hashes, words.owner))
    same = words.hashes[order]
    new = np.ones(len(same), bool)
    new[1:] = (same[1:] != same[:-1]) | (np.diff(words.owner[order]) > 0)
    starts = np.flatnonzero(new)
    often = np.diff(np.append(starts, len(same)))
    # How large a share of the text each of its words has, in powers of two.
    share = np.log2(np.maximum(words.counts, 1)[words.owner[order][starts]] / often).astype(np.int64)
    slot = words.owner[order][starts] * _WORDS + np.minimum(share, _WORDS - 1)
    repeats = np.bincount(slot, often, count * _WORDS).reshape(count, _WORDS).astype(np.float32)

    echo = np.zeros(len(same), np.int64)
    echo[1:] = words.hashes[1:] == words.hashes[:-1]
    echoes = np.bincount(words.owner * 2 + echo, minlength=count * 2).reshape(count, 2).astype(np.float32)

    groups = [counted(_SHAPE[data], _SHAPES, half), counted(data.astype(np.uint64), _BYTES, half), repeats, echoes]
    return np.hstack([np.sqrt(g / np.maximum(g.sum(1, keepdims=True), 1)) for g in groups])


@dataclass(frozen=True)
class Neighbours:
    """Vectors and labels of labelled documents, and the way from counts to vectors."""

    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, labels: np.ndarray) -> "Neighbours":
        """Latent semantic analysis: the strongest common directions of the counts, the
        very strong ones weakened."""
        strength, axes = np.linalg.eigh(counts.T @ counts)
        strength, axes = strength[: -DEPTH - 1 : -1], axes[:, : -DEPTH - 1 : -1]
        real = strength > 1e-6 * strength.max(initial=0)
        axes = (axes[:, real] * strength[real] ** -0.25).astype(np.float32)
        return cls(axes, _unit(counts @ axes), labels.astype(np.float32))

    def vote(self, texts: pa.Array) -> np.ndarray:
        """The share of label 1 among each text's neighbours; of equally near ones the first
        count. Texts without any words are worth 0, and all others 0.5 if nothing is labelled."""
        blank = pc.equal(pc.utf8_trim_whitespace(texts.fill_null("")), "").to_numpy(zero_copy_only=False)
        if not len(self.labels):
            return np.where(blank, 0.0, 0.5)
        alike = _unit(describe(texts) @ self.axes) @ self.vectors.T
        near = np.argpartition(-alike, min(NEIGHBOURS, len(self.labels)) - 1, 1)[:, :NEIGHBOURS]
        farthest = np.take_along_axis(alike, near, 1).min(1, keepdims=True)
        for tied in np.flatnonzero((alike >= farthest).sum(1) > near.shape[1]).tolist():
            near[tied] = np.argsort(-alike[tied], kind="stable")[: near.shape[1]]
        weight = np.maximum(np.take_along_axis(alike, near, 1), 1e-6).astype(np.float64)
        return np.where(blank, 0.0, np.minimum((weight * self.labels[near]).sum(1) / weight.sum(1), 1.0))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def learn(docs: DataFrame, labels: DataFrame, doc: str = "doc_id", text: str = "text", label: str = "quality") -> Neighbours:
    """The vectors of at most ``LABELLED`` documents that ``labels`` marks 0 or 1.

    More labels than that are drawn from by a hash of the id. Labels without a document
    count for nothing; of rows that repeat an id, the smallest text and label count.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(doc).isNotNull()).groupBy(F.col(doc).alias("doc")).agg(F.min(label).alias("label"))
    known = known.orderBy(F.xxhash64("doc"), "doc").limit(LABELLED)
    texts = docs.select(F.col(doc).alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    texts = texts.join(F.broadcast(known), "doc").groupBy("doc", "label").agg(F.min("text").alias("text"))

    @F.arrow_udf("binary")
    def described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array([row.astype(np.float16).tobytes() for part in _parts(column) for row in describe(part)], pa.binary())

    rows = texts.select("doc", "label", described("text").alias("counts")).orderBy("doc").toArrow()
    counts = np.frombuffer(b"".join(map(memoryview, (c.as_buffer() for c in rows["counts"]))), np.float16)
    return Neighbours.of(counts.reshape(-1, TERMS).astype(np.float32), rows["label"].to_numpy())


def _parts(column: pa.Array) -> Iterator[pa.Array]:
    for part in slices(iter([pa.RecordBatch.from_arrays([column], ["text"])]), most=_SLICE):
        for begin in range(0, part.num_rows, _BLOCK):
            yield part.column(0).slice(begin, _BLOCK)


def quality(text: Column | str, model: Neighbours, spark: SparkSession) -> Column:
    """How likely label 1 is for each text, from 0 to 1; it is 0 for null, empty and blank
    texts."""
    sent = spark.sparkContext.broadcast(model)  # at most LABELLED short vectors

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array(np.concatenate([*(sent.value.vote(part) for part in _parts(column)), np.zeros(0)]), pa.float64())

    return scored(text)
