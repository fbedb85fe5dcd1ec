"""Words of whole text columns, found and hashed with array operations.

An Arrow text column keeps all its texts in one run of UTF-8 bytes. Working on
that run finds and hashes the words of thousands of documents at once, without a
Python object per word. Two kinds of words exist:

* ``LETTERS``: runs of ASCII letters and digits and of anything beyond ASCII;
* ``SPACED``: runs of anything but ASCII white space.

``A``-``Z`` and ``a``-``z`` count as the same letter; other letters keep their case.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Text handled at once, in bytes. Arrays of eight bytes per byte of text are made
# from it, so this bounds the memory of a task (one longer text is handled alone).
SLICE_BYTES = 1 << 19

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def seeds(n: int, start: int = 1) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit numbers."""
    return mix(np.arange(start, start + n, dtype=np.uint64) * _ODD) | np.uint64(1)


def _letters() -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
        table[first : last + 1] = True
    return table


def _spaced() -> np.ndarray:
    table = np.ones(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


LETTERS, SPACED = _letters(), _spaced()

# A number for each byte value; in the second table, capital ASCII letters share that
# of the small ones.
EXACT = seeds(256, 1000)
FOLDED = EXACT.copy()
FOLDED[0x41:0x5B] = EXACT[0x61:0x7B]

_LONG = 512
_BASE = int(seeds(1, 7)[0])
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1 modulo 2 ** 64; kept up to the usual slice length."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        full = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        full[0] = 1
        have = np.multiply.accumulate(full)
        if n <= SLICE_BYTES + 1:
            _powers[base] = have
    return have[:n]


@dataclass
class Words:
    """Words of some documents. ``first[i]`` to ``first[i + 1]`` are those of
    document ``i``; ``hashes`` has one number for each word."""

    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def grams(self, n: int) -> np.ndarray:
        """A hash for the ``n`` words from each word on. Near the end of a
        document they run into the next one: see :meth:`whole`."""
        return grams(self.hashes, n)

    def whole(self, n: int) -> np.ndarray:
        """Whether ``n`` words from each word on lie in the same document."""
        left = np.repeat(self.first[1:], self.counts) - np.arange(len(self.hashes))
        return left >= n


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` word hashes (shorter at the very end)."""
    total = np.zeros(len(hashes), np.uint64)
    for i, factor in enumerate(seeds(n, 50)[: len(hashes)]):
        total[: len(hashes) - i] += hashes[i:] * factor
    return mix(total)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and where each text starts and ends; nulls
    count as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, places, data = texts.buffers()
    places = np.frombuffer(places, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[places[0] : places[-1]], places - places[0]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = EXACT) -> np.ndarray:
    """A hash for each span of bytes; equal bytes (by ``values``) have equal hashes.

    The sums used here fail for long spans of a regular build: some of 1,024 bytes and more
    differ and have equal sums. So the few spans longer than ``_LONG`` are digested."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power(_INVERSE, len(data))[starts]
    hashes = mix(hashes + (ends - starts).astype(np.uint64) * _ODD)
    for i in np.flatnonzero(ends - starts > _LONG).tolist():
        digest = hashlib.blake2b(values[data[starts[i] : ends[i]]], digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def find_words(texts: pa.Array, kind: np.ndarray = LETTERS) -> Words:
    """The words of every text in the column."""
    data, places = text_bytes(texts)
    if not len(data):
        return Words(np.zeros(len(places), np.int64), np.zeros(0, np.uint64))
    inside = kind[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = places[(places > 0) & (places < len(data))]  # a word ends where its text ends
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1

    return Words(np.searchsorted(starts, places), hash_spans(data, starts, ends, FOLDED))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` bytes of text."""
    for batch in batches:
        _, places = text_bytes(batch.column(batch.schema.get_field_index(text)))
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(places, places[begin] + most, "right")) - 1
            end = min(max(end, begin + 1), batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end
