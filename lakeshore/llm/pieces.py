"""Cutting whole text columns into the pieces that byte-level tokenizers encode.

The pieces are the matches of the pattern that this family of tokenizers shares:
contractions; runs of letters, of digits or of other signs, each with one space before
it if there is one; and runs of white space, the last sign of which is left to what
follows. The runs are found with array operations over all texts of a slice at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from lakeshore.llm.words import hash_spans, text_bytes

_SPACE, _LETTER, _DIGIT, _OTHER = range(4)

# What may follow an apostrophe to make a contraction.
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]


@cache
def _kinds() -> np.ndarray:
    """The kind of every Unicode code point."""
    kinds = np.full(0x110000, _OTHER, np.uint8)
    signs = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_DIGIT, r"\p{N}+")):
        for run in regex.finditer(pattern, signs):
            first, last = ord(run[0][0]), ord(run[0][-1])
            kinds[first : last + 1] = kind
    return kinds


@dataclass
class Pieces:
    """Pieces of some texts: ``first[i]`` to ``first[i + 1]`` are those of text ``i``;
    piece ``j`` is ``data[starts[j]:ends[j]]``."""

    data: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def bytes_of(self, piece: int) -> bytes:
        return self.data[self.starts[piece] : self.ends[piece]].tobytes()


def split_texts(texts: pa.Array) -> Pieces:
    """All pieces of every text in the column; nulls have none."""
    data, places = text_bytes(texts)
    none = np.zeros(0, np.int64)
    if not len(data):
        return Pieces(data, np.zeros(len(places), np.int64), none, none, np.zeros(0, np.uint64))
    signs = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)  # where each sign begins
    opens = np.searchsorted(at, places[:-1][np.diff(places) > 0])  # the first sign of each text
    kind = _kinds()[signs]

    begins = np.ones(len(signs) + 1, bool)
    begins[1:-1] = kind[1:] != kind[:-1]
    begins[opens] = True
    head = np.zeros(len(signs) + 1, bool)  # the first sign of a text
    head[opens] = True
    head[-1] = True
    # The last of a run of white space is cut off if anything but the end follows.
    space = kind == _SPACE
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~head[1:-1])
    begins[last] = True
    # If it is a plain space, it joins what follows.
    begins[last[signs[last] == 0x20] + 1] = False
    quote = np.flatnonzero((signs == 0x27) & begins[:-1])
    if len(quote):
        padded = np.concatenate([signs, np.zeros(3, np.uint32)])
        for letters in CONTRACTIONS:
            here = quote
            for i, letter in enumerate(letters, 1):
                here = here[(padded[here + i] == ord(letter)) & ~head[np.minimum(here + i, len(signs))]]
            begins[here + 1] = False
            begins[here + 1 + len(letters)] = True
    edges = np.append(at, len(data))[np.flatnonzero(begins)]
    starts, ends = edges[:-1], edges[1:]
    return Pieces(data, np.searchsorted(starts, places), starts, ends, hash_spans(data, starts, ends))


class Memory:
    """Remembers a number for each of many pieces, in bounded memory.

    Each hash has one slot, so a new piece may push out an old one, which costs a second
    computation. Pieces are told apart by their 64-bit hashes alone.
    """

    def __init__(self, bits: int = 20):
        self.shift = np.uint64(64 - bits)
        self.clear()

    def clear(self) -> None:
        slots = 1 << (64 - int(self.shift))
        self.hashes, self.values = np.zeros(slots, np.uint64), np.zeros(slots, np.int64)

    def unknown(self, hashes: np.ndarray) -> np.ndarray:
        """One place for each different hash that isn't remembered."""
        missing = np.flatnonzero(self.hashes[hashes >> self.shift] != hashes)
        return missing[np.unique(hashes[missing], return_index=True)[1]]

    def look_up(self, hashes: np.ndarray, new: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The value of each hash, given those of the ``new`` places."""
        slots = hashes >> self.shift
        found, known = self.values[slots], self.hashes[slots] == hashes
        added = hashes[new]  # in ascending order
        if len(added):
            rest = np.flatnonzero(~known)
            found[rest] = values[np.searchsorted(added, hashes[rest])]
            self.hashes[added >> self.shift] = added
            self.values[added >> self.shift] = values
        return found
