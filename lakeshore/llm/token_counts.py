"""Token counts of text columns, without making any tokens.

Every merge of byte-pair encoding turns two symbols into one, so a piece has as many
tokens as bytes, less its merges. The merges are carried out on a linked list of symbols
with a heap of the pairs that could merge, lowest rank first.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.llm.pieces import Memory, split_texts
from lakeshore.llm.words import slices

VOCABULARY = "byte_bpe_50k.json"


def vocabulary_file(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _letters() -> list[str]:
    """The letter by which the file writes each byte: itself if it prints, else one
    beyond the first 256, in order."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in prints else chr(next(others)) for b in range(256)]


class Counter:
    """Merge rules of a byte-level tokenizer file, and its special tokens."""

    def __init__(self, merges: list[tuple[str, str]], special: list[str]):
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.letters = _letters()
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.memory = Memory(21)

    @classmethod
    @cache
    def load(cls, path: str) -> "Counter":
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        return cls(merges, [t["content"] for t in content["added_tokens"]])

    def count_piece(self, piece: bytes) -> int:
        """The number of tokens of one piece."""
        ranks, size = self.ranks, len(piece)
        symbols = [self.letters[b] for b in piece]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapify(heap)
        merges = 0
        while heap:
            _, at, pair = heappop(heap)
            gone = after[at]
            if gone >= size or symbols[at] != pair[0] or symbols[gone] != pair[1]:
                continue  # one of the two has merged otherwise
            merges += 1
            symbols[at], symbols[gone] = pair[0] + pair[1], ""
            beyond = after[at] = after[gone]
            if beyond < size:
                before[beyond] = at
                pair = symbols[at], symbols[beyond]
                if pair in ranks:
                    heappush(heap, (ranks[pair], at, pair))
            ahead = before[at]
            if ahead >= 0:
                pair = symbols[ahead], symbols[at]
                if pair in ranks:
                    heappush(heap, (ranks[pair], ahead, pair))
        return size - merges

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; a special token counts as one."""
        owner, extra = None, 0
        if self.special and pc.any(pc.match_substring_regex(texts, self.special.pattern)).as_py():
            parts = [self.special.split(t or "") for t in texts.to_pylist()]
            extra = np.array([len(p) - 1 for p in parts])
            owner = np.cumsum(extra + 1) - extra - 1
            texts = pa.array([t for p in parts for t in p], pa.string())
        pieces = split_texts(texts)
        new = self.memory.unknown(pieces.hashes)
        counts = np.array([self.count_piece(pieces.bytes_of(i)) for i in new.tolist()], np.int64)
        sums = np.concatenate([[0], np.cumsum(self.memory.look_up(pieces.hashes, new, counts))])
        first = pieces.first if owner is None else np.append(pieces.first[owner], pieces.first[-1])
        return np.diff(sums[first]) + extra


def count_tokens(text: Column | str, path: str) -> Column:
    """How many tokens the tokenizer file at ``path`` makes of each text, without tokens
    that mark its begin or end. Null and empty texts have none."""

    @F.arrow_udf("bigint")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = Counter.load(path)
        for column in batches:
            parts = [counter.count(p.column(0)) for p in slices(iter([pa.RecordBatch.from_arrays([column], ["text"])]))]
            yield pa.array(np.concatenate([*parts, np.zeros(0, np.int64)]), pa.int64())

    return counted(text)
