"""A positional inverted index of documents, and phrase search in it.

The index is cut by documents into segments, as search engines do: each segment lists,
for every word of some documents, the places where it stands. A segment is one row, so
the index grows with the corpus, is written where all machines can read it, and is
searched in parallel without moving any postings.

A phrase is found by intersection: the places of its rarest word, moved back by that
word's offset in the phrase, are held against the lists of the other words, rarest
first. What is left after the last word is where the phrase stands.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.storage import stored
from lakeshore.llm.words import find_words, slices

# Text in a segment, in bytes.
SEGMENT_BYTES = 2 << 20
# Text of phrases that are searched for at once; more are searched for in several runs.
PHRASE_BYTES = 8 << 20

_SEGMENT = "rows binary, docs array<bigint>, firsts binary, terms binary, begins binary, places binary"
_FOUND = "row bigint, doc bigint, words bigint, matches array<struct<item:string,first:bigint,last:bigint>>"


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, most=SEGMENT_BYTES):
        words = find_words(part.column(2))
        count = np.uint64(max(len(words.hashes), 1))
        bits = np.uint64(int(count).bit_length())
        # Sorting plain numbers is much faster than sorting places by a key.
        order = np.sort(words.hashes >> bits << bits | np.arange(len(words.hashes), dtype=np.uint64))
        places = (order & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        terms = words.hashes[places]
        if (terms[1:] < terms[:-1]).any():  # two words that differ in the bits left out
            places = np.argsort(words.hashes, kind="stable")
            terms = words.hashes[places]
        begins = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])[: len(terms)])
        values = [
            part.column(0).to_numpy(zero_copy_only=False).tobytes(), part.column(1).to_pylist(), words.first.astype(np.uint32).tobytes(),
            terms[begins].tobytes(), begins.astype(np.uint32).tobytes(), places.astype(np.uint32).tobytes(),
        ]
        kinds = [pa.binary(), pa.list_(pa.int64()), *[pa.binary()] * 4]
        yield pa.RecordBatch.from_arrays(
            [pa.array([v], k) for v, k in zip(values, kinds)], [x.split()[0] for x in _SEGMENT.split(", ")]
        )


def build_index(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Index every word of every document; the table is written to the shared folder."""
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc).cast("bigint").alias("doc"), F.col(text).alias("text")
    )
    return stored(texts.mapInArrow(_index, _SEGMENT), "phrase-index")


@dataclass
class Phrases:
    """Runs of words to search for: a row of word hashes for each, its length and the
    number of the item that it comes from."""

    words: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    items: list[str | None]

    @classmethod
    def of(cls, items: list[tuple[str | None, str | None]], n: int) -> "Phrases":
        """All runs of ``n`` words of each text, or its whole text if it is shorter."""
        found = find_words(pa.array([t for _, t in items], pa.string()))
        runs, lengths, owners = [np.zeros((0, n), np.uint64)], [], []
        for i, (a, b) in enumerate(zip(found.first[:-1], found.first[1:])):
            own = found.hashes[a:b]
            if 0 < len(own) < n:
                runs.append(np.pad(own, (0, n - len(own)))[None])
            elif len(own):
                runs.append(np.lib.stride_tricks.sliding_window_view(own, n))
            many = min(len(own), max(1, len(own) - n + 1))
            lengths += [min(n, len(own))] * many
            owners += [i] * many
        return cls(np.concatenate(runs), np.array(lengths, np.int64), np.array(owners, np.int64), [i for i, _ in items])


def _starts(phrases: Phrases, first: np.ndarray, terms: np.ndarray, begins: np.ndarray, places: np.ndarray, slack: int):
    """The numbers of phrases that occur in a segment and the words where they start."""
    total, n = len(places), phrases.words.shape[1]
    if not total or not len(phrases.words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    term = np.minimum(np.searchsorted(terms, phrases.words), len(terms) - 1)
    held = np.diff(np.concatenate([begins, [total]]))
    blank = np.arange(n) >= phrases.lengths[:, None]
    often = np.where(blank, total + 1, np.where(terms[term] == phrases.words, held[term], 0))
    live = np.flatnonzero(often.min(1) > 0)
    rarest = np.argsort(often[live], 1, kind="stable")
    lead = rarest[:, 0]
    many = often[live, lead]
    which = np.repeat(np.arange(len(live)), many)
    at = np.arange(len(which)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(begins[term[live, lead]], many)
    start = places[at] - lead[which]
    # Lists of all words in one sorted run: word number, then place.
    wide = total + 2 * n + 2 * slack + 2
    lists = np.repeat(np.arange(len(terms)), held) * wide + places + n + slack
    for step in range(1, n):
        column = rarest[which, step]
        asked = column < phrases.lengths[live[which]]
        target = term[live[which], column] * wide + start + column + n + slack
        found = lists[np.minimum(np.searchsorted(lists, target - slack), total - 1)]
        keep = ~asked | (np.abs(found - target) <= slack)
        which, start = which[keep], start[keep]
    last = start + phrases.lengths[live[which]] - 1
    one = (start >= 0) & (last < total)
    which, start, last = which[one], start[one], last[one]
    one = np.searchsorted(first, start, "right") == np.searchsorted(first, last, "right")  # in one document
    return live[which[one]], start[one]


def _search(phrases: Phrases, slack: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                rows, docs, *parts = (batch.column(c)[at].as_py() for c in range(6))
                first, begins, places = (np.frombuffer(parts[i], np.uint32).astype(np.int64) for i in (0, 2, 3))
                which, start = _starts(phrases, first, np.frombuffer(parts[1], np.uint64), begins, places, slack)
                owner = np.searchsorted(first, start, "right") - 1
                spans: dict[int, list[dict]] = defaultdict(list)
                order = np.lexsort((start, phrases.owners[which], owner))
                open_item = None
                for d, w, s in zip(owner[order].tolist(), which[order].tolist(), (start - first[owner])[order].tolist()):
                    item, end = phrases.owners[w], s + int(phrases.lengths[w]) - 1
                    if open_item == (d, item) and s <= spans[d][-1]["last"] + 1:
                        spans[d][-1]["last"] = max(end, spans[d][-1]["last"])
                    else:
                        spans[d].append({"item": phrases.items[item], "first": s, "last": end})
                        open_item = (d, item)
                kind = pa.list_(pa.struct([("item", pa.string()), ("first", pa.int64()), ("last", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.frombuffer(rows, np.int64)), pa.array(docs, pa.int64()), pa.array(np.diff(first)),
                        pa.array([spans.get(d, []) for d in range(len(docs))], kind),
                    ],
                    ["row", "doc", "words", "matches"],
                )

    return run


def find_phrases(index: DataFrame, items: DataFrame, item: str = "item_id", text: str = "text", n: int = 13, slack: int = 0) -> DataFrame:
    """Where runs of ``n`` words of the items' texts stand in the indexed documents.

    One row per document: ``row``, ``doc``, ``words`` (its length) and ``matches``: an
    item and the first and last word of each passage that it shares. An item of fewer
    than ``n`` words is one run. With ``slack``, each word may stand that many words off
    its place (proximity instead of phrase search). The items reach the executors in
    blocks of bounded size, one after the other.
    """
    texts = items.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    blocks = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PHRASE_BYTES + 1
    found = None
    for block in range(blocks):
        some = texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        part = index.mapInArrow(_search(Phrases.of([tuple(x) for x in some], n), slack), _FOUND)
        found = part if found is None else found.unionByName(part)
    if blocks == 1:
        return found
    return found.groupBy("row").agg(
        F.first("doc").alias("doc"), F.first("words").alias("words"), F.flatten(F.collect_list("matches")).alias("matches")
    )


def contamination(docs: DataFrame, items: DataFrame, n: int = 13, percent: int = 5) -> DataFrame:
    """How much of each document consists of passages of the benchmark ``items``.

    One row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside a shared run
    of ``n`` words), ``items`` (the sorted ids of items found) and ``contaminated``: at
    least ``percent`` of the words are hit. Null texts have no words; an item without an
    id marks words but isn't listed.
    """
    found = find_phrases(build_index(docs), items, n=n)
    places = F.flatten(F.transform("matches", lambda m: F.sequence(m["first"], m["last"])))
    hit = F.when(F.size("matches") == 0, 0).otherwise(F.size(F.array_distinct(places))).cast("bigint")
    ids = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m["item"]), lambda i: i.isNotNull())))
    return found.select(F.col("doc").alias("doc_id"), F.col("words").alias("n_words"), hit.alias("n_hit"), ids.alias("items")).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent)
    )
