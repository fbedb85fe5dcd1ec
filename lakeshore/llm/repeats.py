"""Removing byte strings that occur more than once in a corpus.

Every byte goes that lies in a string of ``WINDOW`` bytes which also starts somewhere else,
in the same text or another one. Sorting the suffixes of all texts would find these strings,
since equal ones end up side by side; but few suffixes have an equal at all. So:

1. Each window has an anchor, the run of ``GRAM`` bytes in it with the smallest hash. Equal
   windows have equal anchors. Neighbouring windows with one anchor form a run.
2. Runs whose anchor occurs once are unique. Where all runs of an anchor hold the same
   bytes, all their windows are repeated.
3. What is left are places where copies begin, end or differ. There one run of each kind is
   read again, and the suffixes of these runs are sorted: by their first words all together,
   then, where long prefixes are shared, with one blind trie for each group.

An anchor with more than ``MOST`` kinds of runs, such as a line that many pages share, is
not sorted in one task: its windows are counted one by one under 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.skew import join_counted
from lakeshore.llm.storage import stored
from lakeshore.llm.words import EXACT, hash_spans, seeds, slices, text_bytes

WINDOW = 200
GRAM = 64
MOST = 10_000

_SHALLOW = 4  # words of eight bytes by which all suffixes are sorted
_TOGETHER = 1 << 22  # bytes of runs sorted at once
_PART = 1 << 19  # windows hashed at once
_PLACE = np.uint64((1 << 24) - 1)
_OTHER = seeds(256, 3000)


def _anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest hash among each ``width`` neighbours; the first of equals."""
    keys = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while 2 * size <= width:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    if size < width:
        keys = np.minimum(keys[: size - width], keys[width - size :])
    return (keys & _PLACE).astype(np.int64)


def find_runs(data: np.ndarray, places: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor in texts that lie one after the other: the text of
    each (``owner``), its first window (``start``), how many ``windows`` it has, how far
    its anchor lies behind its start (``lead``), and hashes of anchor and content."""
    columns = {name: [np.zeros(0, np.int64)] for name in ("owner", "start", "windows", "lead")}
    columns |= {name: [np.zeros(0, np.uint64)] for name in ("anchor", "content")}
    for begin in range(0, len(data) - WINDOW + 1, _PART):
        part = data[begin : begin + _PART + WINDOW - 1]
        grams = np.arange(len(part) - GRAM + 1)
        hashes = hash_spans(part, grams, grams + GRAM)
        anchor = _anchors(hashes, WINDOW - GRAM + 1)
        first = np.arange(len(anchor)) + begin
        owner = np.searchsorted(places, first, "right") - 1
        inside = first + WINDOW <= places[owner + 1]
        edges = np.ones(len(anchor) + 1, bool)
        edges[1:-1] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1]) | (owner[1:] != owner[:-1])
        edges = np.flatnonzero(edges)
        starts, ends = edges[:-1][inside[edges[:-1]]], edges[1:][inside[edges[:-1]]]
        columns["owner"].append(owner[starts])
        columns["start"].append(starts + begin - places[owner[starts]])
        columns["windows"].append(ends - starts)
        columns["lead"].append(anchor[starts] - starts)
        columns["anchor"].append(hashes[anchor[starts]])
        columns["content"].append(hash_spans(part, starts, ends - 1 + WINDOW, _OTHER))
    return {name: np.concatenate(parts) for name, parts in columns.items()}


def _blind_trie(data: bytes, starts: list[int]) -> set[int]:
    """Those of the windows at ``starts`` that have an equal among them.

    Inner nodes know a depth and the children by the byte there; the bytes between nodes are
    left out. A window follows its own bytes blindly to some leaf, and comparing it with that
    one leaf tells where it belongs."""
    root: int | list = starts[0]
    repeated = set()
    for start in starts[1:]:
        window, node = data[start : start + WINDOW], root
        while type(node) is list:
            depth, children = node
            node = children.get(window[depth])
            if node is None:
                node = next(iter(children.values()))
        other = data[node : node + WINDOW]
        if window == other:
            repeated.update((start, node))
            continue
        differ = int.from_bytes(window) ^ int.from_bytes(other)
        depth = WINDOW - (differ.bit_length() + 7) // 8
        above, node = None, root
        while type(node) is list and node[0] < depth:
            above, node = node, node[1].get(window[node[0]])
        if type(node) is list and node[0] == depth:
            node[1][window[depth]] = start
        else:
            fork = [depth, {other[depth]: node, window[depth]: start}]
            if above is None:
                root = fork
            else:
                above[1][window[above[0]]] = fork
    return repeated


def repeated_windows(data: bytes, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Whether each window has an equal in its group, by deep-shallow suffix sorting."""
    words = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    left = np.arange(len(starts))
    for depth in range(_SHALLOW):
        word = words[starts[left] + 8 * depth].astype(np.uint64)
        order = np.lexsort((word, groups))
        left, word, groups = left[order], word[order], groups[order]
        edge = np.ones(len(left) + 1, bool)
        edge[1:-1] = (groups[1:] != groups[:-1]) | (word[1:] != word[:-1])
        alone = edge[1:] & edge[:-1]
        left, groups = left[~alone], np.cumsum(edge[:-1])[~alone]
    found = np.zeros(len(starts), bool)
    edges = [*np.flatnonzero(np.diff(groups, prepend=-1)).tolist(), len(groups)]
    places = starts[left].tolist()
    # Windows begin at different places, so a place tells which one was found.
    repeated = set()
    for begin, end in zip(edges, edges[1:]):
        repeated |= _blind_trie(data, places[begin:end])
    found[left] = [p in repeated for p in places]
    return found


def _sort_runs(anchor: np.ndarray, lead: np.ndarray, windows: np.ndarray, content: pa.Array) -> list[list[dict]]:
    """The stretches of repeated windows of each run."""
    data, places = text_bytes(content)
    owner = np.repeat(np.arange(len(windows)), windows)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    # Only windows that hold the same anchor at the same place can be equal.
    group = np.unique(anchor, return_inverse=True)[1][owner] * WINDOW + lead[owner] - step
    found = repeated_windows(data.tobytes() + b"\0" * 8, places[owner] + step, group)
    marks = np.where(found, owner + 1, 0)
    begins = np.flatnonzero(np.diff(marks, prepend=-1))
    stretches: list[list[dict]] = [[] for _ in windows]
    for begin, end in zip(begins.tolist(), [*begins[1:].tolist(), len(found)]):
        if found[begin]:
            first = int(step[begin])
            stretches[owner[begin]].append({"from": first, "to": first + end - begin})
    return stretches


STRETCHES = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))


def _sorted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the runs of some anchors at a time; they arrive in the order of their anchors."""

    def ready(table: pa.Table) -> pa.RecordBatch:
        columns = [table[c].to_numpy() for c in ("anchor", "lead", "windows")]
        found = _sort_runs(*columns, table["bytes"].combine_chunks())
        whole = [[{"from": 0, "to": n}] if copies > 1 else f for n, copies, f in zip(columns[2].tolist(), table["copies"].to_pylist(), found)]
        made = [*(table[c].combine_chunks() for c in ("anchor", "content", "copies")), pa.array(whole, STRETCHES)]
        return pa.RecordBatch.from_arrays(made, ["anchor", "content", "n", "stretches"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.nbytes for b in waiting) < _TOGETHER:
            continue
        table = pa.Table.from_batches(waiting)
        anchor = table["anchor"].to_numpy()
        complete = int(np.searchsorted(anchor, anchor[-1]))
        if complete:
            yield ready(table.slice(0, complete))
        waiting = table.slice(complete).to_batches()
    if waiting:
        yield ready(pa.Table.from_batches(waiting))


def _hashed_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes for every window of every run."""
    for batch in slices(batches, "bytes", _PART >> 4):
        data, places = text_bytes(batch["bytes"])
        windows = batch["windows"].to_numpy()
        owner = np.repeat(np.arange(len(windows)), windows)
        step = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        first = places[owner] + step
        hashes = [hash_spans(data, first, first + WINDOW, values).view(np.int64) for values in (EXACT, _OTHER)]
        owner = pa.array(owner)
        columns = [batch["anchor"].take(owner), batch["content"].take(owner), pa.array(step), *map(pa.array, hashes)]
        yield pa.RecordBatch.from_arrays(columns, ["anchor", "content", "step", "one", "two"])


def _same_text(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["digest"] == right["digest"])


def _kinds(runs: DataFrame, docs: DataFrame) -> DataFrame:
    """One run for each content that occurs in ``runs``, with its bytes and ``copies``, and
    how many ``kinds`` of runs its anchor has."""
    kinds = runs.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min("run").alias("run"))
    kinds = kinds.join(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")), "anchor").select("run", "copies", "kinds")
    runs = runs.join(kinds, "run")
    part = F.substring(F.col("text").cast("binary"), F.col("start").cast("int") + 1, F.col("windows").cast("int") + WINDOW - 1)
    return runs.join(docs, _same_text(runs, docs)).select("anchor", "content", "lead", "windows", "copies", "kinds", part.alias("bytes"))


def _compare(kinds: DataFrame) -> DataFrame:
    """The ``stretches`` of repeated windows in each kind of run, of which there are ``n``."""
    few = kinds.where(F.col("kinds") <= MOST).drop("kinds").repartition("anchor").sortWithinPartitions("anchor")
    few = few.mapInArrow(_sorted_groups, "anchor bigint, content bigint, n bigint, stretches array<struct<from: bigint, to: bigint>>")
    many = kinds.where(F.col("kinds") > MOST)
    one = F.struct(F.lit(0).cast("bigint").alias("from"), F.col("windows").alias("to"))
    copied = many.where("copies > 1").select("anchor", "content", F.col("copies").alias("n"), one.alias("stretch"))
    windows = many.select("anchor", "content", "windows", "bytes").mapInArrow(
        _hashed_windows, "anchor bigint, content bigint, step bigint, one bigint, two bigint"
    )
    twice = windows.groupBy("one", "two").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    found = windows.join(twice, ["one", "two"]).select(
        "anchor", "content", F.lit(1).alias("n"), F.struct(F.col("step").alias("from"), (F.col("step") + 1).alias("to")).alias("stretch")
    )
    many = copied.unionByName(found).groupBy("anchor", "content").agg(F.max("n").alias("n"), F.collect_list("stretch").alias("stretches"))
    return few.unionByName(many)


def find_repeats(docs: DataFrame) -> DataFrame:
    """Where repeated windows start: stretches ``from`` one byte ``to`` before another, for
    every ``doc_id`` and ``digest`` (``xxhash64``) of a text."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    numbers = ["start", "windows", "lead", "anchor", "content"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs = find_runs(*text_bytes(batch["text"]))
            owner = pa.array(runs["owner"])
            columns = [batch["doc_id"].take(owner), batch["digest"].take(owner), *(pa.array(runs[c].view(np.int64)) for c in numbers)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", *numbers])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    runs = docs.mapInArrow(cut, f"doc_id {id_type}, digest bigint, " + ", ".join(f"{c} bigint" for c in numbers))
    runs = stored(runs.withColumn("run", F.monotonically_increasing_id()), "repeat-runs")
    anchors = runs.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("content") == F.max("content")).alias("alike")
    ).where("n > 1")
    shared = stored(join_counted(runs, anchors, ["anchor"], runs.count()), "repeat-shared")
    alike, mixed = shared.where("alike"), shared.where("not alike")
    compared = stored(_compare(_kinds(mixed, docs)), "repeat-compared")
    found = join_counted(mixed, compared, ["anchor", "content"], mixed.count()).select("doc_id", "digest", "start", F.explode("stretches").alias("s"))
    return alike.select("doc_id", "digest", F.col("start").alias("from"), (F.col("start") + F.col("windows")).alias("to")).unionByName(
        found.select("doc_id", "digest", (F.col("start") + F.col("s.from")).alias("from"), (F.col("start") + F.col("s.to")).alias("to"))
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, the bytes ``kept`` of each text, how many there were (``n_bytes``), how many
    are removed (``n_removed``) and in how many runs (``n_spans``).

    Null and empty texts keep nothing and lose nothing, and so do texts shorter than a window.
    Rows that repeat are copies of one another. Further columns are left out."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    spans = find_repeats(docs).groupBy("doc_id", "digest").agg(F.collect_list(F.struct("from", "to")).alias("spans"))
    docs = docs.join(spans, _same_text(docs, spans), "left").select(docs["doc_id"], "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, places = text_bytes(batch["text"])
            spans = batch["spans"].fill_null([]) if batch["spans"].null_count else batch["spans"]
            owner = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
            begins, ends = (spans.flatten().field(c).to_numpy() + places[owner] for c in ("from", "to"))
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, begins, 1)
            np.add.at(depth, ends - 1 + WINDOW, -1)
            gone = np.cumsum(depth)[:-1] > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            heads = places[:-1][np.diff(places) > 0]
            opens[heads] = gone[heads]
            removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[places]) for x in (gone, opens))
            sizes = np.diff(places)
            kept_ends = np.concatenate([[0], np.cumsum(sizes - removed)]).astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(kept_ends), pa.py_buffer(data[~gone].tobytes())])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], kept, *map(pa.array, (sizes, removed, spans))], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"doc_id {id_type}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
