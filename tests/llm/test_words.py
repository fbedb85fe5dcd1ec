"""Licenses, benchmark passages and near copies against plain Python."""

import re
from collections import defaultdict
from itertools import combinations

import pytest

from lakeshore.llm.components import connected_components
from lakeshore.llm.licenses import PHRASES, find_licenses
from lakeshore.llm.ngram_join import linked_documents
from lakeshore.llm.phrase_index import build_index, contamination, find_phrases
from tests.llm.samples import documents, prose, texts

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def letters(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))


def test_license_names(spark):
    rows = [
        *texts(10), "MIT License", "mit license mit LICENSE, Apache-License", "the GNU general\npublic license", "permit license", "mit",
        "MIT " * 50 + "license", "Licensed under CC BY-NC 4.0.",
        "Permission is hereby granted, free of charge, to any person that obtains a copy of this software and associated documentation files",
    ]
    found = {r.doc_id: r for r in find_licenses(documents(spark, rows)).collect()}
    assert len(found) == len(rows)
    for i, text in enumerate(rows):
        words = letters(text)
        base = [
            (at, label) for label, phrase in PHRASES for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()
        ]
        row = found[i]
        assert (row.n_words, row.n_base) == (len(words), len(base)), text
        assert (row.first_word, row.last_word) == ((min(base)[0], max(base)[0]) if base else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in base}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert found[len(rows) - 2].labels == "cc-by-nc"
    assert found[len(rows) - 1].labels == "mit"  # a notice with changed words
    assert find_licenses(documents(spark, [])).collect() == []


def contaminated(text, items, n=13):
    words, hit, seen = letters(text), set(), set()
    for item, passage in items:
        own = letters(passage)
        size = min(n, len(own))
        runs = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in runs:
                hit |= set(range(i, i + size))
                seen.add(item)
    return len(words), len(hit), sorted(filter(None, seen)), bool(hit) and 20 * len(hit) >= len(words)


def test_benchmark_passages(spark):
    items = [("q1", prose(900, 40)), ("q2", prose(901, 12)), ("q10", "Light, stone"), ("q3", None), ("q4", ""), (None, prose(902, 20)), ("q1", prose(903, 14))]
    rows = [*texts(10)]
    for i, (_, passage) in enumerate(items):
        own = (passage or "").split()
        rows += [prose(i, 30) + " " + " ".join(own[3:20]) + " " + prose(i, 200), (passage or "").upper(), " ".join(own[:12]), (passage or "") * 3]
    table = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: r for r in contamination(documents(spark, rows), table).collect()}
    for i, text in enumerate(rows):
        assert (found[i].n_words, found[i].n_hit, found[i]["items"], found[i].contaminated) == contaminated(text, items), text
    none = contamination(documents(spark, rows), table.limit(0))
    assert none.where("n_hit > 0 or contaminated").count() == 0 and none.count() == len(rows)
    assert contamination(documents(spark, []), table).collect() == []


def test_proximity(spark):
    items = spark.createDataFrame([("q", "red green blue")], "item_id string, text string")
    docs = documents(spark, ["red green blue", "red, green and blue", "red one two three green blue", "blue green red"])
    found = find_phrases(build_index(docs), items, n=3, slack=1).where("size(matches) > 0")
    assert {r.doc for r in found.collect()} == {0, 1}


def classes(links, nodes):
    up = {n: n for n in nodes}

    def top(n):
        while up[n] != n:
            n = up[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        up[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


@pytest.mark.parametrize("seed", [0, 1])
def test_near_copies(spark, seed):
    rows = texts(30)
    base = prose(500 + seed, 120).split()
    for i in range(60):  # a chain: each differs from the last in one more word
        base[(i * 7 + seed) % len(base)] = f"w{i}"
        rows += [" ".join(base)] * (1 + i % 3)
    for i in range(40):  # many documents that share a long passage, near the threshold
        rows.append(prose(700, 100) + " " + prose(1000 + i, 14 + i % 20))
    sets = []
    for text in rows:
        words = spaced(text)
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [
        (a, b) for a, b in combinations(range(len(rows)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    expected = classes(links, range(len(rows)))
    found = {r.doc_id: r for r in linked_documents(documents(spark, rows)).collect()}
    assert {i: found[i].n_shingles for i in found} == dict(enumerate(map(len, sets)))
    assert {i: found[i].component_id for i in found} == expected
    assert linked_documents(documents(spark, [])).collect() == []


def test_components(spark):
    chain = [(i, i + 1) for i in range(50)] + [(100, 60), (60, 80), (7, 7), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()
    groups = defaultdict(set)
    for row in found:
        groups[row.component].add(row.node)
    assert groups == {0: set(range(51)), 60: {60, 80, 100}, 200: {200, 201}}
