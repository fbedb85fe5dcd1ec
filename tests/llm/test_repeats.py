"""Removal of repeated strings, held against a search by brute force."""

from collections import Counter

import pytest

from lakeshore.llm import repeats
from tests.llm.samples import documents, prose, texts


def expected(rows):
    """Kept bytes and number of removed stretches of each text."""
    data = [(t or "").encode() for t in rows]
    seen = Counter(t[i : i + 200] for t in data for i in range(len(t) - 199))
    found = []
    for text in data:
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        spans = (b"\0" + gone).count(b"\0\1")
        found.append((bytes(b for b, g in zip(text, gone) if not g), spans))
    return found


@pytest.mark.parametrize("most", [repeats.MOST, 1])
def test_repeats_go(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST", most)
    passage = prose(900, 120)
    rows = texts(20) + ["ab" * 101, "x" * 200, "x" * 199, "y" * 200, passage[:200], passage[1:200] + "!"]
    rows += [f"{prose(1000 + i, i)} {passage} {prose(2000 + i, 3 * i)}" for i in range(12)]
    found = repeats.remove_repeats(documents(spark, rows)).orderBy("doc_id").collect()
    for row, text, (kept, spans) in zip(found, rows, expected(rows), strict=True):
        size = len((text or "").encode())
        assert (row.kept, row.n_spans, row.n_bytes, row.n_removed) == (kept, spans, size, size - len(kept)), text


def test_rows_that_repeat_are_copies(spark):
    docs = documents(spark, [prose(1, 80), "short"])
    found = repeats.remove_repeats(docs.unionByName(docs)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.kept) for r in found] == [(0, b""), (0, b""), (1, b"short"), (1, b"short")]


def test_no_documents(spark):
    assert repeats.remove_repeats(documents(spark, []).where("false")).collect() == []
