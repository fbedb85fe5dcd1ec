"""Alignment of two tokenizations against the public tokenizer libraries."""

import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakeshore.llm import alignment, token_counts
from tests.llm.samples import documents, prose, texts


def sides(text):
    """Ids of both tokenizers by the byte at which they end; none if the pieces don't spell the text."""
    folder = os.environ["TOKENIZER_DIR"]
    ours = Tokenizer.from_file(os.path.join(folder, token_counts.VOCABULARY))
    ours.encode_special_tokens = True
    theirs = SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECES))
    letters = {c: i for i, c in enumerate(token_counts._letters())}

    def piece(i):
        name = theirs.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if theirs.is_byte(i) else name.replace("▁", " ").encode()

    made = ours.encode(" " + text, add_special_tokens=False)
    found = [[(i, bytes(letters[c] for c in t)) for i, t in zip(made.ids, made.tokens)], [(i, piece(i)) for i in theirs.encode(text)]]
    if any(b"".join(t for _, t in side) != (" " + text).encode() for side in found):
        return {}, {}
    ends = []
    for side in found:
        at, places = 0, {}
        for i, token in side:
            at += len(token)
            places[at] = i
        ends.append(places)
    return ends


def grouped(a, b):
    groups, begin = [], 0
    for end in sorted(a.keys() & b.keys()):
        groups.append("|".join(",".join(str(side[e]) for e in side if begin < e <= end) for side in (a, b)))
        begin = end
    return ";".join(groups)


@pytest.mark.parametrize("chunk", [alignment.CHUNK, 60])
def test_alignment_equals_the_libraries(spark, monkeypatch, chunk):
    """With small chunks most texts are put together from many fragments."""
    monkeypatch.setattr(alignment, "CHUNK", chunk)
    rows = ["▁ mark", "a  b ", "<s> x</s>", "it's," * 40, *(t and t[:1500] for t in texts(6)), prose(3, 400)]
    both = [sides(t) if t else ({}, {}) for t in rows]
    links = [[(a[e], b[e]) for e in a.keys() & b.keys()] for a, b in both]
    counts = Counter(link for found in links for link in found)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    aligned = alignment.align_tokens(documents(spark, rows), groups=True)
    for row in alignment.rate_links(aligned).collect():
        (a, b), found = both[row.doc_id], links[row.doc_id]
        assert (row.n_a, row.n_b, row.groups) == (len(a), len(b), grouped(a, b)), rows[row.doc_id]
        assert row.count_sum == sum(counts[link] for link in found)
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in found)


def test_fragments_compose_in_any_order():
    aligner = alignment.Aligner.load(alignment.ranks_file(), alignment.pieces_file())
    chunks = [aligner.chunk(*c)[0] for c in alignment.cut("naïve,unbroken;text " * 9 + "x,y;" * 20, 23)]

    def total(f):
        return aligner.close(f.head).text + f.text

    left = chunks[0]
    for c in chunks[1:]:
        left = aligner.compose(left, c)
    right = chunks[-1]
    for c in chunks[-2::-1]:
        right = aligner.compose(c, right)
    assert total(left) == total(right)
    assert not len(left.tail.a) and not len(right.tail.b)


def test_no_documents(spark):
    assert alignment.align_corpus(documents(spark, []).where("false")).collect() == []
