"""Encoding, decoding and counting against the public tokenizer libraries."""

import base64
import os

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeshore.llm import byte_pairs, token_counts
from tests.llm.samples import documents, texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    path = byte_pairs.ranks_file()
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = texts()
    found = documents(spark, rows).select("doc_id", byte_pairs.encode("text", path).alias("ids"))
    for row in found.select("doc_id", "ids", byte_pairs.decode("ids", path).alias("back")).collect():
        text = rows[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text), text[:80]
        assert row.back == text.encode()


def test_counts_equal_the_library(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    rows = texts()
    count = token_counts.count_tokens("text", token_counts.vocabulary_file())
    for row in documents(spark, rows).select("doc_id", count.alias("n")).collect():
        assert row.n == len(library.encode(rows[row.doc_id] or "", add_special_tokens=False)), rows[row.doc_id]


def test_empty_tables(spark):
    none = documents(spark, []).where(F.lit(False))
    assert none.select(byte_pairs.encode("text", byte_pairs.ranks_file())).count() == 0
    assert none.select(token_counts.count_tokens("text", token_counts.vocabulary_file())).collect() == []


def test_words_of_a_regular_build(spark):
    """Thue-Morse words and their complements have equal polynomial hashes modulo 2 ** 64."""
    word = "a"
    while len(word) < 4096:
        word += word.translate(str.maketrans("ab", "ba"))
    rows = [w[:n] for n in (1024, 2048, 4096) for w in (word, word.translate(str.maketrans("ab", "ba")))]
    path = byte_pairs.ranks_file()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    docs = documents(spark, rows).coalesce(1).select("doc_id", byte_pairs.encode("text", path).alias("ids"), token_counts.count_tokens("text", token_counts.vocabulary_file()).alias("n"))
    for row in docs.select("*", byte_pairs.decode("ids", path).alias("back")).collect():
        assert row.back.decode() == rows[row.doc_id]
        assert row.n == len(library.encode(rows[row.doc_id]).ids)
