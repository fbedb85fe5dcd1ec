"""The corpus queries and the stages of the pipeline, on whole small tables."""

import hashlib
import zlib

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeshore.llm import order_minhash, queries, text_quality
from tests.llm.samples import documents, prose

COLUMNS = {
    queries.scan_secrets: "doc_id n_assign n_access n_hex base_sha256 spans",
    queries.tokenize_documents: "doc_id n_tokens ids_sha256 decoded_sha256",
    queries.scan_licenses: "doc_id n_words n_base first_word last_word base_labels labels score",
    queries.fingerprint_documents: "doc_id n_chars edited_sha256 fingerprint edited_fingerprint near_edited near_next",
    queries.link_near_duplicates: "doc_id n_shingles component_id",
    queries.score_quality: "doc_id held_out score predicted",
    queries.archive_pages: "page_id payload_bytes payload_digest record_type refers_to",
    queries.find_contamination: "doc_id n_words n_hit n_items items_sha256 contaminated",
    queries.count_tokens: "doc_id n_bytes n_tokens over_limit",
    queries.filter_urls: "page_id host path rule verdict",
    queries.align_tokenizers: "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256",
    queries.remove_repeats: "doc_id n_bytes n_removed n_spans kept_sha256",
}


@pytest.mark.parametrize("query", COLUMNS, ids=lambda q: q.__name__)
def test_one_row_for_each_input_row(spark, odd_dir, query):
    columns = COLUMNS[query].split()
    found = query(spark, odd_dir).toPandas()
    table = "pages" if columns[0] == "page_id" else "documents"
    rows = pq.read_table(f"{odd_dir}/{table}.parquet").to_pandas()
    assert list(found.columns) == columns
    assert sorted(found[columns[0]]) == sorted(rows[columns[0]])
    texts = rows.set_index(columns[0]).iloc[:, 0 if table == "documents" else 1]
    for row in found.set_index(columns[0]).itertuples():
        text = texts[row.Index] or ""
        if hasattr(row, "decoded_sha256"):
            assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        if hasattr(row, "over_limit"):
            assert (row.n_bytes, row.over_limit) == (len(text.encode()), row.n_tokens > 1024)
        if hasattr(row, "held_out"):
            assert row.held_out == (zlib.crc32(str(row.Index).encode()) % 5 == 0)
            assert row.predicted == (row.score >= 0.3)
        if hasattr(row, "payload_digest"):
            assert row.payload_digest == hashlib.sha1(text.encode()).hexdigest()


def test_votes_equal_brute_force():
    """The nearest vectors by plain sorting, ties in the order of the labelled texts."""
    pick = np.random.default_rng(1)
    rows = [prose(i, 40) for i in range(30)] * 3
    labels = pick.integers(0, 2, len(rows))
    model = text_quality.Neighbours.of(np.vstack([text_quality.describe(pa.array([t])) for t in rows]), labels)
    asked = [prose(100 + i, 30) for i in range(9)] + [None, "", " \n"]
    vectors = text_quality._unit(text_quality.describe(pa.array(asked)) @ model.axes)
    for vector, score, text in zip(vectors, model.vote(pa.array(asked)), asked):
        alike = model.vectors @ vector
        near = sorted(range(len(rows)), key=lambda i: (-alike[i], i))[: text_quality.NEIGHBOURS]
        weight = np.maximum(alike[near], 1e-6)
        expected = (weight * labels[near]).sum() / weight.sum() if text and text.strip() else 0
        assert score == pytest.approx(expected, abs=0.02)


def test_stages_keep_and_drop(spark, small_dir):
    """Each stage on a table with nulls, blanks, copies and a column of its own name."""
    good, secret = prose(1, 80), "password = Zx81kQ93mmPw02"  # an invented password
    rows = [good, good, good.replace(" ", "  "), None, "", prose(2, 90) + secret]
    docs = documents(spark, rows).selectExpr("doc_id", "text", "row as _kept", "row as _bad", "n as n_chars")
    stages = dict(corpus_pipeline.STAGES)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small_dir).columns == docs.columns, name
        assert stage(spark, docs.limit(0), small_dir).count() == 0, name
    assert {r.doc_id for r in stages["near duplicates"](spark, docs, small_dir).collect()} == {0, 3, 4, 5}
    assert stages["decontamination"](spark, docs, small_dir).count() == len(rows)
    redacted = {r.doc_id: r for r in stages["secrets"](spark, docs, small_dir).collect()}
    assert redacted[0].text == good and secret not in redacted[5].text and redacted[5].n_chars == len(redacted[5].text)
    tokens = {r.doc_id: r.n_tokens for r in stages["tokens"](spark, docs, small_dir).collect()}
    assert tokens[3] == tokens[4] == 0 < tokens[0] == tokens[1]
    assert not {3, 4} & {r.doc_id for r in stages["quality"](spark, docs, small_dir).collect()}
