"""The corpus operators applied to the tables of a data folder.

Each function takes (spark, folder) and covers the whole table that it is about. Where
an operator returns texts, spans or lists, the query adds digests of them, by which two
results can be compared without moving the values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import (
    alignment, byte_pairs, licenses, ngram_join, order_minhash, phrase_index, repeats, secret_scan, text_quality, token_counts, url_rules, web_archive,
)
from lakeshore.llm.storage import stored
from lakeshore.sources.tables import load

# Host, start of the path and verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
# Texts of more tokens than this don't fit the context of a small model.
CONTEXT = 1024
# A document needs this share of its neighbours' votes to count as good.
GOOD = 0.3


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: how many of each known form, and digests of all spans."""
    docs = load(spark, folder, "documents").select("doc_id", secret_scan.find_secrets("text").alias("found"))
    # The spans are computed once, not once for each column made from them.
    docs = docs.select("doc_id", F.explode(F.array("found")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")

    return docs.select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "literal")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token ids, and back."""
    path = byte_pairs.ranks_file()
    docs = load(spark, folder, "documents").select("doc_id", byte_pairs.encode("text", path).alias("ids"))
    docs = docs.select("doc_id", "ids", byte_pairs.decode("ids", path).alias("decoded"))
    return docs.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices in every document."""
    return licenses.find_licenses(load(spark, folder, "documents"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return order_minhash.compare_with_next(load(spark, folder, "documents"))


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return ngram_join.linked_documents(load(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document. A fifth of the ids is held out: their labels are
    never learned from, so they measure how good the scores are."""
    docs = load(spark, folder, "documents")
    model = text_quality.learn(docs, load(spark, folder, "labels").where(~held_out()))
    scores = docs.select("doc_id", held_out().alias("held_out"), text_quality.quality("text", model, spark).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def held_out(doc: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(doc).cast("string")) % 5 == 0, F.lit(False))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, read them back and put the captures together."""
    files = web_archive.write_archives(load(spark, folder, "pages"))
    records = web_archive.read_records(files, keep_payload=False)
    found = web_archive.captures(stored(records.drop("payload"), "archive-records"))
    return found.select(
        F.col("metadata.fields")["page"].cast("bigint").alias("page_id"), "capture.payload_bytes", "capture.payload_digest",
        "capture.record_type", F.col("metadata.fields")["revisits"].cast("bigint").alias("refers_to"),
    )


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = phrase_index.contamination(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The length of every document in bytes and tokens."""
    count = token_counts.count_tokens("text", token_counts.vocabulary_file())
    docs = load(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), count.alias("n_tokens")
    )
    return docs.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(load(spark, folder, "pages"), rules)


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers fit together in every document."""
    found = alignment.align_corpus(load(spark, folder, "documents"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 200 bytes and more that occur elsewhere, too."""
    found = repeats.remove_repeats(load(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
