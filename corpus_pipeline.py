"""From raw documents to training tokens.

Every stage takes the documents that the one before it kept and returns those that stay;
the last returns them as token ids. Between stages the documents are written as Parquet,
so a lost machine costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import byte_pairs, ngram_join, phrase_index, secret_scan, text_quality
from lakeshore.llm.queries import GOOD
from lakeshore.llm.storage import stored
from lakeshore.sources.tables import load

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that resemble those labelled good."""
    model = text_quality.learn(docs, load(spark, folder, "labels"))
    return docs.where(text_quality.quality("text", model, spark) >= GOOD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id. Rows that
    repeat its id are copies, too; rows without an id belong to no group and stay."""
    groups = ngram_join.linked_documents(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    return named.join(first, "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth are passages of the benchmark."""
    found = phrase_index.contamination(docs, load(spark, folder, "benchmark"))
    name = max(docs.columns, key=len) + "_"  # no column has it
    bad = found.where("contaminated").select(F.col("doc_id").alias(name)).distinct()
    return docs.join(bad, F.col("doc_id").eqNullSafe(F.col(name)), "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and their length corrected."""
    docs = docs.withColumn("text", secret_scan.redact("text"))
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as packed little-endian 32-bit numbers."""
    ids = docs.select("doc_id", byte_pairs.encode("text", byte_pairs.ranks_file()).alias("ids"))
    return ids.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint"))


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the table ``documents``.

    Meanwhile texts go to Python in small batches: machines hold several at a time, in
    Spark and in Python."""
    docs = load(spark, folder, "documents")
    usual = spark.conf.get(_BATCH_BYTES)
    spark.conf.set(_BATCH_BYTES, "4m")
    try:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    finally:
        spark.conf.set(_BATCH_BYTES, usual)
    return docs
