"""Streaming readers for the listing and document feeds (Parquet folders)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTING_SCHEMA = (
    "file_id bigint, prefix string, file_name string, size_bytes bigint, staged_at timestamp_ntz, listed_at timestamp_ntz"
)
PERSON_DOCS_SCHEMA = "doc_id bigint, received_at timestamp_ntz, source string, doc string"
MANIFESTS_SCHEMA = "manifest_id bigint, path string, written_at timestamp_ntz, doc string"


def feed(spark: SparkSession, directory: str, schema: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``directory``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(directory)
