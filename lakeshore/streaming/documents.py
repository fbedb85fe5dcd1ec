"""Document streams: person documents shredded on arrival, manifests
published on arrival.

Both write each micro-batch into folders named after its batch id (exactly
once with the stream checkpoint). Shredding is stateless. Publishing keeps the
names it has created (schema keys and schema/table keys) as its state, so a
name created in one batch exists for every later batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.plans.manifests import (
    catalog_names,
    incomplete_manifests,
    malformed_manifests,
    manifest_objects,
    published_tables,
)
from lakeshore.plans.persons import checked_documents, shred
from lakeshore.sources import batches
from lakeshore.streaming.sources import MANIFESTS_SCHEMA, PERSON_DOCS_SCHEMA, feed


def _run_stream(df: DataFrame, fn, checkpoint: str) -> StreamingQuery:
    return df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def shred_batch(root: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batches.is_committed(spark, root, "rows", batch_id):
            return
        bad = checked_documents(batch).where(F.col("reason").isNotNull()).select("doc_id", "reason", "doc")
        bad.write.mode("overwrite").parquet(batches.batch_folder(root, "quarantine", batch_id))
        shred(batch).write.mode("overwrite").parquet(batches.batch_folder(root, "rows", batch_id))

    return run


def start_person_stream(spark: SparkSession, docs_dir: str, root: str, checkpoint: str, files_per_trigger: int | None = 1) -> StreamingQuery:
    return _run_stream(feed(spark, docs_dir, PERSON_DOCS_SCHEMA, files_per_trigger), shred_batch(root), checkpoint)


def _read_committed(spark: SparkSession, root: str, name: str, marker: str, schema: str) -> DataFrame:
    done = batches.committed_batches(spark, root, marker)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[batches.batch_folder(root, name, b) for b in done])


PERSON_ROWS_SCHEMA = (
    "doc_id bigint, id int, firstName string, lastName string, age int, dateOfBirth timestamp_ntz, skill string"
)


def shredded_persons(spark: SparkSession, root: str) -> DataFrame:
    return _read_committed(spark, root, "rows", "rows", PERSON_ROWS_SCHEMA)


def quarantined_documents(spark: SparkSession, root: str) -> DataFrame:
    return _read_committed(spark, root, "quarantine", "rows", "doc_id bigint, reason string, doc string")


PUBLISHED_SCHEMA = (
    "manifest_id bigint, position int, schema_name string, table_name string, location string, schema_created boolean"
)


def publish_batch(root: str, schemas: DataFrame, registered: DataFrame):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batches.is_committed(spark, root, "created", batch_id):
            return
        known_schemas, known_tables = catalog_names(schemas, registered)
        made = _read_committed(spark, root, "created", "created", PUBLISHED_SCHEMA)
        known_schemas = known_schemas.unionByName(made.select(F.lower("schema_name").alias("skey"))).distinct()
        known_tables = known_tables.unionByName(
            made.select(F.lower("schema_name").alias("skey"), F.lower("table_name").alias("tkey"))
        ).distinct()
        objects = manifest_objects(batch)
        rejected = malformed_manifests(batch).select("manifest_id", F.lit(None).cast("int").alias("position")).unionByName(
            incomplete_manifests(objects)
        )
        rejected.write.mode("overwrite").parquet(batches.batch_folder(root, "quarantine", batch_id))
        out = published_tables(objects, known_schemas, known_tables)
        out.write.mode("overwrite").parquet(batches.batch_folder(root, "created", batch_id))

    return run


def start_manifest_stream(
    spark: SparkSession, manifests_dir: str, root: str, checkpoint: str, schemas: DataFrame, registered: DataFrame,
    files_per_trigger: int | None = 1,
) -> StreamingQuery:
    return _run_stream(
        feed(spark, manifests_dir, MANIFESTS_SCHEMA, files_per_trigger), publish_batch(root, schemas, registered), checkpoint
    )


def published(spark: SparkSession, root: str) -> DataFrame:
    return _read_committed(spark, root, "created", "created", PUBLISHED_SCHEMA)
