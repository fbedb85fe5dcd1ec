"""What jobs store is right after the first run and after the second."""

import json

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import persons
from lakeshore.sources import batches, lake_store
from tests.helpers import rows_of


@pytest.fixture
def root(spark, tmp_path):
    before = spark.conf.get("spark.lakeshore.root")
    spark.conf.set("spark.lakeshore.root", str(tmp_path))
    yield tmp_path
    spark.conf.set("spark.lakeshore.root", before)


def test_later_records_of_persons_replace_stored_ones(spark, root):
    folder = str(root / "landing")
    # Persons are made up for the test.
    first = [(1, 1, '[{"id": 1, "age": 30}, {"id": 2, "age": 40}]'), (2, 5, '{"id": 3, "age": 50}')]
    later = [(3, 4, '[{"id": 1}, {"id": 3, "age": 51}, {"id": 4, "age": 60}]')]
    for docs in (first, first, later):
        at = F.make_timestamp_ntz(F.lit(2025), F.lit(1), F.col("day"), F.lit(0), F.lit(0), F.lit(0))
        rows = spark.createDataFrame(docs, "doc_id bigint, day int, doc string").withColumn("received_at", at)
        rows.withColumn("source", F.lit("s")).write.mode("overwrite").parquet(f"{folder}/person_docs.parquet")
        persons.upsert_person_records(spark, folder)
    table = lake_store.lasting_folder(spark, "persons", folder)
    newest = batches.batch_folder(table, "table", batches.committed_batches(spark, table, "table")[-1])
    assert rows_of(spark.read.parquet(newest), ["id", "age"]) == [(1, None), (2, 40), (3, 50), (4, 60)]
