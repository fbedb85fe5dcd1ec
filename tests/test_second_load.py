"""A second load in the same session, odd names and long quoted fields."""

import pytest
from pyspark.sql import functions as F

from lakeshore.functions.csv import split_csv
from lakeshore.functions.json import parse_document, whole_number
from lakeshore.plans import manifests
from lakeshore.sources.lake_store import catalog_name


def test_catalog_names_do_not_clash():
    names = ["a-b", "a_u2d_b", "a_b", "a__b", "a_u5f_b", "zürich", "a b"]
    assert len({catalog_name(n) for n in names}) == len(names)


@pytest.mark.parametrize(
    ("line", "fields"),
    [
        ('"' + "a,b" * 70_000 + '",2', ["a,b" * 70_000, "2"]),
        ('1,"' + '""' * 50_000 + '"', ["1", '"' * 50_000]),
        ('"a""b",c', ['a"b', "c"]), ('"open,b', ['"open', "b"]), ('"a"x,"",', ["ax", "", ""]), ('"a"",b', ['a"', "b"]),
    ],
)
def test_quoted_fields(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(split_csv(F.col("line"))).first()[0] == fields


def test_only_whole_documents_parse(spark):
    good = ['{"id":1}', "[1, 2]", ' {"a":{"b":[]}} ', "3"]
    bad = ['{"id":1} junk', "1] junk", '1,"end":1} junk', "1,2", "", "{", None]
    rows = spark.createDataFrame([(d,) for d in good + bad], "doc string").select("doc", parse_document(F.col("doc")).isNotNull().alias("ok"))
    assert {r.doc for r in rows.where("ok").collect()} == set(good)


def test_whole_numbers(spark):
    rows = spark.createDataFrame([('[25, "26", 25.5, true, "x", null, [1], 99999999999]',)], "doc string")
    items = F.expr("try_variant_get(v, '$', 'array<variant>')")
    found = rows.select(parse_document(F.col("doc")).alias("v")).select(F.transform(items, whole_number)).first()[0]
    assert found == [25, 26, None, None, None, None, None, None]


def test_numbers_keep_their_spelling(spark):
    docs = [
        (1, '[{"schema_name": 1.50, "table_name": "7 \\" 8", "location": -1e3, "query": {"a": 1}}, 3, {"schema_name": true}]'),
        (2, '﻿ {"schema_name": "' + '\\" 5' * 50_000 + '", "location": 2.0}'),
    ]
    rows = spark.createDataFrame(docs, "manifest_id bigint, doc string").withColumn("written_at", F.lit(None).cast("timestamp_ntz"))
    found = {(r.manifest_id, r.position): r[3:] for r in manifests.manifest_objects(rows).collect()}
    assert found == {
        (1, 0): ("1.50", '7 " 8', "-1e3", None), (1, 2): (None, None, None, None), (2, 0): ('" 5' * 50_000, None, "2.0", None),
    }
