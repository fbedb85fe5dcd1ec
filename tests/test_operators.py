"""Operators on small rows built here, odd rows included."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F

from lakeshore.functions.csv import decimal_or_null, is_plain, split_csv
from lakeshore.operators.merge import check_merge, checked_upsert, split_existing, upsert
from lakeshore.operators.numbering import nth_row, number_rows
from tests.helpers import normalise, rows_of


def test_upsert_rules(spark):
    target = spark.createDataFrame([("d1", 1.0), ("d2", 2.0), ("d2", 2.5), (None, 9.0)], "k string, x double")
    source = spark.createDataFrame([("d2", None), ("d3", 3.0), ("d3", 3.5), (None, 8.0)], "k string, x double")
    got = rows_of(upsert(target, source, ["k"], ["x"]))
    expected = [("d1", 1.0), ("d2", None), ("d2", None), ("d3", 3.0), ("d3", 3.5), (None, 8.0), (None, 9.0)]
    assert got == normalise(expected)


def test_upsert_twice_changes_nothing(spark):
    target = spark.createDataFrame([("a", 1.0), ("b", None)], "k string, x double")
    source = spark.createDataFrame([("b", 2.0), ("c", 3.0)], "k string, x double")
    once = upsert(target, source, ["k"], ["x"])
    assert rows_of(upsert(once, source, ["k"], ["x"])) == rows_of(once)


def test_checked_upsert_conforms_the_source(spark):
    target = spark.sql("select * from values ('1', 1, date '2025-01-01'), ('1', 2, null), (null, 3, null) as t(k, x, d)")
    source = spark.sql("select * from values ('a', 1L, 5.0d, timestamp '2025-02-01'), ('b', 2L, null, null), ('c', 2L, 7.0d, null), ('d', null, 8.0d, null), ('e', null, 8.0d, null) as t(extra, K, x, d)")
    got = checked_upsert(target, source, ["k"])
    assert got.schema.simpleString() == target.schema.simpleString()
    assert rows_of(got.select("k", "x", F.col("d").cast("string").alias("d"))) == normalise(
        [("1", 5, "2025-02-01"), ("1", 5, "2025-02-01"), (None, 3, None), ("2", None, None), ("2", 7, None), (None, 8, None), (None, 8, None)]
    )


@pytest.mark.parametrize(
    "source, problems",
    [
        ("select 'a' k, 1 x", ([], [], 0)),
        ("select 'a' k", (["x"], [], 0)),
        ("select 1 x", (["k"], [], 0)),
        ("select 'a' k, '12' x", ([], [], 0)),
        ("select 'a' k, 'n/a' x", ([], ["x"], 0)),
        ("select 'a' k, 1.5d x", ([], ["x"], 0)),
        ("select 'a' k, 3000000000 x", ([], ["x"], 0)),
        ("select 'a' k, 1 x union all select 'a', 1", ([], [], 1)),
        ("select 'b' k, 1 x union all select 'b', 2", ([], [], 0)),
        ("select cast(null as string) k, 1 x union all select null, 2", ([], [], 0)),
        ("select 'a' k, 1 x where false", ([], [], 0)),
    ],
)
def test_problems_are_found_before_a_merge(spark, source, problems):
    target = spark.sql("select 'a' k, 1 x union all select null, 2")
    found = check_merge(target, spark.sql(source), ["k"])
    assert (found.missing_columns, found.lossy_columns, found.ambiguous_keys) == problems
    if any(problems):
        with pytest.raises(ValueError, match="nothing was merged"):
            checked_upsert(target, spark.sql(source), ["k"])


def test_split_existing(spark):
    batch = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    target = spark.createDataFrame([("a",), ("a",)], "k string")
    old, new = split_existing(batch, target, ["k"])
    assert rows_of(old) == [("a",)]
    assert rows_of(new) == normalise([("b",), (None,)])


def test_split_csv_matches_csv_module(spark):
    # Made-up lines covering quoting, empty fields and padding.
    lines = ['a,b,c', 'a,b,', ',,', '"x, y","q""z",3', '"2020-01-01", 5 ,"",x', 'abc', ' "b" ,c', '"",""']
    df = spark.createDataFrame([(x,) for x in lines], "line string").select("line", split_csv(F.col("line")).alias("f"))
    got = {r.line: list(r.f) for r in df.collect()}
    assert got == {x: next(csv.reader([x])) for x in lines}


def test_number_rows_and_nth(spark):
    names = ["b", "A", "a", "C", "c", "B"] * 5
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "table_id bigint, name string")
    order = [F.lower("name"), F.col("name"), F.col("table_id")]
    got = number_rows(df, order, "rn", partitions=4).orderBy("rn").collect()
    expected = sorted(enumerate(names), key=lambda r: (r[1].lower(), r[1], r[0]))
    assert [(r.table_id, r.rn) for r in got] == [(t, i + 1) for i, (t, _) in enumerate(expected)]
    assert nth_row(df, order, 7).collect()[0].table_id == expected[6][0]
    assert nth_row(df, order, 31).count() == 0


def test_plain_lines_read_like_all_others(spark):
    """Whether a line is taken as it is or read with patterns, its fields are the same.
    The lines are made up for the test."""
    lines = ["2024-01-02,1.5,-2,+3.,.5", "2024-01-02 13:00,,1-2,.,-", " 2024-01-02 , 1 ,1e5,NaN,1d", "1 ,2, 3,4\n", '"a,b",1,2', "1 2 3,4", ""]
    found = spark.createDataFrame([(line,) for line in lines], "line string").select(is_plain(F.col("line")).alias("plain"), F.split("line", ",").alias("fields"))
    assert [row.plain for row in found.select("plain").collect()] == [True, True, False, False, False, False, True]
    fields = found.select("plain", F.explode("fields").alias("field"))
    both = fields.select(decimal_or_null(F.col("field"), F.col("plain")).alias("fast"), decimal_or_null(F.col("field")).alias("slow"))
    assert both.where("not fast <=> slow").count() == 0 and both.where("fast is not null").count() > 5
