"""Names of lake tables: where they lead, and what they return."""

import pytest

from lakeshore.sources import lake_store

SCHEMA = "dataset string, table_name string, time string, tavg double, tmin double, tmax double, prcp double"


def _publish(spark, names, rows):
    folder = lake_store.new_run_folder(spark, "named")
    lake_store.write_partitioned(spark.createDataFrame(rows, SCHEMA), folder)
    lake_store.register_tables(spark, names, folder)
    return folder


@pytest.fixture
def names(spark):
    keys = [("named", "a b"), ("named", "it's 5%"), ("named", "empty")]
    yield spark.createDataFrame(keys, "dataset string, table_name string")
    spark.sql("DROP NAMESPACE IF EXISTS named CASCADE")


def _found(spark, names, folder):
    return {row.table_name: (row.rows, row.avg_tavg) for row in lake_store.read_published(spark, names, folder).collect()}


def test_names_are_read_together_and_follow_their_tables(spark, names, monkeypatch):
    row = lambda table, tavg: ("named", table, "2024-01-01", tavg, None, None, None)
    first = _publish(spark, names, [row("a b", 1.0), row("a b", 4.0), row("it's 5%", None)])
    assert spark.table(lake_store.lake_name("named", "a b")).count() == 2  # Spark knows its files from now on
    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "table", lambda *_: pytest.fail("a name was read on its own"))
        assert _found(spark, names, first) == {"a b": (2, 2.5), "it's 5%": (1, None), "empty": (0, None)}

    moved = names.where("table_name = 'a b'")
    _publish(spark, moved, [row("a b", 7.0)])
    assert spark.table(lake_store.lake_name("named", "a b")).count() == 1
    assert _found(spark, names, first) == {"a b": (1, 7.0), "it's 5%": (1, None), "empty": (0, None)}
