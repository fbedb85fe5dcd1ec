"""Views over JSON documents whose columns are declared in a table."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.json import elements, is_object, parse_document, spelt_document
from lakeshore.functions.json_columns import JsonColumn
from lakeshore.session import kept
from lakeshore.sources import tables
from lakeshore.sources.lake_store import create_json_view, new_run_folder, quote_ident, write_aside

# Tables of documents, and the column that identifies a document in each.
SOURCES = {"person_docs": "doc_id", "manifests": "manifest_id"}

View = dict[int, JsonColumn]  # declared columns by the id of their declaration


def declared_views(declarations: DataFrame) -> dict[str, dict[str, View]]:
    """Views by source and name. Declarations are a schema, so the driver reads them all:
    one small row for each column."""
    views: dict = defaultdict(lambda: defaultdict(dict))
    for d in declarations.orderBy("column_id").collect():
        views[d.source][d.view_name][d.column_id] = JsonColumn(d.name, d.type, d.path, d.strict, d.as_json)
    return views


def read_objects(docs: DataFrame, views: dict[str, View]) -> DataFrame:
    """One row per object of each document (``doc_id``, ``doc``), with its ``position``.

    ``refused`` names the views that get nothing from the document, as one of its objects
    lacks a path that the view insists on. Malformed documents have one row without an
    object; other documents without objects have none."""

    def refused(name: str, view: View) -> Column:
        lacks = lambda o: is_object(o) & reduce(Column.__or__, (c.refuses(o) for c in view.values()))
        return F.when(F.exists("items", lacks), F.lit(name))

    read = docs.select(
        "doc_id", elements(parse_document(F.col("doc"))).alias("items"), elements(spelt_document(F.col("doc"))).alias("spelt")
    )
    read = read.withColumn("refused", F.array_compact(F.array(*[refused(*view) for view in views.items()])))
    objects = read.select("doc_id", "refused", "spelt", F.col("items").isNull().alias("malformed"), F.posexplode_outer("items").alias("position", "item"))
    return objects.where(F.col("malformed") | is_object(F.col("item"))).withColumn("spelt", F.get("spelt", F.col("position")))


def view_rows(objects: DataFrame, name: str, view: View) -> DataFrame:
    """The typed columns of one view, with the document and position of each row in
    ``origin_column(view)``."""
    rows = objects.where(~F.col("malformed") & ~F.array_contains("refused", name))
    origin = F.struct("doc_id", F.col("position").cast("int").alias("position"))
    return rows.select(origin.alias(origin_column(view)), *[c.value(F.col("item"), F.col("spelt")).alias(c.name) for c in view.values()])


def origin_column(view: View) -> str:
    """A name that none of the view's columns has."""
    return max((c.name for c in view.values()), key=len) + "_origin"


def view_values(rows: DataFrame, view: View) -> DataFrame:
    """The values of a view as text, one row for each column and object."""

    def entry(column_id: int, c: JsonColumn) -> Column:
        held = F.col(quote_ident(c.name))
        text = F.date_format(held, "yyyy-MM-dd HH:mm:ss") if c.sql_type == "TIMESTAMP_NTZ" else held.cast("string")
        none = F.lit(None).cast("string")
        return F.struct(
            F.lit(column_id).cast("bigint").alias("column_id"),
            (none if c.as_json else text).alias("value"), (text if c.as_json else none).alias("json"),
        )

    origin = F.col(quote_ident(origin_column(view)))
    entries = rows.select(origin.alias("origin"), F.explode(F.array(*[entry(*c) for c in view.items()])).alias("e"))
    return entries.select("e.column_id", "origin.doc_id", "origin.position", "e.value", "e.json")


def shred_declared_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Store every declared view as a table of its own and return all values.

    Each view is created in the catalog as ``json_views.<view>`` with its declared columns
    and types. Malformed documents are written to the quarantine, and so are those that a
    view refuses, with the name of the view."""
    found = [spark.createDataFrame([], "column_id bigint, doc_id bigint, position int, value string, json string")]
    for source, views in declared_views(tables.load(spark, folder, "json_columns")).items():
        docs = tables.load(spark, folder, source).select(F.col(SOURCES[source]).alias("doc_id"), "doc")
        objects = kept(read_objects(docs, views))
        write_aside(docs.join(objects.where("malformed").select("doc_id"), "doc_id", "left_semi"), f"quarantine/{source}-malformed")
        refused = objects.select("doc_id", F.explode("refused").alias("view_name")).distinct()
        write_aside(refused, f"quarantine/{source}-refused")
        for name, view in views.items():
            rows, place = view_rows(objects, name, view), new_run_folder(spark, "json-views")
            rows.write.parquet(place)
            create_json_view(spark, name, {c.name: c.sql_type for c in view.values()}, place)
            found.append(view_values(spark.read.schema(rows.schema).parquet(place), view))
    return reduce(DataFrame.unionByName, found)
