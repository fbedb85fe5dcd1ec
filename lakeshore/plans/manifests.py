"""Manifest documents: reading, shredding, checking and publishing tables.

A manifest names a schema, a table and a storage location (plus the DDL text
that an older endpoint ran). A document holds one manifest object or an array
of them. Manifests are data here: the DDL is read, never executed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.json import elements, is_object, parse_document, spelt_document
from lakeshore.functions.json_columns import JsonColumn
from lakeshore.session import kept
from lakeshore.plans.lake import lake_of
from lakeshore.sources import tables
from lakeshore.sources.lake_store import create_served, write_aside

MANIFEST_FIELDS = ["schema_name", "table_name", "location", "query"]
# The location inside DDL text: the first word LOCATION, optional spaces, an
# optional '=', optional spaces and a single-quoted path.
DDL_LOCATION = r"(?is)^(?:(?!\bLOCATION\b).)*\bLOCATION *=? *'([^']*)'"


def _manifests(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, "manifests")


def read_manifest_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each manifest file as one whole document: the latest written at its
    path, text kept exactly as stored."""
    m = _manifests(spark, folder)
    latest = F.max_by(F.struct("manifest_id", "doc"), F.struct("written_at", "manifest_id"))
    return m.groupBy("path").agg(latest.alias("d")).select("path", "d.manifest_id", "d.doc")


def manifest_objects(docs: DataFrame) -> DataFrame:
    """One row per manifest object with its position and its fields as text
    (a number gives its JSON text; null, objects and arrays give null)."""
    d = docs.withColumn("items", elements(parse_document(F.col("doc")))).where(F.col("items").isNotNull())
    d = d.withColumn("spelt", elements(spelt_document(F.col("doc"))))
    items = d.select("manifest_id", "written_at", "spelt", F.posexplode("items").alias("position", "o"))
    items = items.where(is_object(F.col("o"))).withColumn("spelt", F.get("spelt", F.col("position")))
    return items.select(
        "manifest_id", "written_at", F.col("position").cast("int").alias("position"),
        *[JsonColumn(k).value(F.col("o"), F.col("spelt")).alias(k) for k in MANIFEST_FIELDS],
    )


def malformed_manifests(docs: DataFrame) -> DataFrame:
    """Documents that are not a JSON object or array (quarantine)."""
    d = docs.withColumn("items", elements(parse_document(F.col("doc"))))
    return d.where(F.col("items").isNull()).select("manifest_id", "path", "doc")


def shred_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest objects as typed columns by JSON path; malformed documents are written
    to the quarantine."""
    docs = _manifests(spark, folder)
    write_aside(malformed_manifests(docs), "quarantine/manifests")
    return manifest_objects(docs).drop("written_at")


def ddl_location(query):
    loc = F.regexp_extract(query, DDL_LOCATION, 1)
    return F.when(query.rlike(DDL_LOCATION), loc)


def manifest_location_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Manifests whose location differs from the one inside their DDL text."""
    m = manifest_objects(_manifests(spark, folder)).where(F.col("location").isNotNull())
    m = m.withColumn("ddl_location", ddl_location(F.col("query")))
    bad = F.col("ddl_location").isNull() | (F.col("ddl_location") != F.col("location"))
    return m.where(bad).select("manifest_id", "position", "location", "ddl_location")


def catalog_names(schemas: DataFrame, registered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lower-cased schema names (``skey``) and schema/table name pairs
    (``skey``, ``tkey``) that a catalog holds; tables whose schema id is
    unknown belong to no schema."""
    known_schemas = schemas.select(F.lower("name").alias("skey")).distinct()
    known_tables = registered.join(schemas.select("schema_id", F.lower("name").alias("skey")), "schema_id").select(
        "skey", F.lower("name").alias("tkey")
    ).distinct()
    return known_schemas, known_tables


def incomplete_manifests(objects: DataFrame) -> DataFrame:
    """Manifest objects lacking a schema name, table name or location
    (quarantine)."""
    missing = F.col("schema_name").isNull() | F.col("table_name").isNull() | F.col("location").isNull()
    return objects.where(missing).select("manifest_id", "position")


def published_tables(objects: DataFrame, known_schemas: DataFrame, known_tables: DataFrame) -> DataFrame:
    """Tables that manifests create, applied in (written_at, manifest_id,
    position) order against an existing catalog.

    A schema or table name exists when the catalog or an earlier manifest
    holds it (ignoring case), so the creating object of each new name is the
    earliest object naming it: one grouped minimum per name, not a loop.
    """
    complete = objects.where(
        F.col("schema_name").isNotNull() & F.col("table_name").isNotNull() & F.col("location").isNotNull()
    )
    order = F.struct("written_at", "manifest_id", "position")
    o = complete.withColumn("ord", order).withColumn("skey", F.lower("schema_name")).withColumn("tkey", F.lower("table_name"))
    first_table = o.groupBy("skey", "tkey").agg(F.min("ord").alias("ord"))
    created = o.join(first_table, ["skey", "tkey", "ord"]).join(known_tables, ["skey", "tkey"], "left_anti")
    first_schema = (
        o.groupBy("skey").agg(F.min("ord").alias("ord")).join(known_schemas, "skey", "left_anti")
        .withColumn("schema_created", F.lit(True))
    )
    out = created.join(first_schema, ["skey", "ord"], "left")
    return out.select(
        "manifest_id", "position", "schema_name", "table_name", "location",
        F.coalesce("schema_created", F.lit(False)).alias("schema_created"),
    )


def publish_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Tables registered from manifest documents, each schema and table
    created only if absent, over the manifest's location.

    The schemas and tables are created in the session's catalog, too, under names of their
    own; those over the location of a lake table return its rows. Malformed documents and
    incomplete manifests are written to the quarantine."""
    docs = _manifests(spark, folder)
    objects = manifest_objects(docs)
    write_aside(malformed_manifests(docs), "quarantine/manifests")
    write_aside(incomplete_manifests(objects), "quarantine/incomplete-manifests")
    known_schemas, known_tables = catalog_names(
        tables.load(spark, folder, "catalog_schemas"), tables.load(spark, folder, "catalog_tables")
    )
    created = kept(published_tables(objects, known_schemas, known_tables))
    create_served(spark, created, lake_of(spark, folder).folders())
    return created


# Reference SQL (DuckDB, tables as views under their names), used to test the
# document reader.
READ_MANIFEST_DOCUMENTS_SQL = """
SELECT path, arg_max(manifest_id, (written_at, manifest_id)) AS manifest_id,
       arg_max(doc, (written_at, manifest_id)) AS doc
FROM manifests GROUP BY path
"""
