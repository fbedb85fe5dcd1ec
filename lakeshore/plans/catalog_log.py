"""Replaying everything that ever changed the serving catalog, in order of time.

Tables come from the first state of the catalog and from manifests; schema requests drop
them. Between two drops of its schema a table is created at most once: by the first manifest
that names it. So a table's history follows from the last drop before each of its manifests,
which one pass over all events in order finds, however many belong to one schema.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.text import strip_ws
from lakeshore.operators.numbering import greatest_before
from lakeshore.plans.lake import lake_of
from lakeshore.plans.manifests import incomplete_manifests, malformed_manifests, manifest_objects
from lakeshore.session import kept
from lakeshore.sources import tables
from lakeshore.sources.lake_store import create_schemas, create_served, write_aside

_DROPS = ["drop_schema_cascade", "recreate_schema"]
_FIRST, _REQUEST, _MANIFEST = range(3)  # at equal times, events act in this order
ORDER = ["schema_name", "at", "kind", "id", "position"]
_TABLE = ["schema_name", "table_name"]


def catalog_events(schemas: DataFrame, registered: DataFrame, requests: DataFrame, objects: DataFrame) -> DataFrame:
    """All that happened to schemas and tables, in the columns of ``ORDER``.

    ``drops`` marks events that drop all tables of the schema, ``keeps`` those after which
    the schema exists. Names are in lower case; registered tables of one name are one
    table, at the location of the least id."""
    start, none = F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("string")
    name = F.lower("name")
    at_first = schemas.select(name.alias("schema_name"), start.alias("at"), F.lit(_FIRST).alias("kind"), F.lit(-1).cast("bigint").alias("id"),
                              F.lit(0).alias("position"), F.lit(False).alias("drops"), F.lit(True).alias("keeps"), none.alias("table_name"), none.alias("location"))
    held = registered.join(schemas.select("schema_id", name.alias("schema_name")), "schema_id").groupBy("schema_name", name.alias("table_name"))
    held = held.agg(F.min("table_id").cast("bigint").alias("id"), F.min_by("location", "table_id").alias("location")).select(
        "schema_name", start.alias("at"), F.lit(_FIRST).alias("kind"), "id", F.lit(0).alias("position"), F.lit(False).alias("drops"), F.lit(True).alias("keeps"), "table_name", "location")
    asked = requests.select(
        F.lower(strip_ws(F.col("schema_name"))).alias("schema_name"), F.col("requested_at").alias("at"), F.lit(_REQUEST).alias("kind"), F.col("request_id").alias("id"),
        F.lit(0).alias("position"), F.col("action").isin(_DROPS).alias("drops"), (F.col("action") != "drop_schema_cascade").alias("keeps"), none.alias("table_name"), none.alias("location"))
    complete = objects.where("schema_name is not null and table_name is not null and location is not null")
    made = complete.select(
        F.lower("schema_name").alias("schema_name"), F.col("written_at").alias("at"), F.lit(_MANIFEST).alias("kind"), F.col("manifest_id").alias("id"),
        "position", F.lit(False).alias("drops"), F.lit(True).alias("keeps"), F.lower("table_name").alias("table_name"), "location")
    return at_first.unionByName(held).unionByName(asked).unionByName(made)


def table_histories(events: DataFrame) -> DataFrame:
    """One row per table that ever existed: how many requests dropped it, whether it is
    ``present`` at the end, and then its location and the manifest that created it."""
    moment = F.struct(*ORDER)
    # The latest drop before each event; one of another schema says nothing about it.
    marked = greatest_before(events.withColumn("drop", F.when(F.col("drops"), moment)), "drop", ORDER, "dropped")
    named = marked.where("table_name is not null").withColumn("since", F.when(F.col("dropped.schema_name") == F.col("schema_name"), F.col("dropped")))
    lives = named.groupBy(*_TABLE, "since").agg(F.min_by(F.struct("kind", "id", "location"), moment).alias("made"))
    last = events.where("drops").groupBy("schema_name").agg(F.max(moment).alias("last"))
    present = F.col("since").eqNullSafe(F.col("last"))
    found = lives.join(last, "schema_name", "left").groupBy(*_TABLE).agg(
        F.count_if(~present).cast("int").alias("drops"), F.max(present).alias("present"), F.max(F.when(present, F.col("made"))).alias("made")
    )
    return found.select(*_TABLE, "drops", "present", "made.location", F.when(F.col("made.kind") == _MANIFEST, F.col("made.id")).alias("manifest_id"))


def surviving_schemas(events: DataFrame) -> DataFrame:
    """Names of the schemas that exist in the end."""
    return events.groupBy("schema_name").agg(F.max_by("keeps", F.struct(*ORDER)).alias("keeps")).where("keeps").select("schema_name")


def replay_catalog_log(spark: SparkSession, folder: str) -> DataFrame:
    """Replay manifests and schema requests on the catalog and tell what became of every
    table that it ever held.

    The surviving schemas and tables are created in the session's catalog, under a prefix of
    this run; no data file is touched. Malformed documents and incomplete manifests are
    written to the quarantine."""
    docs = tables.load(spark, folder, "manifests")
    objects = kept(manifest_objects(docs))
    write_aside(malformed_manifests(docs), "quarantine/manifests")
    write_aside(incomplete_manifests(objects), "quarantine/incomplete-manifests")
    events = kept(catalog_events(*(tables.load(spark, folder, t) for t in ("catalog_schemas", "catalog_tables", "schema_requests")), objects))
    histories = kept(table_histories(events))
    catalog = f"replayed_{uuid.uuid4().hex[:12]}"
    # One small row for each schema: catalog changes run on the driver.
    create_schemas(spark, [row[0] for row in surviving_schemas(events).collect()], catalog)
    create_served(spark, histories.where("present"), lake_of(spark, folder).folders(), catalog)
    return histories
