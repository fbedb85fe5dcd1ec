"""Writing lake tables, registering them by name and writing manifests.

A load run writes all of its tables into one new folder, partitioned by dataset
and table, so nothing is ever overwritten in place (a reader of the previous
run keeps a consistent view). Each table is then registered as
``dataset.table`` over its partition folder, creating the namespace if absent.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import work_root
from lakeshore.sources import batches

LAKE_DDL = "time STRING, tavg DOUBLE, tmin DOUBLE, tmax DOUBLE, prcp DOUBLE"
LAKE_READ_SCHEMA = f"{LAKE_DDL}, dataset STRING, table_name STRING"


def new_run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one run's output under the shared work root."""
    return f"{work_root(spark).rstrip('/')}/{kind}/run-{uuid.uuid4().hex}"


def write_aside(rows: DataFrame, kind: str) -> DataFrame:
    """Write what a job sets aside (quarantined rows, reports, tables without names) to a
    folder of its own.
    Returns it as written, for those who go on with it."""
    folder = new_run_folder(rows.sparkSession, kind)
    rows.write.mode("errorifexists").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_partitioned(rows: DataFrame, folder: str) -> None:
    """Write lake rows partitioned by (dataset, table_name).

    The rebalance hint lets adaptive execution split a hot table over several
    writers and merge small ones, so a table holding a large share of all rows
    does not end up in one task. An existing folder is never replaced.
    """
    rows.hint("rebalance", "dataset", "table_name").write.mode("errorifexists").partitionBy("dataset", "table_name").parquet(folder)


def write_tables(rows: DataFrame, folder: str) -> DataFrame:
    """Write lake rows and read them back, which also cuts lineage."""
    write_partitioned(rows.select("dataset", "table_name", "time", "tavg", "tmin", "tmax", "prcp"), folder)
    spark = rows.sparkSession
    return spark.read.schema(LAKE_READ_SCHEMA).option("basePath", folder).parquet(folder)


def table_folder(folder: str, dataset: str, table: str) -> str:
    """Where a partitioned write puts a table; it escapes signs that paths reserve."""
    def esc(value: str) -> str:
        return re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda sign: f"%{ord(sign[0]):02X}", value)

    return f"{folder}/dataset={esc(dataset)}/table_name={esc(table)}"


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def catalog_name(name: str) -> str:
    """A name that the catalog accepts (letters, digits and ``_``). Any other sign is
    written as ``_u<code>_``; ``_`` is too where it would look like that, so that no two
    names clash."""
    return re.sub(r"[^a-z0-9_]|_(?=u)", lambda sign: f"_u{ord(sign[0]):x}_", name.lower())


def lake_name(dataset: str, table: str) -> str:
    """The catalog name of a lake table."""
    return f"{quote_ident(catalog_name(dataset))}.{quote_ident(catalog_name(table))}"


def drop_names(spark: SparkSession, tables: DataFrame) -> None:
    """Forget the names of lake tables; their files stay."""
    for row in tables.select("dataset", "table_name").collect():
        spark.sql(f"DROP TABLE IF EXISTS {lake_name(row.dataset, row.table_name)}")


def locations(spark: SparkSession, namespace: str) -> dict[str, str]:
    """Where each table of a namespace lies, by its name. One command asks for all of them,
    however many there are."""
    listed = spark.sql(f"SHOW TABLE EXTENDED IN {quote_ident(namespace)} LIKE '*'").where("not isTemporary").collect()
    place = re.compile("^Location: (.*)$", re.MULTILINE)
    return {row.tableName: found[1] if (found := place.search(row.information)) else "" for row in listed}


def read_published(spark: SparkSession, tables: DataFrame, folder: str) -> DataFrame:
    """How many rows each table has under its published name, and the mean of ``tavg``.

    All names are looked up first. Those that lead into ``folder``, where the tables were
    published last, are then read together; others, which somebody has moved since, one by one."""
    keys = [tuple(row) for row in tables.select("dataset", "table_name").distinct().collect()]
    held = {d: locations(spark, catalog_name(d)) for d in {d for d, _ in keys}}
    root = batches.qualified(spark, folder)
    moved = [k for k in keys if held[k[0]].get(catalog_name(k[1])) != table_folder(root, *k)]
    stats = [F.count("*").alias("rows"), F.avg("tavg").alias("avg_tavg")]

    stored = spark.read.schema(LAKE_READ_SCHEMA).parquet(folder).groupBy("dataset", "table_name").agg(*stats)
    found = tables.select("dataset", "table_name").distinct().join(stored, ["dataset", "table_name"], "left").na.fill(0, "rows")
    if not moved:
        return found
    schema = "dataset string, table_name string, rows bigint, avg_tavg double"
    others = spark.createDataFrame([(*key, *spark.table(lake_name(*key)).agg(*stats).first()) for key in moved], schema)
    return found.join(others, ["dataset", "table_name"], "left_anti").unionByName(others)


def register_tables(spark: SparkSession, tables: DataFrame, folder: str) -> None:
    """Point ``dataset.table`` at each table's folder in ``folder``, whether the name is
    new or held an earlier load.

    Only the table list (one small row per table) reaches the driver; catalog
    changes are driver-side operations by nature, made several at a time.
    """
    names = tables.select("dataset", "table_name").distinct().collect()
    held = {}
    for dataset in sorted({r.dataset for r in names}):
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_ident(catalog_name(dataset))}")
        held[dataset] = locations(spark, catalog_name(dataset))

    def point(row) -> None:
        name, location = lake_name(row.dataset, row.table_name), table_folder(folder, row.dataset, row.table_name)
        if catalog_name(row.table_name) in held[row.dataset]:
            _move_table(spark, name, location)
        else:
            spark.sql(f"CREATE TABLE {name} ({LAKE_DDL}) USING parquet LOCATION '{_quoted(location)}'")

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(point, names))


def served_name(schema: str, table: str, catalog: str = "served") -> str:
    """The catalog name of a table that was published from a manifest."""
    return f"{quote_ident(f'{catalog}_{catalog_name(schema)}')}.{quote_ident(catalog_name(table))}"


def create_schemas(spark: SparkSession, names: list[str], catalog: str = "served") -> None:
    """Create the schemas that are missing in one of the catalogs, told apart by prefix."""
    for schema in sorted(set(map(catalog_name, names))):
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_ident(f'{catalog}_{schema}')}")


def create_served(spark: SparkSession, published: DataFrame, stored: DataFrame | None = None, catalog: str = "served") -> None:
    """Create the schemas and tables that are missing in the catalog for ``published``
    (``schema_name``, ``table_name``, ``location``; one small row per table).

    ``stored`` names the ``folder`` that holds the rows of a lake ``location``; published
    tables return these rows, also those that were created over an earlier state of the
    lake. Locations that hold no lake table are taken as paths within the work folder."""
    rows = published.select("schema_name", "table_name", "location")
    if stored is None:
        rows = rows.withColumn("folder", F.lit(None).cast("string"))
    else:
        place = F.lower(F.trim("location", F.lit("/")))
        rows = rows.withColumn("_place", place).join(stored.select(place.alias("_place"), "folder"), "_place", "left")
    rows = rows.collect()
    create_schemas(spark, [r.schema_name for r in rows], catalog)
    held = {schema: locations(spark, f"{catalog}_{schema}") for schema in {catalog_name(r.schema_name) for r in rows}}
    root = f"{work_root(spark).rstrip('/')}/served"

    def create(row) -> None:
        name = served_name(row.schema_name, row.table_name, catalog)
        if row.folder and catalog_name(row.table_name) in held[catalog_name(row.schema_name)]:
            _move_table(spark, name, row.folder)
            return
        path = re.sub("[^A-Za-z0-9_/-]|//+|^/", lambda s: f"%{ord(s[0][0]):02X}", row.location.strip("/"))
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({LAKE_DDL}) USING parquet LOCATION '{_quoted(row.folder or f'{root}/{path}')}'")

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(create, rows))


def _quoted(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def _move_table(spark: SparkSession, name: str, folder: str) -> None:
    # Spark forgets by itself which files the name led to before.
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{_quoted(folder)}'")


def create_json_view(spark: SparkSession, name: str, columns: dict[str, str], folder: str) -> None:
    """Create ``json_views.<name>`` over the rows in ``folder``, with these columns and
    types. It replaces an earlier view of the name, whose files stay."""
    spark.sql("CREATE NAMESPACE IF NOT EXISTS json_views")
    table = f"json_views.{quote_ident(catalog_name(name))}"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    ddl = ", ".join(f"{quote_ident(column)} {kind}" for column, kind in columns.items())
    spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet LOCATION '{_quoted(folder)}'")


def lasting_folder(spark: SparkSession, kind: str, landing: str) -> str:
    """The folder of a table that outlives single runs: one for each landing zone."""
    return f"{work_root(spark).rstrip('/')}/{kind}/of-{hashlib.sha1(landing.rstrip('/').encode()).hexdigest()}"


def write_manifests(manifests: DataFrame, folder: str, *more: str) -> None:
    """Write each manifest as a JSON file of its own, under the folder of its schema and
    table. ``more`` names columns that tell several manifests of one table apart."""
    keys = {"schema": F.col("schema_name"), "table": F.col("table_name")}
    # With a number given, small manifests are not all written by one task.
    tasks = 4 * manifests.sparkSession.sparkContext.defaultParallelism
    manifests.withColumns(keys).repartition(tasks, *keys, *more).write.mode("errorifexists").option(
        "ignoreNullFields", "false"
    ).partitionBy(*keys, *more).json(folder)
