"""How the loaded lake is stored, whatever the number of its tables."""

from pyspark.sql import functions as F
from lakeshore.sources import lake_store, tables

TABLES = 40


def _landing(spark, folder: str) -> str:
    """Two files for each table; the second repeats a time. Readings are made up for the test."""
    at = F.make_timestamp_ntz(F.lit(2025), F.lit(1), F.lit(1) + (F.col("id") / TABLES).cast("int"), F.lit(0), F.lit(0), F.lit(0))
    name = F.concat(F.lit("s"), F.col("id") % TABLES, F.lit(".csv"))
    files = spark.range(2 * TABLES).select(
        F.col("id").alias("file_id"), F.lit("c/staging/d").alias("prefix"), name.alias("file_name"),
        F.lit(1).cast("bigint").alias("size_bytes"), at.alias("staged_at"), at.alias("listed_at"),
    )
    files.write.parquet(f"{folder}/staged_files.parquet")
    first, second = (F.array(*map(F.lit, ["time,tavg,tmin,tmax,prcp", *lines])) for lines in (["a,1,1,1,1", "a,2,2,2,2", "b,3,3,3,3"], ["b,4,4,4,", "c,5,5,5,5"]))
    lines = files.select("file_id", F.lit("p").alias("path"), F.posexplode(F.when(F.col("file_id") < TABLES, first).otherwise(second)).alias("line_no", "line"))
    lines.write.parquet(f"{folder}/file_lines.parquet")
    return folder


def test_manifests_are_written_by_several_tasks(spark, tmp_path):
    """Each is a file of its own, so one task would take long for many tables."""
    named = spark.range(TABLES).select(F.lit("d").alias("schema_name"), F.concat(F.lit("t"), "id").alias("table_name"))
    lake_store.write_manifests(named, str(tmp_path / "manifests"))
    written = [f.name for f in (tmp_path / "manifests").rglob("part-*.json")]
    assert len(written) == TABLES and len({name.split("-")[1] for name in written}) > 1
