"""Access to the input tables of a data folder, one Parquet file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def staged_files(spark: SparkSession, folder: str) -> DataFrame:
    """The staging listing, one row per staged version (listing repeats removed)."""
    return load(spark, folder, "staged_files").dropDuplicates(["file_id"])


def file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of staged files, one row per (file_id, line_no).

    The listing of lines holds each line once, so no de-duplication (and no
    shuffle of the largest table) is needed here.
    """
    return load(spark, folder, "file_lines")
