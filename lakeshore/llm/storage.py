"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lakeshore.session import checkpoint_dir, shuffles_freed


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared checkpoint folder that nothing else uses."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: what follows no longer
    depends on the executors that computed it, and their shuffle files are gone."""
    folder = new_folder(df.sparkSession, name)
    with shuffles_freed(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
