"""Numbering rows over a whole table in a total order, without one partition.

``row_number()`` over a window with no partitioning moves every row into one
task. Here rows are range-partitioned on the sort key and sorted within each
partition; each partition numbers its rows locally, and the per-partition row
counts (one small row per partition) give every partition its offset. The
range-partitioned copy is checkpointed once so that partition boundaries cannot
move between the counting pass and the numbering pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.session import checkpoint_dir, kept

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_rows(df: DataFrame, order: list[Column], name: str = "rn", partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... following ``order`` (which must be a
    total order, e.g. ending with a unique column)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or spark.sparkContext.defaultParallelism
    keys = [F.col(f"_k{i}") for i in range(len(order))]
    keyed = df.select("*", *[o.alias(f"_k{i}") for i, o in enumerate(order)])
    ranged = keyed.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = ranged.withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("_part", F.shiftright("_id", _LOCAL_BITS)).withColumn(
        "_local", F.col("_id") - F.shiftleft(F.col("_part"), _LOCAL_BITS)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: the running total is computed over a bounded table.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), "_part")
    out = numbered.withColumn(name, F.coalesce("_offset", F.lit(0)) + F.col("_local") + 1)
    return out.drop("_id", "_part", "_local", "_offset", *[f"_k{i}" for i in range(len(order))])


def greatest_before(df: DataFrame, value: str, order: list[str], name: str) -> DataFrame:
    """``df`` with ``name`` = the greatest ``value`` among the rows before each row in
    ``order`` (a total order); null when there is none. Like numbering, each partition
    works on its own rows and gets the maximum of the partitions before it."""
    n = df.sparkSession.sparkContext.defaultParallelism
    tagged = kept(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))
    tops = tagged.groupBy("_part").agg(F.max(value).alias("_top"))
    # One row per partition.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.select("_part", F.max("_top").over(earlier).alias("_top"))
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = tagged.withColumn(name, F.max(value).over(inside)).join(F.broadcast(tops), "_part")
    return out.withColumn(name, F.greatest(name, "_top")).drop("_part", "_top")


def nth_row(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The k-th row (from 1) in ``order``, or no row past the end. Each
    partition keeps only its first k rows before they are merged."""
    return df.orderBy(*order).offset(k - 1).limit(1)
