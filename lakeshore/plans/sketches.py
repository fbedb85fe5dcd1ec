"""Approximate and sampled summaries of the lake with bounded memory.

Distinct counts use HyperLogLog++ sketches and quantiles use Spark's
percentile sketch, both merged across partitions, so a table or dataset of any
size costs a fixed amount of memory per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.keyed_loads import TABLE_KEY
from lakeshore.plans.lake import lake_of

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_times_per_table(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct time values per lake table."""
    rows = lake_of(spark, folder).rows
    return rows.groupBy(*TABLE_KEY).agg(
        F.approx_count_distinct("time", DISTINCT_RSD).cast("double").alias("approx_times")
    )


def approx_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of maximum temperature per dataset."""
    rows = lake_of(spark, folder).rows.where(F.col("tmax").isNotNull())
    q = F.percentile_approx("tmax", [0.5, 0.9], QUANTILE_ACCURACY)
    out = rows.groupBy("dataset").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("dataset", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def heavy_hitter_tables(spark: SparkSession, folder: str, share: float = 0.05) -> DataFrame:
    """Tables holding at least ``share`` of all lake rows, with their counts.

    Row counts per table are combined before the shuffle, so each partition
    sends one partial count per table; the result is exact, which is within
    any error bound.
    """
    counts = lake_of(spark, folder).rows.groupBy(*TABLE_KEY).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.select(F.sum("rows")).scalar()
    out = counts.where(F.col("rows") >= F.lit(share) * total)
    return out.select(*TABLE_KEY, F.col("rows").cast("double").alias("approx_rows"))


def sample_rows_per_table(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of every lake table.

    Each row is kept when a hash of the seed and the row's origin (its file and
    line) falls below ``fraction``; the decision does not depend on partitioning
    or task order, so the same seed and input always give the same sample, and
    repeated identical rows are still drawn independently.
    """
    rows = lake_of(spark, folder).rows
    h = F.xxhash64(F.lit(seed), F.col("load_id"), F.col("line_no"))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return rows.where(u < fraction).select(*TABLE_KEY, "time", "tavg", "tmin", "tmax", "prcp")
