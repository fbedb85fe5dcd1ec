"""Hourly counts of arriving staged files with a per-file watermark.

Files arrive in (listed_at, file_id) order; the event time is ``staged_at``.
The watermark a file meets is the greatest ``staged_at`` of the files that
arrived before it, minus the allowed delay. Spark's built-in event-time
watermark only moves between micro-batches, so this rule, which moves with
every file, is kept by the job itself: the running maximum is the stream's
only state (one value), carried from batch to batch in the state folder.

Counted files are aggregated per dataset and hour window; each batch writes
its partial counts and its late files into its own folder, and the result is
the sum of the partial counts, so it does not depend on batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.functions.paths import dataset_of
from lakeshore.operators.numbering import greatest_before
from lakeshore.sources import batches
from lakeshore.streaming.sources import LISTING_SCHEMA, feed

DELAY = "INTERVAL 1 HOUR"


def _state(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(max staged_at so far as a one-row frame, seen file ids)."""
    done = batches.committed_batches(spark, root, "counts")
    if not done:
        return (
            spark.createDataFrame([(None,)], "max_staged timestamp_ntz"),
            spark.createDataFrame([], "file_id bigint"),
        )
    seen = spark.read.parquet(*[batches.batch_folder(root, "seen", b) for b in done])
    top = spark.read.parquet(batches.batch_folder(root, "high", done[-1]))
    return top, seen


def split_arrivals(batch: DataFrame, prior_max: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(partial counts, late files, new running maximum) of one batch."""
    carried = prior_max.select(F.max("max_staged")).scalar()
    files = greatest_before(batch, "staged_at", ["listed_at", "file_id"], "before").withColumn("max_staged", carried)
    files = files.withColumn("watermark", F.greatest("before", "max_staged") - F.expr(DELAY))
    late = F.col("watermark").isNotNull() & (F.col("staged_at") < F.col("watermark"))
    files = files.withColumn("late", late)
    counted = files.where(~F.col("late"))
    n_lines = lines.join(counted.select("file_id"), "file_id", "left_semi").groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines")
    )
    counts = counted.join(n_lines, "file_id", "left").groupBy(
        F.lower(dataset_of(F.col("prefix"))).alias("dataset"),
        F.date_trunc("hour", "staged_at").cast("timestamp_ntz").alias("window_start"),
    ).agg(F.count(F.lit(1)).alias("files"), F.sum(F.coalesce("lines", F.lit(0))).alias("lines"))
    late_files = files.where(F.col("late")).select("file_id", "staged_at", "listed_at", "watermark")
    high = files.agg(F.greatest(F.max("staged_at"), F.max("max_staged")).alias("max_staged"))
    return counts, late_files, high


def apply_batch(lines: DataFrame, root: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batches.is_committed(spark, root, "counts", batch_id):
            return
        top, seen = _state(spark, root)
        new = batch.dropDuplicates(["file_id"]).join(seen, "file_id", "left_anti")
        counts, late, high = split_arrivals(new, top, lines)
        new.select("file_id").write.mode("overwrite").parquet(batches.batch_folder(root, "seen", batch_id))
        high.write.mode("overwrite").parquet(batches.batch_folder(root, "high", batch_id))
        late.write.mode("overwrite").parquet(batches.batch_folder(root, "late", batch_id))
        counts.write.mode("overwrite").parquet(batches.batch_folder(root, "counts", batch_id))

    return run


def start_arrivals_stream(
    spark: SparkSession, listing_dir: str, lines: DataFrame, root: str, checkpoint: str, files_per_trigger: int | None = 1
) -> StreamingQuery:
    listing = feed(spark, listing_dir, LISTING_SCHEMA, files_per_trigger)
    return (
        listing.writeStream.foreachBatch(apply_batch(lines, root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def windowed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Files and lines per dataset and hour window over all committed batches."""
    done = batches.committed_batches(spark, root, "counts")
    parts = spark.read.parquet(*[batches.batch_folder(root, "counts", b) for b in done])
    return parts.groupBy("dataset", "window_start").agg(
        F.sum("files").cast("bigint").alias("files"), F.sum("lines").cast("bigint").alias("lines")
    )


def late_files(spark: SparkSession, root: str) -> DataFrame:
    """The side output: files that arrived behind the watermark."""
    done = batches.committed_batches(spark, root, "counts")
    return spark.read.parquet(*[batches.batch_folder(root, "late", b) for b in done])
