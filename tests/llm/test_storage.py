"""Intermediate tables."""

import time

from lakeshore.llm.storage import stored


def _disk_blocks(spark) -> int:
    return spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks().size()


def test_shuffle_files_go_with_the_write(spark):
    before = _disk_blocks(spark)
    table = stored(spark.range(10_000).selectExpr("id % 5000 AS half").groupBy("half").count(), "halves")
    ends = time.monotonic() + 20
    while _disk_blocks(spark) > before and time.monotonic() < ends:
        time.sleep(0.1)
    assert _disk_blocks(spark) <= before
    assert table.count() == 5000
